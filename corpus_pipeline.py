"""Turns raw documents into training data, one written table per stage.

Rejects junk, keeps one document of each group of near copies, cuts passages
that other documents have already, drops documents that leak benchmark items,
and encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import bpe, decontaminate, quality_classifier, simhash, suffix_dedup
from gamelens.llm.buffers import add_columns, apart, texts, together
from gamelens.llm.queries import GOOD, quality_weights, table, tokenizer_file
from gamelens.session import cuts_in_use, settle


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Each row is judged by its text alone, so repeated rows stay or go together. Null
    and empty texts are judged as texts without words.
    """
    scored = quality_classifier.score(apart(docs), quality_weights(spark, data_dir))
    return together(scored.where(F.col("score") >= GOOD), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest id, a null being the smallest.

    Repeated rows are copies, so one stays. Rows that share an id are told apart by
    their texts. All null and empty texts are copies of each other.
    """
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the strings of 100 bytes that start earlier; characters cut in half go whole.

    Earlier means in a document of smaller id (a null before all others) or further
    left. Repeated rows lose the same. A null text becomes an empty one.
    """
    found = suffix_dedup.remove_repeated_strings(docs).select("row", F.col("kept").alias("text"))
    whole = add_columns(found, "text string",
                        lambda: lambda batch: [[t.decode("utf-8", "ignore") for t in texts(batch)]])
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return whole.select(*[now.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Each row is judged by its text alone; null and empty texts stay.
    """
    found = decontaminate.find_leaks(apart(docs), table(spark, data_dir, "benchmark"))
    return together(found.where(F.size("leaks") == 0), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document, as doc_id and ids; null and empty texts have none."""
    return bpe.encode(docs.select("doc_id", "text"), tokenizer_file()).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each starts from its predecessor's written rows.

    When a stage is written, all that it wrote on the way is deleted, and so are the
    rows it started from: one copy of the corpus is left.
    """
    docs, before = table(spark, data_dir, "documents"), cuts_in_use()
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), before)
    return docs
