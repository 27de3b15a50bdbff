"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.llm import (alignment, bpe, centroids, chunk_dedup, decontaminate, extraction, language_id, personal_data,
                          quality_classifier, quality_rules, simhash, suffix_dedup)

GOOD = 0.3  # score from which a text passes for good


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier strings of 100 bytes, and a digest of the rest."""
    found = suffix_dedup.remove_repeated_strings(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                        "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens, and digests of the tokens and of the text they decode to."""
    file = tokenizer_file()
    encoded = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), file).drop("text")
    return bpe.decode(encoded, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_classifier.train(table(spark, data_dir, "documents"),
                                    labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier learnt from the labels that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_weights(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the benchmark items it contains."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.col("leaks.item_id").alias("item_ids"), F.array_max("leaks.coverage").alias("coverage"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, by its text, markup and address."""
    languages = language_id.learn_languages(table(spark, data_dir, "documents"))
    return language_id.identify(table(spark, data_dir, "pages").select("page_id", "url", "html"), *languages)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes of it are passages that earlier documents have, and a digest of the rest."""
    found = chunk_dedup.remove_repeated_chunks(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_removed", F.octet_length("text").cast("long").alias("n_kept"),
                        F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it passes."""
    return quality_rules.repetition(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many addresses, card and phone numbers it holds, and where all personal data stand."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("found", lambda s: s.plain)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its cluster after five rounds from 40 vectors picked by a hash of their ids."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    picked = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return centroids.cluster(vectors, picked).drop("embedding")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a word-piece tokenizer fit together."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).drop("text")
