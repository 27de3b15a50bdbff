"""The corpus pipeline on small tables with odd rows, made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from gamelens.session import cuts_in_use


@pytest.fixture(scope="module")
def words():
    rnd = random.Random(1)
    return lambda n: " ".join("".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(2, 9))) for _ in range(n))


def write(spark, folder, documents, labels, benchmark):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_columns_and_clean_documents(spark, words, tmp_path):
    item, copy = words(30), words(200)
    texts = [words(200) for _ in range(60)] + [copy, copy + " end", f"{words(90)} {item} {words(90)}", "### " * 300]
    rows = [(i, t, 0.5, [i]) for i, t in enumerate(texts)] + [(None, words(150), 0.5, None), (5, words(150), None, []), (5, texts[5], 0.5, [5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, leaks array<int>")
    junk = [(1_000 + i, "### " * (100 + i), 0.1, None) for i in range(40)]
    write(spark, tmp_path, docs.union(spark.createDataFrame(junk, docs.schema)),
          [(i, 1, 0) for i in range(60)] + [(j[0], 0, 0) for j in junk], [(1, item)])
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, str(tmp_path))
    assert good.schema == docs.schema and sorted(good.collect(), key=repr) == sorted(docs.where("doc_id is null or doc_id != 63").collect(), key=repr)
    one = stages["near copies"](spark, good, str(tmp_path))
    assert one.schema == docs.schema
    assert sorted(r.text for r in one.collect()) == sorted({r.text for r in good.collect()} - {copy + " end"})
    clean = stages["benchmark leaks"](spark, one, str(tmp_path))
    assert clean.schema == docs.schema and {r.doc_id for r in one.collect()} - {r.doc_id for r in clean.collect()} == {62}


def test_one_written_copy_is_left(spark, words, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(i, words(100)) for i in range(30)] + [(30, None), (31, "")], "doc_id long, text string")
    write(spark, tmp_path, docs, [(i, 1, 0) for i in range(30)], [(1, words(20))])
    before = cuts_in_use()
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "ids"] and {r.doc_id for r in tokens.collect()} >= set(range(30))
    assert len(cuts_in_use() - before) == 1
