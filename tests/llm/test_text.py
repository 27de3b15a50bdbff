"""Tokens, quality, leaks and repetition, on small texts made up for the test."""

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from gamelens.llm import bpe, decontaminate, quality_classifier, quality_rules


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_tokens_equal_the_librarys(spark, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path)
    rnd = random.Random(1)
    parts = ["th", "e", "an", "ing", "'s", "!", "é", "1", "σ", "Σ", "<|endoftext|>", "日", "A", " ", "́", " ", "\n"]
    texts = ["", "don't'sn't", "x" * 9000, "hello" * 3000, "\U0001F600" * 900, "a1b2" * 1500] + [
        "".join(rnd.choice(parts[:rnd.randint(2, 17)]) for _ in range(rnd.randint(1, 90))) for _ in range(400)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(rows, tokenizer_path), tokenizer_path).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    # The joins of long runs, at every size.
    encoder = bpe.WordEncoder(bpe.read_tokenizer(tokenizer_path))
    monkeypatch.setattr(bpe, "LONG", 8)
    monkeypatch.setattr(bpe, "LEAF", 3)
    for text in texts[6:]:
        encoder.cache.clear()
        assert encoder.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_classifier_tells_held_out_junk(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(rnd.randint(20, 200))).capitalize() + "."
    bad = lambda: " ".join(word() + "%%%" for _ in range(rnd.randint(20, 200)))
    docs = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(400)], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    weights = quality_classifier.train(docs, labels.union(spark.createDataFrame([(201, None), (None, 1)], labels.schema)))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "x" * 100_000)], docs.schema)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs.union(odd), weights).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 != 0) for i in range(200, 400)]
    assert sum(right) >= 195


def test_ngrams_match_brute_force():
    text, plain = b"The old old House, 42 steps off", []
    words = text.split()
    shapes = [b"Aa", b"a", b"=", b"Aa,", b"0", b"a", b"a"]
    numbers = [[xxh32_intdigest(w.lower()) for w in words], [61 if x == b"=" else xxh32_intdigest(x) for x in shapes]]
    for kind, own in enumerate(numbers):
        for size in (1, 2, 3):
            for i in range(len(own) - size + 1):
                value = own[i]
                for factor, following in zip((3, 5), own[i + 1:i + size]):
                    value = value * factor + following
                plain.append(((value + (3 * kind + size - 1 << 40)) * int(quality_classifier.MIX) % 2 ** 64) >> 46)
    assert sorted(quality_classifier.ngrams(text, quality_classifier._Words()).tolist()) == sorted(plain)


def test_outlines_are_worked_out_once_per_shape(monkeypatch):
    found, run = [], quality_classifier._RUN
    monkeypatch.setattr(quality_classifier, "_RUN", SimpleNamespace(sub=lambda to, shape: found.append(shape) or run.sub(to, shape)))
    texts = [b"House mouse Mouse, horse", b"", b"  ", b"Horse horse a1", b"\xff\xc3 b2 House"]
    words = quality_classifier._Words()
    whole = [quality_classifier.ngrams(t, words).tolist() for t in texts]
    assert sorted(found) == sorted([b"Aaaaa", b"aaaaa", b"Aaaaa,", b"a0", b"aa"])
    monkeypatch.setattr(quality_classifier, "CACHED_WORDS", 2)
    assert [quality_classifier.ngrams(t, words).tolist() for t in texts] == whole
    assert len(words) + len(words.shapes) <= 6


def test_classifier_sees_the_order_of_words():
    rnd, words, rows = random.Random(3), quality_classifier._Words(), []
    for i in range(600):
        pairs = [rnd.sample(["red fox", "old oak", "sea air"], 3) for _ in range(10)]
        text = " ".join(pair if i % 2 else " ".join(pair.split()[::-1]) for some in pairs for pair in some)
        rows.append((*quality_classifier.features(text.encode(), words), i % 2))
    weights = quality_classifier.follow_the_leader(rows[:400])
    assert all((weights[at] @ share > 0) == label for at, share, label in rows[400:])


def test_leaks_in_any_order(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item)], "item_id long, text string")
    docs = [(1, f"before, {item.upper()}! after"), (2, "seven eight nine ten eleven twelve - one two three four five six"),
            (3, "one two three four five six and no more"), (4, None), (5, ""), (6, "one two three " * 5_000)]
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert {d: sorted(x) for d, x in found.items()} == {1: [1, 4], 2: [1, 4], 3: [], 4: [], 5: [], 6: []}


def test_leaks_in_any_script_and_white_space(spark):
    texts = ["one\u00a0two three\u3000four five six", "日本の首都はどこですか", "เมืองหลวงของไทยคือ"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in enumerate(texts)] + [(3, "one two three four five six"), (4, "日本の川")],
                                 "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {0: [0], 1: [1], 2: [2], 3: [0], 4: []}


def test_leaks_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    items = spark.createDataFrame([(i, f"item {i} has some words of its own") for i in range(20)], "item_id long, text string")
    docs = items.select(F.col("item_id").alias("doc_id"), "text")
    assert all([x.item_id for x in r.leaks] == [r.doc_id] for r in decontaminate.find_leaks(docs, items).collect())


def test_repetition_figures_match_brute_force(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n \n", "a", "a b c a b c", "word " * 3_000] + [
        "".join(rnd.choice(["ab ", "c ", "é# ", "d\n", "ab c d\n", "\n"]) for _ in range(rnd.randint(1, 200))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for r in quality_rules.repetition(rows).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if line.split())
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), text.count("#"), sum(lines.values()) - len(lines), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
