"""Deduplication against brute force, on small texts made up for the test."""

import random
import tracemalloc

import numpy as np
import pytest

from gamelens.llm import chunk_dedup, simhash, suffix_dedup
from gamelens.operators.components import connected_components

WORDS = "the of élan a in tion xx ß over \n".split(" ")


def passages(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    make = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    shared = [make(70) for _ in range(5)]
    docs = [(None, "n" * 150), (0, None), (1, ""), (2, "a" * 300), (3, "ab" * 200), (4, "a" * 99), (5, "a" * 100)]
    for i in range(6, 70):
        text = ""
        for _ in range(rnd.randint(0, 4)):
            passage = rnd.choice(shared)
            start = rnd.randint(0, len(passage))
            text += make(rnd.randint(0, 30)) + passage[start:start + rnd.randint(50, 300)]
        docs.append((i, text))
    return docs + [(100, docs[30][1]), (101, docs[30][1]), (102, "n" * 150)]


def without_repeats(docs, length):
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: -1 if d[0] is None else d[0]):
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                cut[p:p + length] = True
            seen.add(data[p:p + length])
        out[doc] = (bytes(np.frombuffer(data, np.uint8)[~cut]), int(cut.sum()),
                    int((np.diff(np.append(0, cut.astype(int))) == 1).sum()))
    return out


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 3, 0])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    docs = passages(1)
    rows = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, spans string").repartition(5)
    found = suffix_dedup.remove_repeated_strings(rows, 100).collect()
    assert {r.row.doc_id: (bytes(r.kept), r.n_removed, len(r.spans)) for r in found} == without_repeats(docs, 100)


def test_equal_rows_do_not_remove_each_other(spark):
    rows = spark.createDataFrame([(1, "b" * 50 + "c" * 90)] * 2 + [(2, "b" * 50 + "c" * 90)], "doc_id long, text string")
    assert sorted((r.row.doc_id, r.n_removed) for r in suffix_dedup.remove_repeated_strings(rows).collect()) == [
        (1, 0), (1, 0), (2, 140)]


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_strings, chunk_dedup.remove_repeated_chunks,
                                    simhash.near_duplicates])
def test_empty_tables(spark, remove):
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copied_passages_lose_their_chunks_and_others_stay(spark):
    rnd = random.Random(3)
    make = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 9))) for _ in range(n))
    passage = make(60)
    docs = [(1, make(90) + passage + make(20)), (2, make(33) + " " + passage + make(40)), (3, make(200)), (4, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(rows).collect()}
    assert found[2].n_removed > 200
    assert found[1].text == docs[0][1] and found[3].text == docs[2][1] and found[4].text == ""


def test_new_sentences_of_common_phrases_stay(spark):
    rnd = random.Random(4)
    phrases = [" ".join(rnd.choice("the house of our old aunt by sea".split()) for _ in range(9))[:40] + " " for _ in range(7)]
    docs = list(enumerate(a + b for a in phrases for b in phrases))
    docs += [(100, "".join(phrases)), (101, "Then " + "".join(phrases)[20:]), (102, "".join(phrases[::-1]))]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.n_removed for r in chunk_dedup.remove_repeated_chunks(rows).collect()}
    copied = {doc: removed for doc, (_, removed, _) in without_repeats(docs, 100).items()}
    assert copied[100] == copied[102] == 0 and found[101] > 0.7 * copied[101] > 100
    assert all(found[doc] <= copied[doc] for doc in copied)


def test_gear_hash_is_the_rolling_one():
    data, value, expected = np.frombuffer(b"hello world, " * 9, np.uint8), 0, []
    for byte in data:
        value = (value << 1) + int(chunk_dedup.GEAR[byte]) & 0xFFFFFFFF
        expected.append(value)
    assert chunk_dedup.gear_hash(data).tolist() == expected


def linked(bits, radius):
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    label = np.arange(len(bits))
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return label
        label = new


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(5)
    base = [[rnd.choice("ab cd Éf gh ij kl mn".split()) + str(rnd.randint(0, 40)) for _ in range(150)] for _ in range(12)]
    docs = [(None, "nobody else"), (0, None), (1, "  \n"), (2, ""), (3, "two Words"), (4, "two words")]
    for i in range(5, 90):
        words = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(150)] = "new"
        docs.append((i, " ".join(words)))
    rows = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, component_id int")
    found = sorted(simhash.near_duplicates(rows).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    bits = np.array([r.fingerprint for r in found], np.int64).view(np.uint64)
    assert [r.component_id for r in found] == [found[i].doc_id for i in linked(bits, 3)]
    assert found[1].fingerprint == 0 and found[3].component_id == 0 and found[5].component_id == 3


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {51: 50, 52: 50}


def test_rows_that_share_an_id_are_told_apart_by_their_texts(spark):
    rnd = random.Random(6)
    make = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 9))) for _ in range(n))
    passage, own, alone = make(80), make(150), make(150)
    docs = [(1, passage), (7, make(9) + " " + passage), (7, own), (None, make(9) + " " + passage + "x"), (None, alone), (None, alone)]
    rows = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, copies int, doc int")
    found = chunk_dedup.remove_repeated_chunks(rows)
    assert found.columns == ["doc_id", "copies", "doc", "text", "n_removed"]
    left = [r.text for r in found.collect()]
    assert left.count(own) == 1 and left.count(alone) == 2
    assert sum(r.n_removed > 300 for r in found.collect()) == 2

    words = passage.split()
    near = " ".join(words[:70] + ["new"] + words[71:])
    docs = [(1, passage), (9, near), (9, own), (None, alone), (None, alone), (None, own + " more"), (3, None), (4, "")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows, radius=12).select("doc_id", "component_id").collect()}
    assert (9, 1) in found and {c for d, c in found if d == 9} == {1, None} and (4, 3) in found
    kept = simhash.one_of_each_group(rows, radius=12)
    assert sorted(kept.collect(), key=repr) == sorted(rows.where("doc_id is not null and doc_id not in (4, 9)").union(
        spark.createDataFrame([docs[3], docs[5]], rows.schema)).collect(), key=repr)


def test_long_texts_leave_no_trace_of_their_parts(spark, monkeypatch):
    rnd = random.Random(7)
    make = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    passage = make(3_000)
    hashes = chunk_dedup.SpanHashes(1 << 20)
    whole = [chunk_dedup.passages_of(t.encode(), 4, 100, hashes) for t in (passage, make(500) + passage)]
    monkeypatch.setattr(chunk_dedup, "PART", 700)
    for text, expected in zip((passage,), whole):
        digest, place = chunk_dedup.passages_of(text.encode(), 4, 100, hashes)
        assert (digest == expected[0]).all() and (place == expected[1]).all()
    assert len(set(whole[0][0]) & set(whole[1][0])) > 0.95 * len(whole[0][0])


def test_memory_of_sampling_stays_small_on_long_texts():
    data = np.random.default_rng(1).integers(0, 256, 3 << 20, np.uint8)
    tracemalloc.start()
    suffix_dedup.sample_suffixes(data, np.array([0, len(data)]), 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
