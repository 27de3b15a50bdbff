"""Personal data, vector clusters and token alignment against brute force, on small inputs made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelens.llm import alignment, centroids, personal_data

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
}


def digits(text):
    return re.sub(r"[^0-9]", "", text)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_plain_spans_match_the_patterns(spark):
    # Addresses and numbers are made up for the test.
    rnd = random.Random(1)
    parts = ["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "256.", "4111 1111 1111 1111", "4111111111111111", "x@y.zz", "é",
             "10.0.0.1", "+1 (017) 555-7713", "(", ")", "0001.2.3.4", "\n", "%", "_"]
    texts = [None, "", "a@b", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "9" * 30_000, "a" * 30_000 + "@", "+" * 9_000, "1" * 5_000 + ".1.1.1"] + [
        "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 40))) for _ in range(1_500)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    for r in personal_data.find_personal_data(rows).collect():
        text = texts[r.doc_id] or ""
        expected = [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() if len(text) < 5_000
                    for m in re.finditer(pattern, text) if valid(m[0])]
        if len(text) < 5_000:
            assert sorted((s.kind, s.start, s.end) for s in r.found if s.plain) == sorted(expected), text
        order = [(s.start, personal_data.KINDS.index(s.kind)) for s in r.found]
        assert order == sorted(order)
        others = [s for s in r.found if not s.plain]
        assert not any(s is not o and s.start < o.end and o.start < s.end for s in others for o in r.found)


def test_checks_and_nearby_words_decide_the_rest():
    # All names, numbers and keys are made up for the test.
    def found(text):
        return [(kind, text[a:b]) for kind, a, b, _, _ in personal_data.find_spans(text)]

    assert found("IBAN DE89 3704 0044 0532 0130 00 BANK") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found("IBAN DE88 3704 0044 0532 0130 00") == []
    assert found("call us at 555 123 4567 now") == [("phone", "555 123 4567")]
    assert found("order 555 123 4567 now") == found("see 555 123 4567") == []
    assert found("call +1 (826) 555-4081 190.137.223.204") == [("phone", "+1 (826) 555-4081"), ("ip", "190.137.223.204")]
    assert found("4111111111111111 5500000000000004") == [("card", "4111111111111111"), ("card", "5500000000000004")]
    assert found('token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"') == [("secret", "9233a8ecf7c5b09fe5949719b6b82bc439e9329b")]
    assert found("The year 2024 had 366 days, 1,234,567 visits and version 1.2.3.") == []


def lloyd(vectors, first, rounds):
    centres = [list(v) for v in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda: [min((apart(v, c), i) for i, c in enumerate(centres)) for v in vectors]
    for _ in range(rounds):
        own = place()
        for i in range(len(centres)):
            members = [v for v, (_, c) in zip(vectors, own) if c == i]
            if members:
                centres[i] = [sum(x) // len(members) for x in zip(*members)]
    return place(), centres


def test_clusters_match_plain_k_means(spark):
    rnd = random.Random(2)
    good = [[rnd.gauss(c, 0.3) for _ in range(8)] for c in (0, 0.2, 5) for _ in range(60)]
    good += [good[0]] * 3 + [[0.0] * 8, [-0.0] * 8]
    bad = [None, [], [1.0] * 7, [1.0] * 9, [float("nan")] + [0.0] * 7, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + bad)], "vec_id long, embedding array<double>, distance string")
    found = sorted(centroids.cluster(rows.repartition(5), F.col("vec_id"), k=7, rounds=3, size=8).collect())
    whole = [[int(np.floor(256 * x)) for x in v] for v in good]
    own, centres = lloyd(whole, whole[:7], 3)
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == [(i, c, d) for i, (d, c) in enumerate(own)]
    total = Counter()
    for d, c in own:
        total[c] += d
    for r in found:
        assert r.cluster_inertia == total[r.cluster] and r.inertia == sum(total.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0, 2.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster(rows, F.col("vec_id"), size=2)
    assert sorted((r.cluster, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    empty = centroids.cluster(rows.where("false"), F.col("vec_id"), size=2)
    assert empty.count() == 0 and empty.schema == found.schema


def test_no_nearer_centroid_is_passed_over():
    rnd = np.random.default_rng(3)
    vectors, centres = rnd.integers(-900, 900, (500, 16)), rnd.integers(-900, 900, (30, 16))
    centres[7] = centres[3]
    pivots = centroids.choose_pivots(centres)
    own, distance = centroids.nearest(vectors, np.sqrt(centroids.squared(vectors[:, None], pivots[None])), centres, pivots)
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (own == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_alignment_matches_brute_force(spark, tokenizers_dir):
    import sentencepiece
    from tokenizers import Tokenizer
    paths = [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    rnd = random.Random(4)
    parts = ["the ", "house", " of", "ing", "é", "日本", "  ", "\n", "\t", "<|endoftext|>", "</s>", "<0x41>", "1234", "!", "\U0001F600", "don't"]
    texts = [None, "", " ", "a▁b", "x" * 5_000, " " * 3_000, "\x00", "é é"] + [
        "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 60))) for _ in range(200)]
    texts += texts[20:25]
    spelled = lambda t: b"".join(alignment.byte_level(x) for x in t)
    expected, often = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        ids_a, bytes_a = (a.ids, [alignment.byte_level(t) for t in a.tokens]) if text else ([], [])
        ids_b = second.encode(text) if text else []
        names = [second.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            expected.append(None)
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        often.update(links)
        expected.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    assert expected[3] is None and expected[8] is not None
    most = Counter()
    for (_, b), n in often.items():
        most[b] = max(most[b], n)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    for r in alignment.align(rows, *paths).collect():
        if expected[r.doc_id] is None:
            assert r[3:] == (0, 0, 0, 0, 0, 0, ""), texts[r.doc_id]
            continue
        n_a, n_b, links, groups = expected[r.doc_id]
        assert r[3:] == (n_a, n_b, len(links), len(links), sum(often[x] == most[x[1]] for x in links),
                         sum(often[x] for x in links), hashlib.sha256(groups.encode()).hexdigest())
    assert alignment.align(rows.where("false"), *paths).count() == 0
