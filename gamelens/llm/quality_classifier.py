"""A text quality classifier: logistic regression on hashed word n-grams.

A word counts in two ways: as it is written, and as its outline (``Aa,`` for
"House,"), in which a word equal to the one before it reads ``=``. N-grams of one
to three of both are hashed into a fixed number of buckets. The weights are learnt with
follow-the-regularised-leader updates, which keep most of them at zero, so a
score is a sparse dot product.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from gamelens.llm.buffers import add_columns, texts

BUCKETS = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 1 << 18  # distinct words and shapes kept per task before the cache starts anew
# The outline of a word: letters, capitals and digits as a, A and 0, runs of one character as one.
_KINDS = bytes(97 if chr(b).islower() or b > 127 else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
_SAME = np.uint64(61)  # stands for the outline of a word that repeats the one before


class _Shapes(dict):
    """Number of the outline of each shape, a word whose characters all read as their kinds."""

    def __missing__(self, shape: bytes) -> int:
        self[shape] = value = xxh32_intdigest(_RUN.sub(rb"\1", shape)[:16])
        return value


class _Words(dict):
    """Numbers of a word (upper half) and of its outline (lower half), worked out once per word.

    Outlines are worked out once per shape, as most words share theirs with many others.
    """

    def __init__(self):
        super().__init__()
        self.shapes = _Shapes()

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh32_intdigest(word.lower()) << 32 | self.shapes[word.translate(_KINDS)]
        return value


def ngrams(text: bytes, words: _Words) -> np.ndarray:
    """The bucket of every n-gram of a text: one to three words, and one to three outlines."""
    found = text.split()
    if not found:
        return np.zeros(1, np.int64)
    if len(words) + len(words.shapes) > CACHED_WORDS:
        words.clear()
        words.shapes.clear()
    both = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    lexical, outline = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    outline[1:][lexical[1:] == lexical[:-1]] = _SAME
    grams = []
    for kind, one in enumerate((lexical, outline)):
        two = one[:-1] * np.uint64(3) + one[1:]
        three = two[:-1] * np.uint64(5) + one[2:]
        grams += [some + np.uint64(3 * kind + n << 40) for n, some in enumerate((one, two, three))]
    grams = np.concatenate(grams)
    return (grams * MIX >> np.uint64(46)).astype(np.int64)


def features(text: bytes, words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its n-grams in each."""
    found = ngrams(text, words)
    buckets, count = np.unique(found, return_counts=True)
    return buckets, count / len(found)


def _probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, alpha: float = 30.0,
                      beta: float = 1.0, l1: float = 0.033, l2: float = 0.001) -> np.ndarray:
    """Weights of a logistic regression, learnt one example at a time.

    Each weight has its own learning rate, and stays zero until its summed
    gradient exceeds ``l1``.
    """
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        far = np.abs(z[at]) > l1
        return np.where(far, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for at, value, label in examples:
            w = weights(at)
            error = _probability(w @ value) - label
            gradient = error * value
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> np.ndarray:
    """Learn the weights from texts (doc_id, text) and their labels (doc_id, label of 0 or 1).

    The fit is sequential, so it takes at most ``sample`` labels, those of the
    smallest hashed ids; null labels and ids are left out. The features of these
    texts, not the texts, come to the driver.
    """
    chosen = (labels.where("label is not null and doc_id is not null")
              .select(F.col("doc_id").alias("id"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))

    def begin():
        words = _Words()

        def work(batch):
            rows = [features(t, words) for t in texts(batch)]
            return [pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))]
        return work

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    rows = (add_columns(labelled.select("doc_id", "label", "text"), "at array<int>, value array<float>", begin)
            .select("doc_id", "label", "at", "value").toArrow())
    order = np.lexsort((rows["label"].to_numpy(), rows["doc_id"].to_numpy()))
    order = np.random.default_rng(0).permutation(order)
    at, value, label = (rows[c].combine_chunks() for c in ("at", "value", "label"))
    return follow_the_leader([(at[i].values.to_numpy(), value[i].values.to_numpy(), label[i].as_py())
                              for i in order.tolist()])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that ``text`` is of good quality.

    Every row is scored, repeated ones too; a null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def begin():
        words, w = _Words(), shared.value
        return lambda batch: [_probability(np.array([w[ngrams(t, words)].mean() for t in texts(batch)], float))]
    return add_columns(docs, "score double", begin)
