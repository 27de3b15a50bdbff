"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints are linked when few of their bits differ. With six blocks of
bits and at most three differing bits, linked fingerprints agree on at least three
whole blocks, so every choice of three blocks deals the distinct fingerprints to
buckets, and a BK-tree per bucket finds the links. Only the links that connect a
bucket leave it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gamelens.llm.buffers import add_columns, texts
from gamelens.operators.components import connected_components
from gamelens.session import cut_lineage

BITS = 64
SHARED = 3  # blocks that the fingerprints of a bucket agree on: half of all bits at a radius of three
SEED = 42
NULL_ID = -(1 << 63)  # stands for a null doc_id while the smallest is sought
LANES = np.uint64(0x0101010101010101)
ROWS = 200_000  # fingerprints searched at a time, more only if they share a bucket


def _shingles(text: bytes, size: int) -> list[int]:
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]])
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits that are set in over half of its hashes; ``counts`` says how many belong to each."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
    # Eight counters share a number, so runs of at most 255 hashes are summed first.
    cuts = np.union1d(starts, np.arange(0, len(hashes), 255))
    first = np.searchsorted(cuts, starts)
    for k in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(k) & LANES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        bits = (2 * sums > counts[full, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(bits).view(np.uint64).ravel() << np.uint64(k)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, a hash of the text and its 64-bit fingerprint, one row per input row.

    Words are cut at ASCII white space and A-Z lower-cased. A text of fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    def work(batch):
        found = [np.array(_shingles(t, shingle), np.uint64) for t in texts(batch)]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        return [majority(hashes, np.array([len(x) for x in found], np.int64)).view(np.int64)]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_hash().alias("text_hash"))
    return add_columns(rows, "fingerprint long", lambda: work).drop("text")


def text_hash() -> Column:
    """Tells apart the texts of documents that share an id; a null text counts as an empty one."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def build_trees(bucket: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree for every bucket, level by level.

    Rows of a bucket must be neighbours and distinct. The first row of a group is
    its node; the others go to its children by their distance from it. Returns
    each row's root, and the rows in order of (parent, distance) with that key.
    """
    n = len(bits)
    heads = np.append(True, bucket[1:] != bucket[:-1])
    root = np.flatnonzero(heads)[np.cumsum(heads) - 1]
    key = np.full(n, -1)
    rows, node = np.arange(n), root
    while len(rows):
        below = rows != node
        rows, parent = rows[below], node[below]
        edge = parent * (BITS + 1) + _distance(bits[rows], bits[parent])
        order = np.argsort(edge, kind="stable")
        rows, edge = rows[order], edge[order]
        key[rows] = edge
        first = np.append(True, edge[1:] != edge[:-1])[:len(edge)]
        node = rows[np.flatnonzero(first)][np.cumsum(first) - 1] if len(rows) else rows
    # A group shares its key; only its node hangs from the parent.
    by_key = np.argsort(key, kind="stable")
    by_key = by_key[key[by_key] >= 0]
    nodes = by_key[np.append(True, key[by_key][1:] != key[by_key][:-1])[:len(by_key)]]
    return root, nodes, key[nodes]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the sets that hold a and b their smaller label."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def group_buckets(bucket: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """The first row of the linked group that each row belongs to within its bucket."""
    label = np.arange(len(bits))
    root, nodes, key = build_trees(bucket, bits)
    for start in range(0, len(bits), 20_000):
        query = np.arange(start, min(start + 20_000, len(bits)))
        node = root[query]
        while len(query):
            away = _distance(bits[query], bits[node])
            hit = away <= radius
            _join(label, query[hit], node[hit])
            # Of the edges within the radius, those so short that all below is linked to the node are done.
            least = np.where(hit, radius - away + 1, away - radius)
            low = np.searchsorted(key, node * (BITS + 1) + np.maximum(least, 1))
            high = np.searchsorted(key, node * (BITS + 1) + np.minimum(away + radius, BITS), side="right")
            width = np.maximum(high - low, 0)
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            query, node = np.repeat(query, width), nodes[np.repeat(low, width) + step]
    return label


def _bucket_linker(radius: int):
    def links(table: pa.Table) -> pa.RecordBatch:
        bucket, bits = table["bucket"].to_numpy(), table["fingerprint"].to_numpy()
        alone = np.append(True, bucket[1:] != bucket[:-1]) & np.append(bucket[1:] != bucket[:-1], True)
        bucket, bits = bucket[~alone], bits[~alone]
        label = group_buckets(bucket, bits.view(np.uint64), radius) if len(bits) else np.zeros(0, np.int64)
        linked = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < ROWS:
                continue
            table = pa.Table.from_batches(held)
            bucket = table["bucket"].to_numpy()
            done = int(np.searchsorted(bucket, bucket[-1]))
            if done:
                yield links(table.slice(0, done))
                held = table.slice(done).to_batches()
                rows -= done
        if rows:
            yield links(pa.Table.from_batches(held))
    return run


def _buckets(radius: int) -> list:
    """One key per choice of blocks that a linked pair is sure to share."""
    blocks = radius + SHARED
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), SHARED)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        mask = mask - (1 << BITS) if mask >> BITS - 1 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    return keys


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, text_hash, fingerprint, group and component_id of every row.

    Fingerprints that differ in at most ``radius`` bits are linked; component_id is
    the smallest doc_id reached over any number of links. Equal fingerprints are one,
    so exact copies add no work. Rows that share an id are linked only by their
    texts. A null id counts as the smallest, and the component of its group is null;
    ``group``, a fingerprint of the group, tells apart the groups with such documents.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(
        F.min(F.coalesce("doc_id", F.lit(NULL_ID))).alias("doc")))
    dealt = distinct.select(F.explode(F.array(*_buckets(radius))).alias("bucket"), "fingerprint")
    links = (dealt.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_bucket_linker(radius), "a long, b long"))
    groups = connected_components(links)
    classes = cut_lineage(distinct.join(groups, distinct["fingerprint"] == groups["vertex"], "left")
                          .select("fingerprint", "doc", F.coalesce("component", "fingerprint").alias("group")))
    # Written, so that a group of very many fingerprints can be split over tasks.
    first = cut_lineage(classes.groupBy("group").agg(F.min("doc").alias("component_id")))
    named = cut_lineage(classes.join(first, "group").select("fingerprint", "group", "component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", F.nullif("component_id", F.lit(NULL_ID)).alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: one row stays of each group, that of the smallest id.

    Of rows that share this id the smallest text hash decides, and of repeated rows
    one stays. A null id counts as the smallest.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc")
    first = (near_duplicates(docs, shingle, radius).groupBy("group").agg(F.min(F.struct(doc, "text_hash")).alias("first"))
             .select("first.*"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc, text_hash().alias("text_hash"))
    return keyed.join(first, ["doc", "text_hash"], "left_semi").dropDuplicates(["doc", "text_hash"]).select("row.*")
