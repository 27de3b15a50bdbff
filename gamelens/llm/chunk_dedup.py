"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the bytes and ends a chunk where its upper bits are zero.
The hash knows only the last 32 bytes, so an insertion shifts the cuts around it
and no others: a copied passage falls into the same chunks wherever it stands.
A chunk is no more than a phrase, so passages are compared: from each chunk on, as
many in a row as are long enough not to be common. Of equal passages the first stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.buffers import MIX, SpanHashes, add_columns, texts
from gamelens.session import cut_lineage

PART = 1 << 20  # bytes hashed at a time, so that temporary arrays stay small
SIZE_BITS = 31  # a passage's place is its first byte and, in the lower bits, its size
GEAR = (np.arange(1, 257, dtype=np.uint64) * MIX * MIX >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: every step doubles the hash and adds the byte's number, modulo 2**32."""
    value = GEAR[data]
    for k in range(5):  # sums over 1, 2, 4 .. 32 bytes
        step = 1 << k
        longer = value.copy()
        longer[step:] += value[:-step] << np.uint32(step) if step < len(value) else 0
        value = longer
    return value


def chunks_of(text: bytes, bits: int, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks end - every 2**bits bytes on average, and at the end - and a digest of each.

    The text is hashed in parts that overlap by what the gear hash remembers, and the
    running sums behind the digests go on from part to part, so that these leave no trace.
    """
    ends, sums, down = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    total, data = np.zeros(1, np.uint64), np.frombuffer(text, np.uint8)
    for start in range(0, len(data), PART):
        before = min(start, 31)
        part = data[start:start + PART]
        end = np.flatnonzero(gear_hash(data[start - before:start + PART])[before:] >> np.uint32(32 - bits) == 0) + 1
        if start + len(part) == len(data) and (not len(end) or end[-1] < len(part)):
            end = np.append(end, len(part))
        up, back = (np.array(pow(base, start, 1 << 64), np.uint64) for base in (hashes.BASE, pow(hashes.BASE, -1, 1 << 64)))
        own = total + np.cumsum(hashes.numbers[part] * hashes.up[:len(part)]) * up
        ends.append(end + start)
        sums.append(own[end - 1])
        down.append(hashes.down[end] * back)
        total = own[-1:]
    end, sums, down = map(np.concatenate, (ends, sums, down))
    first = np.append(0, end)[:-1]
    sums, down = np.append(np.uint64(0), sums), np.append(np.uint64(1), down)
    return end, (((sums[1:] - sums[:-1]) * down[:-1]) ^ (end - first).astype(np.uint64)) * MIX


def passages_of(text: bytes, bits: int, shortest: int, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray]:
    """Digest and place of the shortest run of whole chunks, of ``shortest`` bytes at least, from each chunk on."""
    end, digest = chunks_of(text, bits, hashes)
    first = np.append(0, end)[:-1]
    last = np.searchsorted(end, first + shortest)
    last = last[last < len(end)]
    first, size = first[:len(last)], end[last] - first[:len(last)]
    if len(end) > PART:
        hashes = SpanHashes(len(end))
    sums = np.append(np.uint64(0), np.cumsum(digest * hashes.up[:len(digest)]))
    joint = (sums[last + 1] - sums[:len(last)]) * hashes.down[:len(last)]
    return ((joint ^ size.astype(np.uint64)) * MIX).view(np.int64), first << SIZE_BITS | size


def passages(docs: DataFrame, bits: int, shortest: int) -> DataFrame:
    """digest, doc, tag and place of every passage, and whether an earlier one of its batch is equal."""
    def run(batches):
        hashes = SpanHashes(PART)
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * 4]
            for doc, tag, text in zip(batch["doc"].to_pylist(), batch["tag"].to_pylist(), texts(batch)):
                digest, place = passages_of(text, bits, shortest, hashes)
                found.append([digest, np.full(len(digest), doc), np.full(len(digest), tag), place])
            digest, doc, tag, place = (np.concatenate(c) for c in zip(*found))
            # Copies of an earlier passage of this batch are settled and dealt out evenly.
            order = np.lexsort((place, tag, doc, digest))
            new = np.append(True, np.diff(digest[order]) != 0)[:len(order)]
            head = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
            settled = np.zeros(len(order), bool)
            settled[order] = (doc[order] != doc[head]) | (tag[order] != tag[head]) | (place[order] != place[head])
            digest[settled] = ((doc ^ tag << 40 ^ place * 31).view(np.uint64) * MIX).view(np.int64)[settled]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (digest, doc, tag.astype(np.int32), place, settled)],
                                             names=["digest", "doc", "tag", "place", "settled"])
    return docs.mapInArrow(run, "digest long, doc long, tag int, place long, settled boolean")


def remove_repeated_chunks(docs: DataFrame, bits: int = 4, shortest: int = 100) -> DataFrame:
    """Replace ``text`` by what is left of it, and add n_removed (bytes) for every row.

    Chunks average 2**bits bytes. Only what stands in an earlier place as one string
    of ``shortest`` bytes or more goes; less than a chunk may stay at either end of it.
    Documents come in the order of doc_id, a null before all others. A null text
    is empty. Rows with equal id and text get equal results and don't remove each
    other; rows with equal id and other texts are separate documents in the order of a hash.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_removed")]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 22)).cast("int").alias("tag"))
    found = passages(keyed.select("doc", "tag", "text"), bits, shortest)
    equal = Window.partitionBy("digest").orderBy("doc", "tag", "place")
    copies = (found.withColumn("later", F.col("settled") | (F.rank().over(equal) > 1)).where("later")
              .groupBy("doc", "tag").agg(F.array_sort(F.collect_set("place")).alias("copies")))
    joined = keyed.join(cut_lineage(copies), ["doc", "tag"], "left").drop("doc", "tag")

    def work(batch):
        kept, removed = [], []
        for text, copied in zip(texts(batch), batch["copies"]):
            if copied.values is None:
                kept.append(text.decode())
                removed.append(0)
                continue
            place = copied.values.to_numpy()
            first = place >> SIZE_BITS
            end = np.maximum.accumulate(first + (place & (1 << SIZE_BITS) - 1))
            new = np.append(True, first[1:] > end[:-1])
            first, end = first[new], end[np.append(new[1:], True)]
            edges = np.concatenate([[0], np.column_stack([first, end]).ravel(), [len(text)]]).tolist()
            rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(rest.decode("utf-8", "ignore"))
            removed.append(len(text) - len(rest))
        return [pa.array(kept, pa.string()), pa.array(removed, pa.int64())]
    return add_columns(joined, "text string, n_removed long", lambda: work).select(*kept, "text", "n_removed")
