"""Removal of long repeated byte strings by external induced suffix sorting.

A byte is removed when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further left in the same one.

Sorting every suffix of a corpus would write many times its size to disk. As in
induced sorting, only sampled suffixes are sorted, and the order of the others
follows from theirs:

1. Every string of ``length`` bytes names one sampled suffix: the smallest hash
   among its first positions. Equal strings name equal suffixes, so a suffix
   whose opening bytes occur once can't be part of a repeat and is dropped.
2. Samples with the same surroundings form a class; all strings of all but its
   first member start earlier. Spark's spilling sort finds the classes.
3. The first members that share their opening with another class are dealt to
   shards by that opening and sorted by Spark, on disk where memory is short.
   Reading them in suffix order gives common-prefix lengths; each round then
   prepends one byte, orders the tuples (byte, rank of the suffix after it) and
   carries the common-prefix lengths along. Runs of ``length`` or more are the
   repeats.

A passage that stands in very many documents, each time among other words, gives
one opening too many first members for one task. Their strings are told apart by
digest instead, which is summed up before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelens.llm.buffers import MIX, SpanHashes, byte_view, words_at
from gamelens.session import cut_lineage

OPENING = 32  # bytes that two samples must share before their surroundings are compared
CHUNK = 1 << 18  # bytes hashed at a time, so that temporary arrays stay small
ROWS = 20_000  # sorted tuples taken into one induction, more only if they share an opening
CROWDED = 50_000  # first members of one opening from which their strings are told apart by digest

# Where a sample lies: first string it serves, bytes from there to the sample, strings
# served after the first, and a tag of the text that tells apart documents of equal id.
AT_BITS, LEFT_BITS, SPAN_BITS, TAG_BITS = 32, 8, 8, 15


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def sample_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The sampled suffixes of texts that lie back to back.

    Returns, per sample, the row of its text, the first and last string start it
    serves (``at`` and ``at + span``, in the text), its own distance ``left`` from
    the first, a hash of its opening and one of all bytes of the strings it serves.
    """
    width = length - OPENING + 1
    hashes = SpanHashes(CHUNK + 2 * length)
    out: dict[str, list[np.ndarray]] = {k: [] for k in ("row", "at", "left", "span", "opening", "around")}
    for start in range(0, max(0, len(data) - length + 1), CHUNK):
        part = data[start:start + CHUNK + length - 1]
        eight = words_at(part)
        with np.errstate(over="ignore"):
            order = (eight * MIX) & np.uint64(0xFFFFFFFF00000000)
            order |= np.arange(len(order), dtype=np.uint64)
            best = (window_minimum(order, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)[:len(part) - length + 1]
            new = np.ones(len(best), bool)
            new[1:] = best[1:] != best[:-1]
            cuts = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, start + len(best))] - start
            new[cuts] = True
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(best)) - 1
            row = np.searchsorted(offsets, first + start, side="right") - 1
            last = np.minimum(last, offsets[row + 1] - start - length)
            inside = last >= first
            first, last, row = first[inside], last[inside], row[inside]
            sample = best[first]
            opening = np.zeros(len(first), np.uint64)
            for k in range(0, OPENING, 8):
                opening = (opening ^ eight[sample + k]) * MIX
                opening ^= opening >> np.uint64(31)
            around = hashes.of(part, first, last + length)
            around = (around ^ (last - first).astype(np.uint64)) * MIX
        for key, value in zip(out, (row, first + start - offsets[row], sample - first, last - first,
                                    opening.view(np.int64), around.view(np.int64))):
            out[key].append(value)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}


def _sampler(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = sample_suffixes(*byte_view(batch["text"]), length)
            place = ((s["at"] << LEFT_BITS | s["left"]) << SPAN_BITS | s["span"]) << TAG_BITS
            place |= batch["tag"].to_numpy()[s["row"]]
            doc = batch["doc"].to_numpy()[s["row"]]
            opening, around = s["opening"], s["around"]
            # Members of a class that follow another in this batch are settled, so
            # they need not meet the others: deal them out evenly.
            order = np.lexsort((place, doc, around, opening))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(opening[order]) != 0) | (np.diff(around[order]) != 0)
            first = order[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else order
            settled = np.zeros(len(order), bool)
            settled[order] = (doc[order] != doc[first]) | (place[order] != place[first])
            # Two classes show that an opening is shared; further ones need only meet their own members.
            shared = np.zeros(len(order), bool)
            if len(order) > 2:
                heads = order[new]
                shared[heads[2:]] = opening[heads[2:]] == opening[heads[:-2]]
            opening[settled] = ((doc ^ place).view(np.uint64) * MIX).view(np.int64)[settled]
            opening[shared] ^= around[shared]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (opening, around, doc, place, settled, shared)],
                                             names=["opening", "around", "doc", "place", "settled", "shared"])
    return run


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    place = place >> TAG_BITS
    return (place >> (LEFT_BITS + SPAN_BITS), place >> SPAN_BITS & (1 << LEFT_BITS) - 1, place & (1 << SPAN_BITS) - 1)


def _surroundings(length: int):
    """The bytes right and left of each sample that its strings reach, read off the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            data = data.tobytes()
            samples = batch["samples"]
            rows = np.repeat(np.arange(len(batch)), np.diff(samples.offsets.to_numpy()))
            flat = samples.flatten()
            place, opening = flat.field("place").to_numpy(), flat.field("opening")
            at, left, span = _unpack(place)
            first = offsets[rows] + at
            middle = first + left
            end = first + span + length
            yield pa.RecordBatch.from_arrays(
                [opening, pa.array(batch["doc"].to_numpy()[rows]), pa.array(place),
                 pa.array([data[a:b] for a, b in zip(middle.tolist(), end.tolist())], pa.binary()),
                 pa.array([data[a:b] for a, b in zip(first.tolist(), middle.tolist())], pa.binary())],
                names=["opening", "doc", "place", "suffix", "before"])
    return run


def _padded(column: pa.Array, width: int, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bytes as a matrix; ``from_end`` puts each row's last byte first."""
    data, offsets = byte_view(column)
    lengths = np.diff(offsets)
    step = np.arange(width)
    index = (offsets[1:, None] - 1 - step) if from_end else (offsets[:-1, None] + step)
    inside = step < lengths[:, None]
    matrix = np.zeros((len(lengths), width), np.uint8)
    matrix[inside] = data[index[inside]]
    return matrix, lengths


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of values[low..high], both included, for many ranges."""
    if not len(low):
        return np.zeros(0, values.dtype)
    level = np.log2(high - low + 1).astype(np.int64)
    table, out = values, np.empty(len(low), values.dtype)
    for k in range(int(level.max()) + 1):
        if k:
            table = np.minimum(table[:-(1 << k - 1)], table[1 << k - 1:])
        own = level == k
        out[own] = np.minimum(table[low[own]], table[high[own] + 1 - (1 << k)])
    return out


def induce(suffix: np.ndarray, suffix_length: np.ndarray, before: np.ndarray, before_length: np.ndarray,
           place: np.ndarray, length: int) -> np.ndarray:
    """Mark the strings that repeat an earlier one.

    ``suffix`` is in suffix order. Column d of the result stands for the string
    that starts d bytes before the sample; ``place`` ranks samples by position.
    """
    n, rounds = len(suffix), before.shape[1] + 1
    marks = np.zeros((n, rounds), bool)
    order = np.arange(n)
    common = np.zeros(n, np.int16)
    if n > 1:
        differ = suffix[1:] != suffix[:-1]
        equal = np.where(differ.any(axis=1), differ.argmax(axis=1), suffix.shape[1])
        common[1:] = np.minimum(equal, np.minimum(suffix_length[1:], suffix_length[:-1]))
    for d in range(rounds):
        if d:
            # Drop samples whose strings start later, and those too unlike both neighbours.
            near = common.copy()
            near[:-1] = np.maximum(near[:-1], common[1:])
            kept = np.flatnonzero((before_length[order] >= d) & (near >= length - (rounds - d)))
            symbol = before[order[kept], d - 1]
            by_symbol = np.argsort(symbol, kind="stable")
            kept, symbol = kept[by_symbol], symbol[by_symbol]
            longer = np.zeros(len(kept), np.int16)
            same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
            longer[same] = 1 + _range_minimum(common, kept[same - 1] + 1, kept[same])
            order, common = order[kept], longer
        if len(order) < 2:
            break
        heads = common < length
        earliest = np.minimum.reduceat(place[order], np.flatnonzero(heads))
        marks[order, d] = place[order] > earliest[np.cumsum(heads) - 1]
    return marks


def _inducer(length: int):
    width = length - OPENING

    def repeats(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        suffix, suffix_length = _padded(table["suffix"].chunk(0), length, False)
        before, before_length = _padded(table["before"].chunk(0), width, True)
        doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
        at, left, _ = _unpack(place)
        middle = at + left
        tag = place & (1 << TAG_BITS) - 1
        by_place = np.lexsort((middle, tag, doc))
        new = np.ones(len(doc), bool)
        for x in (doc, tag, middle):
            moved = x[by_place][1:] != x[by_place][:-1]
            new[1:] = moved if x is doc else new[1:] | moved
        rank = np.empty(len(doc), np.int64)
        rank[by_place] = np.cumsum(new)
        marks = induce(suffix, suffix_length, before, before_length, rank, length)
        edge = np.diff(np.pad(marks.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        row, near = np.nonzero(edge == 1)
        far = np.nonzero(edge == -1)[1] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(tag[row]), pa.array(middle[row] - far), pa.array(far - near)],
            names=["doc", "tag", "first", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            if sum(map(len, held)) < ROWS:
                continue
            table = pa.Table.from_batches(held)
            # Samples with another opening than the last may be finished.
            opening = table["opening"].to_numpy()
            done = int(np.flatnonzero(opening != opening[-1])[-1]) + 1 if (opening != opening[-1]).any() else 0
            if done:
                yield repeats(table.slice(0, done))
                held = table.slice(done).to_batches()
        if held:
            yield repeats(pa.Table.from_batches(held))
    return run


def _repeats_by_digest(tuples: DataFrame, length: int) -> DataFrame:
    """The strings of samples that also start earlier, found by digest; no task gets all copies of a string."""
    place = F.col("place")
    around = F.concat("before", "suffix")
    digests = F.transform(F.sequence(F.lit(1), F.length(around) - (length - 1)),
                          lambda at: F.unhex(F.md5(F.substring(around, at, F.lit(length)))))
    strings = cut_lineage(
        tuples.select("doc", place.bitwiseAND((1 << TAG_BITS) - 1).alias("tag"),
                      F.shiftright(place, LEFT_BITS + SPAN_BITS + TAG_BITS).alias("at"), F.posexplode(digests).alias("step", "digest"))
        .select("digest", F.struct("doc", "tag", (F.col("at") + F.col("step")).alias("first")).alias("string")))
    # Written, so that the join can split the rows of a frequent string.
    earliest = cut_lineage(strings.groupBy("digest").agg(F.min("string").alias("earliest")))
    return strings.join(earliest, "digest").where("string > earliest").select("string.*", F.lit(0).cast("long").alias("more"))


def _cutter(length: int):
    """Cut the strings that start in the given ranges out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                text = text.as_buffer()
                text = text.to_pybytes() if text is not None else b""
                values = ranges.values
                if values is None or not len(values):
                    kept.append(text)
                    removed.append(0)
                    spans.append([])
                    continue
                first = values.field("first").to_numpy()
                end = first + values.field("more").to_numpy() + length
                by_first = np.argsort(first, kind="stable")
                first, end = first[by_first], np.maximum.accumulate(end[by_first])
                new = np.append(True, first[1:] > end[:-1])
                first, end = first[new], end[np.append(new[1:], True)]
                edges = np.concatenate([[0], np.column_stack([first, end]).ravel(), [len(text)]]).tolist()
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(int((end - first).sum()))
                spans.append([{"first": a, "end": b} for a, b in zip(first.tolist(), end.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                names=["row", "kept", "n_removed", "spans"])
    return run


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts earlier out of ``text``.

    Takes doc_id, text and any other columns. Returns, for each input row, ``row``
    (a struct of all its columns but the text), kept (the bytes left, possibly
    part of a character at a cut), n_removed, and spans, the maximal removed runs
    as byte offsets:

    * a null text is empty; a null id comes before all others;
    * rows with equal id and text get equal results and don't remove each other;
      rows with equal id and other texts are separate documents in the order of a hash;
    * texts under ``length`` bytes stay whole.
    """
    texts = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << TAG_BITS)).alias("tag"))
    row_type = texts.schema["row"].dataType.simpleString()
    samples = (texts.select("doc", "tag", "text")
               .mapInArrow(_sampler(length), "opening long, around long, doc long, place long, settled boolean, shared boolean"))
    same_opening = Window.partitionBy("opening")
    same_class = Window.partitionBy("opening", "around").orderBy("doc", "place")
    repeated = (samples.repartition("opening").sortWithinPartitions("opening", "around", "doc", "place")
                .withColumn("others", F.min("around").over(same_opening) != F.max("around").over(same_opening))
                .withColumn("later", F.col("settled") | (F.rank().over(same_class) > 1))
                .where("later or others or shared")
                .withColumn("opening", F.when(F.col("shared"), F.col("opening").bitwiseXOR(F.col("around")))
                            .otherwise(F.col("opening")))
                .select("opening", "doc", "place", "later"))
    repeated = cut_lineage(repeated)
    first = repeated.where("not later")
    crowded = cut_lineage(first.groupBy("opening").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
                          .select("opening"))

    by_doc = texts.repartition("doc")
    tag = F.col("place").bitwiseAND((1 << TAG_BITS) - 1).alias("tag")

    def with_surroundings(samples: DataFrame) -> DataFrame:
        wanted = samples.groupBy("doc", tag).agg(F.collect_list(F.struct("opening", "place")).alias("samples"))
        # All joins read the whole rows, so that the texts are shuffled once.
        return (by_doc.join(wanted, ["doc", "tag"])
                .mapInArrow(_surroundings(length), "opening long, doc long, place long, suffix binary, before binary"))

    induced = (with_surroundings(first.join(crowded, "opening", "left_anti"))
               .repartition("opening").sortWithinPartitions("opening", "suffix")
               .mapInArrow(_inducer(length), "doc long, tag long, first long, more long"))
    if not crowded.isEmpty():
        induced = induced.unionByName(_repeats_by_digest(
            with_surroundings(first.join(crowded, "opening", "left_semi")), length))
    copied = repeated.where("later").select(
        "doc", tag, F.shiftright("place", LEFT_BITS + SPAN_BITS + TAG_BITS).alias("first"),
        F.shiftright("place", TAG_BITS).bitwiseAND((1 << SPAN_BITS) - 1).alias("more"))
    ranges = (induced.unionByName(copied).groupBy("doc", "tag")
              .agg(F.collect_list(F.struct("first", "more")).alias("ranges")))
    return (by_doc.join(ranges, ["doc", "tag"], "left")
            .mapInArrow(_cutter(length), f"row {row_type}, kept binary, n_removed long, "
                                         "spans array<struct<first: long, end: long>>"))
