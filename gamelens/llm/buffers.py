"""Work on whole Arrow batches: text columns as NumPy bytes, and columns added by Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number of well-spread bits, for multiplicative hashing
ROWS_AT_A_TIME = 1_000  # rows whose new columns are held in memory together


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes back to back, and the n + 1 offsets that cut them into rows.

    A null row is empty. Nothing is copied but the offsets.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position as one number (overlapping, not copied)."""
    if len(data) < 8:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    return np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))


def add_columns(df: DataFrame, new: str, begin: Callable[[], Callable[[pa.RecordBatch], list]],
                rows: int = ROWS_AT_A_TIME) -> DataFrame:
    """Add columns that Python works out from whole Arrow batches, keeping every row and its other columns.

    ``begin`` runs once per task and returns the function that turns a batch into
    the new columns, declared in ``new`` as "name type, ...". As with withColumn,
    a column of the same name is replaced. At most ``rows`` rows are worked on together.
    """
    added = StructType.fromDDL(new)
    kept = [f for f in df.schema.fields if f.name.lower() not in {a.name.lower() for a in added}]
    names = [f.name for f in kept]
    schema = StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for whole in batches:
            for start in range(0, len(whole), rows):
                batch = whole.slice(start, rows)
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(batch)]
                yield pa.RecordBatch.from_arrays([batch[n] for n in names] + new, names=schema.names)

    return df.mapInArrow(run, schema)


def apart(docs: DataFrame) -> DataFrame:
    """The text, and ``row`` with all other columns, so that a new column can't meet one of the same name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")


def together(found: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of what ``apart`` returned."""
    return found.select(*[F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in columns])


def texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a batch; a null is empty."""
    for text in batch["text"].cast(pa.binary()):
        yield text.as_py() or b""


class SpanHashes:
    """Hashes of any spans of a byte array, from running sums; equal bytes have equal hashes wherever they stand."""

    BASE = 0xD6E8FEB86659FD93

    def __init__(self, longest: int):
        numbers = np.arange(1, 257, dtype=np.uint64) * MIX
        numbers ^= numbers >> np.uint64(29)
        self.numbers = numbers * np.uint64(0xBF58476D1CE4E5B9)
        self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(longest, base, np.uint64)))
                              for base in (self.BASE, pow(self.BASE, -1, 1 << 64)))

    def of(self, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = np.append(np.uint64(0), np.cumsum(self.numbers[data] * self.up[:len(data)]))
        return (sums[end] - sums[first]) * self.down[first]
