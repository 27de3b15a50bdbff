"""Sources, the result table of closed windows, and running a stream until its input is consumed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.sources.schemas import SCHEMAS

OPEN = "_batch=-1"  # the part of a result table that holds windows still open when the stream ended


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30,
                 files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of its files, oldest first.

    ``data_dir/<name>.parquet`` may be a folder of files (a landing folder)
    or a single file; a single file is picked out of its folder by name. A
    micro-batch takes files up to ``bytes_per_batch``, or ``files_per_batch`` files.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit).option("latestFirst", False)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def open_windows(spark: SparkSession, checkpoint_path: str, columns: list[str]) -> DataFrame | None:
    """The windows that a stopped stream still holds in its state; None before its first batch.

    ``columns`` name the stream's grouping columns, then its aggregates, each
    of which must keep a single value (a count, a sum of doubles, a minimum or a maximum).
    """
    try:
        operators = spark.read.format("state-metadata").load(checkpoint_path)
        held = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
        state = spark.read.format("statestore").option("operatorId", held).load(checkpoint_path)
    except PySparkException as exc:
        if not (exc.getCondition() or "").startswith("STDS_"):
            raise
        return None
    # Aggregates of one kind bear the same name in the state, so fields are named before they are read.
    fields = iter(columns)
    named = {part: T.StructType([T.StructField(next(fields), held.dataType) for held in state.schema[part].dataType])
             for part in ("key", "value")}
    return state.select(*[F.col(part).cast(kind).alias(part) for part, kind in named.items()]).select("key.*", "value.*")


def run_stream(windows: DataFrame, table_path: str, checkpoint_path: str,
               finish: Callable[[DataFrame], DataFrame] = lambda rows: rows, add_open: bool = True) -> DataFrame:
    """Run a windowed aggregate over everything available now, then stop; returns its result table.

    A window's rows pass through ``finish`` and are written once, by the
    batch in which the window closes, to that batch's own folder: a batch
    replayed after a failure rewrites the same folder. With ``add_open``, the
    windows still open at the end follow; the next run takes them out again
    before it starts. Running again with the same paths resumes after the
    last committed batch.
    """
    spark = windows.sparkSession
    result = finish(windows).schema
    nothing = spark.createDataFrame([], result)
    nothing.write.mode("overwrite").parquet(f"{table_path}/{OPEN}")

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{table_path}/_batch={batch_id}")

    query = (windows.writeStream.outputMode("append").foreachBatch(write)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    still_open = open_windows(spark, checkpoint_path, windows.columns) if add_open else None
    if still_open is not None:
        finish(still_open).write.mode("overwrite").parquet(f"{table_path}/{OPEN}")
    return spark.read.schema(result).parquet(table_path).select(*result.names)
