"""Idempotent, batch-by-batch upsert of newly arrived rows into a keyed table.

The target is a Parquet table partitioned by ``_batch``: each partition holds
the rows first inserted by that batch. Merging batch N keeps the batch's rows
whose key is not in any partition before N and writes them, in overwrite
mode, to partition N. Re-merging a batch therefore rewrites the same rows,
and a restart after a stop (which replays the last uncommitted batch) can
neither lose nor double a key.

Copies of a row are identical, so they fall on the same day. With the day of
each row given, partitions are filed by day too, and a batch is compared only
with the stored rows of its own days, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _existing(spark, target_path: str):
    try:
        return spark.read.parquet(target_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def merge_batch(batch: DataFrame, batch_id: int, target_path: str, key: str, day: Column | None = None) -> None:
    """Insert the batch's rows with new keys; a known key keeps its stored row."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    target = _existing(spark, target_path)
    path = f"{target_path}/_batch={batch_id}"
    if day is not None:
        # Rows without a day share one.
        day = F.coalesce(day, F.lit("1970-01-01").cast("date"))
        fresh = fresh.withColumn("_day", day)
        if target is not None and "_day" in target.columns:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            target = target.where(F.col("_day").isin(days))
    if target is not None:
        fresh = fresh.join(target.where(F.col("_batch") < batch_id).select(key), key, "left_anti")
    if day is None:
        fresh.write.mode("overwrite").parquet(path)
    else:
        fresh.hint("rebalance", "_day").write.mode("overwrite").partitionBy("_day").parquet(path)


def merged_table(spark, target_path: str) -> DataFrame:
    """The target table without the columns it is filed by."""
    return spark.read.parquet(target_path).drop("_batch", "_day")
