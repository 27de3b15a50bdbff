"""Table profiling: shapes, per-column summaries, completeness, previews.

Each profile is one aggregation pass per table (partial aggregates in every
task, a single tiny final merge), unpivoted into one row per column with
``inline``; tables are then stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gamelens.functions import complete_row


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, n_rows (every row, repeats counted), n_columns."""
    return _stack([
        df.agg(F.count(F.lit(1)).alias("n_rows"))
          .select(F.lit(name).alias("table_name"), "n_rows",
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ])


def profile_columns(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: data_type, count (non-null; NaN is a value), mean and
    sample stddev (numeric columns only), min and max rendered as text."""
    aggs, entries = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, NumericType)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None)).cast("double").alias(f"mean{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None)).cast("double").alias(f"sd{i}"),
            F.min(c).cast("string").alias(f"min{i}"),
            F.max(c).cast("string").alias(f"max{i}"),
        ]
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("count"), F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max")))
    summary = df.agg(*aggs).select(F.inline(F.array(*entries)))
    if table_name is not None:
        summary = summary.select(F.lit(table_name).alias("table_name"), "*")
    return summary


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _stack([profile_columns(df, name) for name, df in tables.items()])


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows with no null and no NaN (in ``subset``, default every column); repeats kept."""
    return df.where(complete_row(df, subset))


def completeness(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """n_rows, n_complete and n_dropped: what a drop of incomplete rows would remove."""
    out = (df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(complete_row(df)).alias("n_complete"))
             .withColumn("n_dropped", F.col("n_rows") - F.col("n_complete")))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def completeness_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _stack([completeness(df, name) for name, df in tables.items()])
