"""Checks that ids point to rows that exist, for the foreign keys of the game and chat tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pointing_to(table: str, key: str, column: str, *sources: str) -> list[tuple[str, str, str, str]]:
    return [(source, column, table, key) for source in sources]


# Table, column, the table it points to, and the column there.
REFERENCES = [
    *_pointing_to("users", "user_id", "user_id", "team_assignments", "user_sessions", "game_clicks",
                  "buy_clicks", "ad_clicks", "chat_sessions", "chat_items"),
    *_pointing_to("teams", "team_id", "team_id", "team_assignments", "user_sessions", "level_events",
                  "game_clicks", "buy_clicks", "ad_clicks", "chat_sessions"),
    *_pointing_to("team_assignments", "assignment_id", "assignment_id", "user_sessions"),
    *_pointing_to("user_sessions", "user_session_id", "user_session_id", "game_clicks", "buy_clicks", "ad_clicks"),
    *_pointing_to("chat_sessions", "session_id", "session_id", "chat_items"),
    *_pointing_to("chat_items", "item_id", "item_id", "chat_responses"),
    *_pointing_to("chat_items", "item_id", "parent_item_id", "chat_responses"),
]


def referred_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, id, n_rows, is_orphan: how often each id is used, and whether it points nowhere.

    Rows are counted per id before the join, so an id in very many rows is one
    row there. A null id is kept, and is no orphan.
    """
    used = [tables[name].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(target).alias("target"), "id", "n_rows")
            for name, column, target, _ in REFERENCES]
    targets = sorted({(target, key) for _, _, target, key in REFERENCES})
    known = [tables[target].select(F.lit(target).alias("target"), F.col(key).alias("id")).distinct()
             for target, key in targets]
    known = reduce(DataFrame.union, known).withColumn("found", F.lit(True))
    return (reduce(DataFrame.union, used).join(known, ["target", "id"], "left")
            .select("table_name", "column_name", "id", "n_rows",
                    (F.col("id").isNotNull() & F.col("found").isNull()).alias("is_orphan")))


def orphan_report(ids: DataFrame) -> DataFrame:
    """Rows, null ids and orphans per referring table and column; empty tables have a row too."""
    total = lambda on: F.coalesce(F.sum(F.when(on, F.col("n_rows"))), F.lit(0))
    every = ids.sparkSession.createDataFrame([r[:2] for r in REFERENCES], "table_name string, column_name string")
    return every.join(ids, ["table_name", "column_name"], "left").groupBy("table_name", "column_name").agg(
        total(F.lit(True)).alias("n_rows"), total(F.col("id").isNull()).alias("n_null"),
        total(F.col("is_orphan")).alias("n_orphans"))


def rows_with_orphans(rows: DataFrame, name: str, ids: DataFrame) -> DataFrame:
    """The rows of a table in which any id points nowhere, as they came."""
    marked, marks = rows, []
    for source, column, _, _ in REFERENCES:
        if source == name:
            mark = f"_orphan_{column}"
            orphans = ids.where(F.col("is_orphan") & (F.col("table_name") == name) & (F.col("column_name") == column))
            marked = marked.join(orphans.select(F.col("id").alias(mark)), F.col(column) == F.col(mark), "left")
            marks.append(mark)
    return marked.where(F.coalesce(*marks).isNotNull()).select(rows.columns)
