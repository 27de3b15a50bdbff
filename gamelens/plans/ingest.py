"""Loading jobs: raw tables to typed tables, click tables to clean and
quarantine tables, chat tables to graph edge tables, and the incremental
merge of arriving game clicks.

Every job writes in overwrite mode (whole tables, or one batch partition), so
rerunning it after a stop leaves exactly the rows of a single run. Reported
counts are read back from the written tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelens.functions import complete_row, utc_date
from gamelens.operators import erasure, graph, references
from gamelens.operators.merge import merge_batch, merged_table
from gamelens.plans.sql_parts import complete_condition
from gamelens.session import cut_lineage, scratch_dir
from gamelens.sources import (ALL_TABLES, GAME_TABLES, SCHEMAS, read_delivered, read_export, read_table, read_tables,
                              table_path, write_table)
from gamelens.streaming.runner import table_stream

CLICK_TABLES = (("game_clicks", "click_id"), ("buy_clicks", "tx_id"), ("ad_clicks", "tx_id"))
# Independent table writes run this many at a time; each is a distributed job of its own.
WRITE_THREADS = 8


def _stack(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_game_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight game tables with their declared schemas and write each, unchanged,
    to ``out_dir/<table>``. Reports table_name, n_rows and n_columns of the written tables.
    The tables are written concurrently."""
    out_dir = out_dir or scratch_dir(spark, "tables")

    def load(name):
        path = os.path.join(out_dir, name)
        write_table(read_table(spark, data_dir, name), path)
        written = spark.read.parquet(path)
        return written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(written.columns)).cast("int").alias("n_columns"))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        return _stack(list(pool.map(load, GAME_TABLES)))


LOAD_GAME_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, CAST({len(SCHEMAS[t])} AS INT) AS n_columns FROM {t}"
    for t in GAME_TABLES)


def ingest_click_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each click table into a clean table (complete rows, once per id) at
    ``out_dir/clean/<table>`` and a quarantine table (incomplete rows as they
    came, repeats kept) at ``out_dir/quarantine/<table>``.
    Reports n_read, n_loaded and n_quarantined per table; the tables are
    processed concurrently."""
    out_dir = out_dir or scratch_dir(spark, "ingest")

    def ingest(table):
        name, key = table
        raw = read_table(spark, data_dir, name)
        ok = complete_row(raw)
        clean_path = os.path.join(out_dir, "clean", name)
        quarantine_path = os.path.join(out_dir, "quarantine", name)
        write_table(raw.where(ok).dropDuplicates([key]), clean_path)
        write_table(raw.where(~ok), quarantine_path)
        return spark.range(1).select(
            F.lit(name).alias("table_name"),
            raw.agg(F.count(F.lit(1))).scalar().alias("n_read"),
            spark.read.parquet(clean_path).agg(F.count(F.lit(1))).scalar().alias("n_loaded"),
            spark.read.parquet(quarantine_path).agg(F.count(F.lit(1))).scalar().alias("n_quarantined"))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        return _stack(list(pool.map(ingest, CLICK_TABLES)))


INGEST_CLICK_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_read, "
    f"count(DISTINCT {k}) FILTER (WHERE {complete_condition(t)}) AS n_loaded, "
    f"count(*) FILTER (WHERE NOT ({complete_condition(t)})) AS n_quarantined FROM {t}"
    for t, k in CLICK_TABLES)


def chat_edge_tables(items: DataFrame, chat_sessions: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    return {
        "create_chat": graph.create_chat(items),
        "part_of": graph.part_of(items),
        "owned_by": graph.owned_by(chat_sessions),
        "response_to": graph.response_to(responses),
        "interacts_with": graph.interaction_edges(responses, items),
    }


def ingest_chat_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five relationship tables of the chat graph to ``out_dir/<relationship>``
    (parallel reply edges kept) and report the edges of each. The tables are
    written concurrently."""
    out_dir = out_dir or scratch_dir(spark, "chat_graph")
    tables = chat_edge_tables(read_table(spark, data_dir, "chat_items"),
                              read_table(spark, data_dir, "chat_sessions"),
                              read_table(spark, data_dir, "chat_responses"))

    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        write_table(df, path)
        return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_edges"))
                .select(F.lit(name).alias("relationship"), "n_edges"))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        return _stack(list(pool.map(write, tables.items())))


INGEST_CHAT_GRAPH_SQL = """WITH m AS (SELECT DISTINCT ON (item_id) * FROM chat_items),
au AS (SELECT item_id, user_id FROM m WHERE user_id IS NOT NULL)
SELECT 'create_chat' AS relationship, (SELECT count(*) FROM au) AS n_edges
UNION ALL SELECT 'part_of', (SELECT count(*) FROM m)
UNION ALL SELECT 'owned_by', (SELECT count(*) FROM chat_sessions)
UNION ALL SELECT 'response_to', (SELECT count(*) FROM chat_responses)
UNION ALL SELECT 'interacts_with', (SELECT count(*) FROM chat_responses r
  JOIN au a ON a.item_id = r.item_id JOIN au b ON b.item_id = r.parent_item_id)"""


def merge_click_stream(spark: SparkSession, data_dir: str, target_path: str, checkpoint_path: str,
                       files_per_batch: int | None = None) -> None:
    """Merge the game-click files not yet merged, batch by batch, into the target.

    The stream's checkpoint commits progress per batch; a restart resumes after
    the last committed batch and replays an interrupted one, which the
    per-batch overwrite makes harmless.
    """
    stream = table_stream(spark, data_dir, "game_clicks", files_per_batch=files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, target_path, "click_id", utc_date("ts")))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_click_merge(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The clean click table after merging all arrived game clicks, one row per click_id."""
    base = work_dir or scratch_dir(spark, "click_merge")
    target = os.path.join(base, "clicks")
    merge_click_stream(spark, data_dir, target, os.path.join(base, "checkpoint"))
    return merged_table(spark, target).select(*SCHEMAS["game_clicks"].fieldNames())


INCREMENTAL_CLICK_MERGE_SQL = "SELECT DISTINCT ON (click_id) * FROM game_clicks"


def load_csv_exports(spark: SparkSession, exports_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eight CSV exports ``exports_dir/<table>.csv`` into typed tables at ``out_dir/loaded/<table>``.

    A record with a value that doesn't fit its column's type goes whole, as
    delivered, to ``out_dir/rejected/<table>``. Reports the records of each
    export, those loaded and rejected, and the non-null values loaded.
    """
    out_dir = out_dir or scratch_dir(spark, "exports")

    def load(name):
        loaded, rejected = (os.path.join(out_dir, kind, name) for kind in ("loaded", "rejected"))
        good, bad = read_export(spark, os.path.join(exports_dir, f"{name}.csv"), name)
        write_table(good, loaded)
        write_table(bad, rejected)
        values = reduce(Column.__add__, [F.count(c) for c in good.columns])
        return (spark.read.parquet(loaded).agg(F.count(F.lit(1)).alias("n_loaded"), values.alias("n_values"))
                .withColumn("n_rejected", spark.read.parquet(rejected).agg(F.count(F.lit(1))).scalar())
                .select(F.lit(name).alias("table_name"), (F.col("n_loaded") + F.col("n_rejected")).alias("n_records"),
                        "n_loaded", "n_rejected", "n_values"))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        return _stack(list(pool.map(load, GAME_TABLES)))


def reference_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count ids that point to no row, per table and column, and write the rows that hold one to ``out_dir/<table>``."""
    out_dir = out_dir or scratch_dir(spark, "orphans")
    tables = read_tables(spark, data_dir, ALL_TABLES)
    ids = cut_lineage(references.referred_ids(tables))

    def quarantine(name):
        write_table(references.rows_with_orphans(tables[name], name, ids), os.path.join(out_dir, name))

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        list(pool.map(quarantine, sorted({source for source, *_ in references.REFERENCES})))
    return references.orphan_report(ids)


REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} x WHERE x.{key} = {t}.{c})) AS n_orphans "
    f"FROM {t}" for t, c, target, key in references.REFERENCES)


def erase_players(spark: SparkSession, data_dir: str, players: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the tables to ``out_dir/<table>.parquet`` without the players whose ``user_id`` is in ``players``.

    Reports, per table, the rows before, those deleted, those whose player was
    cleared, and the rows left. Stops with an error if a written table still holds
    one of the players. The raw tables are only read, and each written table is
    replaced as a whole, so the job can be run again after a stop.
    """
    out_dir = out_dir or scratch_dir(spark, "erased")
    tables = read_delivered(spark, data_dir, erasure.ERASED_TABLES)
    players = cut_lineage(players.select("user_id"))
    rows = F.count(F.lit(1))

    def erase(item):
        name, left = item
        path = table_path(out_dir, name)
        write_table(left, path)
        written = spark.read.schema(left.schema).parquet(path)
        if "user_id" in written.columns and not written.join(players, "user_id", "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds players who are to be erased")
        known = F.count("user_id") if name == "chat_sessions" else F.lit(0)
        before = tables[name].agg(rows.alias("n_rows"), known.alias("known"))
        return before.select(
            F.lit(name).alias("table_name"), "n_rows", "known", written.agg(rows).scalar().alias("n_left"),
            written.agg(known).scalar().alias("known_left")).select(
            "table_name", "n_rows", (F.col("n_rows") - F.col("n_left")).alias("n_deleted"),
            (F.col("known") - F.col("known_left")).cast("bigint").alias("n_cleared"), "n_left")

    with ThreadPoolExecutor(WRITE_THREADS) as pool:
        return _stack(list(pool.map(erase, erasure.erase_players(tables, players).items())))
