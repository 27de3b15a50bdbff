"""Readers and writers for the raw tables.

Tables live in one folder, one Parquet file (or folder of files) per table,
named ``<table>.parquet``. Readers always apply the declared schema, so a scan
never infers types and the projection and filters of a job reach the Parquet
reader (column pruning, pushed filters).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamelens.session import cut_lineage
from gamelens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_delivered(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Raw tables with the columns they were delivered with, for jobs that check the delivery."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in names}


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


# Timestamps in CSV keep their microseconds and zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV with a header line.

    With a schema the file is read once; without one, Spark infers the types
    in an extra pass, which is only sensible for small exploratory files.
    """
    reader = spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV with a header, timestamps to the microsecond."""
    df.write.mode(mode).option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet. Overwrite replaces an earlier copy as a whole."""
    df.write.mode(mode).parquet(path)


def snake_case(name: str) -> str:
    """userSessionId -> user_session_id; a bare ``timestamp`` column becomes ``ts``."""
    if name == "timestamp":
        return "ts"
    out = []
    for ch in name.strip():
        if ch.isupper() and out and out[-1] != "_":
            out.append("_")
        out.append(ch.lower())
    return "".join(out).replace("-", "_").replace(" ", "_")


def read_game_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of a game table whose header uses camelCase names.

    Headers are mapped to the table's snake_case names and every known column
    is cast to its declared type by name, so the export's column order does not
    matter and no inference pass is run. Columns the schema does not know are
    passed through as text, after the known ones.
    """
    raw = spark.read.option("header", True).csv(path)
    renamed = raw.toDF(*[snake_case(c) for c in raw.columns])
    known = {f.name: f.dataType for f in SCHEMAS[name].fields}
    typed = [F.col(c).cast(known[c]).alias(c) for c in known if c in renamed.columns]
    extra = [F.col(c) for c in renamed.columns if c not in known]
    return renamed.select(*typed, *extra)


# Lines that are sorted together where records go over several lines.
LINES_PER_PIECE = 1 << 12


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, ``record``, without the headers; line breaks inside quotes stay.

    Each block of a file is read by a task of its own. A line with an odd number of quotes
    begins or ends a record over several lines. These lines are counted in each piece of a
    few thousand lines, then over the pieces, so no task needs to see a whole file. Only
    pieces that hold a header or a part of such a record are sorted; in all others, each
    line is a record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
        (F.length("value") - F.length(F.translate("value", '"', ""))).alias("quotes"))
    # Written, as another read may cut the files into other blocks and number the lines differently.
    lines = cut_lineage(lines.select(
        F.xxhash64("file").alias("file"), "block", F.expr(f"line div {LINES_PER_PIECE}").alias("piece"), "line", "text",
        (F.col("quotes") % 2).alias("odd")))
    piece = ["file", "block", "piece"]
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    mixed = cut_lineage(
        lines.groupBy(piece).agg(F.sum("odd").alias("odd"))
        .select(*piece, "odd", (F.sum("odd").over(in_file) - F.col("odd")).alias("earlier"),
                (F.row_number().over(in_file) == 1).alias("has_header"))
        .where("has_header or odd > 0 or earlier % 2 = 1").drop("odd"))

    in_piece = Window.partitionBy(piece).orderBy("line")
    marked = (lines.join(mixed, piece)
              .select("file", "block", "line", "text", "odd",
                      (F.col("earlier") + F.sum("odd").over(in_piece) - F.col("odd")).alias("earlier"),
                      (F.col("has_header") & (F.row_number().over(in_piece) == 1)).alias("is_header"))
              .where("not is_header").withColumn("goes_on", F.col("earlier") % 2 == 1))
    # All lines of a record have the same number of odd lines up to its first one.
    joined = (marked.where("goes_on or odd = 1")
              .groupBy("file", (F.col("earlier") + (~F.col("goes_on")).cast("int")).alias("record"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("lines"))
              .select(F.array_join("lines.text", "\n").alias("record")))
    alone = marked.where("not goes_on and odd = 0").select(F.col("text").alias("record"))
    whole = lines.join(mixed, piece, "left_anti").select(F.col("text").alias("record"))
    return (whole.union(alone).union(joined)
            .select(F.regexp_replace("record", "\r$", "").alias("record")).where("trim(record) <> ''"))


# Stands for a missing value while an export is read, so that empty text stays
# apart from it. Unicode keeps this code point out of exchanged text.
_MISSING = "\uffff"


def read_export(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a game table's CSV export, and the records that are damaged.

    Headers are camelCase, in any order; quotes are doubled inside quoted text,
    which may span lines. A record is damaged when it has too few or too many
    fields or a value that doesn't fit its column's type. Damaged records keep
    the delivered column names and text. A large file is read by many tasks.
    """
    delivered = spark.read.options(header=True, escape='"').csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in [*delivered, "_record"])
    options = {"escape": '"', "nullValue": _MISSING, "columnNameOfCorruptRecord": "_record"}
    # Written after parsing: a filter on the fields would otherwise parse a record again for each of them.
    records = cut_lineage(read_records(spark, path).select(F.from_csv("record", schema, options).alias("fields"))).select("fields.*")
    source = {snake_case(c): F.col(f"`{c}`") for c in delivered}
    typed = {f.name: source.get(f.name, F.lit(None)).try_cast(f.dataType) for f in SCHEMAS[name].fields}
    fits = F.col("_record").isNull()
    for column, value in typed.items():
        if column in source:
            fits = fits & (source[column].isNull() | value.isNotNull())
    return records.where(fits).select(*[v.alias(c) for c, v in typed.items()]), records.where(~fits)
