"""Judges captured pages by the block lists that were in force when they were fetched.

Dated list entries become intervals of validity. Every capture then looks up the
entries that cover its address, host suffix by host suffix and path by path, and
keeps those whose interval holds its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamelens.session import cut_lineage


def validity(entries: DataFrame) -> DataFrame:
    """pattern, since and until (null: still listed) of every time a pattern was listed.

    Takes pattern, day and listed (false: taken off the list). Of several entries
    for a pattern on one day, listing wins, which leaves a row per pattern and day
    at most. Entries with a null are left out.
    """
    daily = (entries.where("pattern is not null and day is not null and listed is not null")
             .groupBy(F.lower(F.trim("pattern")).alias("pattern"), F.col("day").cast("date").alias("since"))
             .agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("pattern").orderBy("since")
    return daily.withColumn("until", F.lead("since").over(following)).where("listed").drop("listed")


def address_keys(url: Column) -> Column:
    """All patterns that cover an address: its host and parent domains, and the host with each leading part of the path."""
    bare = F.regexp_replace(F.regexp_replace(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?", ""), r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/:]*)", 1))
    path = F.filter(F.split(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1), "/"), lambda x: x != "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(path) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(path), F.lit(1))),
        lambda i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(path, F.lit(1), i), "/")))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``pattern`` (the longest in force) to every capture (url, fetched_at).

    The verdict depends on address and day alone, so each pair is judged once. A
    null address or time is never blocked.
    """
    day = F.to_date("fetched_at")
    pairs = captures.select(F.col("url").alias("address"), day.alias("on")).where(
        "address is not null and on is not null").distinct()
    # Both sides of the joins are written, so that Spark can split a very common domain or address over tasks.
    listed = cut_lineage(validity(entries))
    found = (pairs.withColumn("key", F.explode(address_keys(F.col("address")))).alias("c")
             .join(listed.alias("e"), (F.col("c.key") == F.col("e.pattern")) & (F.col("on") >= F.col("since"))
                   & (F.col("until").isNull() | (F.col("on") < F.col("until"))))
             .groupBy("address", "on").agg(F.max(F.struct(F.length("key").alias("n"), "key")).alias("hit")))
    found = cut_lineage(found)
    rest = captures.drop("blocked", "pattern")
    return (rest.join(found, (rest["url"] == found["address"]) & (F.to_date(rest["fetched_at"]) == found["on"]), "left")
            .select(*[rest[c] for c in rest.columns], F.col("hit").isNotNull().alias("blocked"), F.col("hit.key").alias("pattern")))
