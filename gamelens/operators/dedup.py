"""Once-per-id views of the at-least-once raw tables.

The collectors re-send rows; a re-sent row is identical to the first copy.
Deduplicating on the id column is a hash aggregation: copies are first merged
inside each map task, so even a heavily repeated id sends at most one row per
task through the shuffle, and the shuffle is keyed by a near-unique id, so it
never concentrates on a hot player. Columns a job does not use are pruned
before the shuffle.

Keeping "any copy" of a string column would need a sort-based aggregation
(string buffers do not fit Spark's hash aggregation map). Because copies are
identical in every column, a job that needs string columns passes
``columns`` instead: the id and those columns are deduplicated as whole rows,
which stays a hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


_UNIQUE_MARK = "_gamelens_once_per_id"


def mark_unique(df: DataFrame) -> DataFrame:
    """Declare ``df`` already once per id (say, a cached or written clean copy),
    so that the metrics use it as it is instead of deduplicating it again."""
    setattr(df, _UNIQUE_MARK, True)
    return df


def once_per_id(df: DataFrame, ids, columns=None) -> DataFrame:
    """``df`` once per id; with ``columns``, only the ids and those columns."""
    ids = [ids] if isinstance(ids, str) else list(ids)
    keep = None if columns is None else ids + [c for c in columns if c not in ids]
    if getattr(df, _UNIQUE_MARK, False):
        return df if keep is None else df.select(*keep)
    if keep is None:
        return df.dropDuplicates(ids)
    return df.select(*keep).distinct()


def purchases(buys: DataFrame, columns=None) -> DataFrame:
    """buy_clicks once per tx_id."""
    return once_per_id(buys, "tx_id", columns)


def ad_clicks(ads: DataFrame, columns=None) -> DataFrame:
    """ad_clicks once per tx_id."""
    return once_per_id(ads, "tx_id", columns)


def game_clicks(clicks: DataFrame, columns=None) -> DataFrame:
    """game_clicks once per click_id."""
    return once_per_id(clicks, "click_id", columns)


def messages(items: DataFrame, columns=None) -> DataFrame:
    """chat_items once per item_id."""
    return once_per_id(items, "item_id", columns)


def users(users_df: DataFrame, columns=None) -> DataFrame:
    """users once per user_id."""
    return once_per_id(users_df, "user_id", columns)


def session_markers(sessions: DataFrame, columns=None) -> DataFrame:
    """user_sessions once per session and marker type (start or end)."""
    return once_per_id(sessions, ["user_session_id", "session_type"], columns)
