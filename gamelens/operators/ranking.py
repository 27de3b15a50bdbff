"""Top-n rankings: a global sort with a limit, planned as a bounded top-n
(TakeOrderedAndProject) so no task ever sorts the whole input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, metric: str, key: str, n: int) -> DataFrame:
    """The n rows with the largest ``metric``, ties broken by the smaller ``key``."""
    return df.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(n)


def preview(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """Up to n rows in no set order, or the first n by ``order_by``."""
    if order_by:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        return df.orderBy(*cols).limit(n)
    return df.limit(n)
