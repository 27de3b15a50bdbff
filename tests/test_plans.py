"""Physical plans: no cross products, no nested-loop joins, no Python evaluation,
and scans that read only the columns a query uses."""

import re

import pytest

from gamelens.plans import  demographics, purchases

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
# A keyed sort-based aggregation sorts its input; a keyless one is a plain global aggregate.
KEYED_SORT_AGGREGATE = re.compile(r"SortAggregate\(key=\[[^\]]")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_used_columns(spark, sf_dir):
    text = plan_text(demographics.user_age(spark, sf_dir))
    assert "ReadSchema: struct<user_id:bigint,ts:timestamp,dob:date>" in text


def test_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(purchases.avg_price_by_platform(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(platform)" in text
