"""Segmentation: features and z-scores against SQL, model laws, planted clusters."""

import math

import pytest

from gamelens.operators import segmentation as seg


def test_scaler_maps_constant_column_to_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "user_id bigint, x double, y double")
    got = {r.user_id: (r.x_z, r.y_z) for r in seg.scale_features(df, ("x", "y")).collect()}
    assert got == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0)}


def test_planted_clusters_are_recovered(spark):
    # Three well separated groups of made-up players.
    rows = []
    for g, (a, s, c) in enumerate([(20.0, 5.0, 2), (40.0, 100.0, 30), (60.0, 10.0, 80)]):
        for i in range(30):
            rows.append((g * 100 + i, a + (i % 3), s + (i % 5), c + (i % 4)))
    df = spark.createDataFrame(rows, "user_id bigint, age double, total_spent double, ad_clicks bigint")
    segments = seg.fit_segments(df)
    got = seg.segment_users(df, segments).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.user_id // 100, set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def _brute_transitions(assigned_rows):
    """(month, next_month, from, to) -> players, from (user_id, month, cluster) rows."""
    import datetime as dt
    by_user = {}
    for r in assigned_rows:
        by_user.setdefault(r.user_id, {})[r.month] = r.cluster
    counts = {}
    for months in by_user.values():
        for m, c in months.items():
            nxt = dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
            if nxt in months:
                key = (m, nxt, c, months[nxt])
                counts[key] = counts.get(key, 0) + 1
    return counts


def test_segment_transitions_small_case(spark):
    import datetime as dt
    may, jun, jul = dt.date(2025, 5, 1), dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    # Made-up player-months in three far-apart groups around 0, 100 and 1000.
    rows = []
    for i, base in enumerate((0.0, 100.0, 1000.0)):
        for j in range(4):
            rows.append((100 + 10 * i + j, may, base + j, base + j, float(base + j)))
    # Player 1 stays low, player 2 climbs from the middle to the top group,
    # player 3 skips June, so May and July are no pair of consecutive months.
    rows += [(1, may, 1.0, 1.0, 1.0), (1, jun, 2.0, 2.0, 2.0),
             (2, may, 101.0, 101.0, 101.0), (2, jun, 1001.0, 1001.0, 1001.0),
             (3, may, 0.5, 0.5, 0.5), (3, jul, 0.5, 0.5, 0.5)]
    monthly = spark.createDataFrame(rows, "user_id bigint, month date, age double, total_spent double, ad_clicks double")
    segments = seg.fit_segments(monthly)
    got = {(r.month, r.next_month, r.from_cluster, r.to_cluster): (r.n_players, r.share)
           for r in seg.segment_transitions(monthly, segments).collect()}
    assert got == {(may, jun, 0, 0): (1, 1.0), (may, jun, 1, 2): (1, 1.0)}
