"""The exploration job: every report is written, and written reports equal the
same metrics computed from the raw tables."""

import os

from gamelens.plans import exploration
from gamelens.sources import GAME_TABLES, read_tables
from tests.conftest import assert_rows_equal


def test_reports_equal_metrics_of_the_raw_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "exploration")
    listing = {r.report: (r.n_rows, r.path) for r in exploration.exploration_report(spark, odd_dir, out).collect()}
    direct = exploration.exploration_reports(read_tables(spark, odd_dir, GAME_TABLES))
    assert set(listing) == set(direct)
    for name, df in direct.items():
        n_rows, path = listing[name]
        assert path == os.path.join(out, name)
        written = spark.read.parquet(path)
        assert written.columns == df.columns, name
        assert n_rows == written.count()
        assert_rows_equal([tuple(r) for r in written.collect()], [tuple(r) for r in df.collect()], df.columns)
    for table, key in (("buy_clicks", "tx_id"), ("ad_clicks", "tx_id"), ("game_clicks", "click_id")):
        clean = spark.read.parquet(os.path.join(out, "clean", table))
        assert clean.count() == clean.select(key).distinct().count()
        assert clean.count() == spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).select(key).distinct().count()
