"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import duckdb_rows, mismatches
from tickframe import jobs
from tickframe.oracles import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_rows(folder, ORACLES[name])
    assert mismatches(got, want) == []


@pytest.mark.parametrize("name", ["build_bar_features", "quarantine_bad_bars", "bar_quality_report",
                                  "load_price_files", "scan_watchlist_bars", "merge_bar_versions"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder next to the scale folders")
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_rows(folder, ORACLES[name])
    assert mismatches(got, want) == []
