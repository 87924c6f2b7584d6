"""Tests that compare each job's result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetgauge.plans.catalog import discover_jobs
from fleetgauge.plans.statements import has_statement, load_sql
from tests.building import LARGE_DATA_CONF
from tests.comparing import assert_matches_sql, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(filter(has_statement, JOBS))

# Jobs that use a different code path for hot keys or for tables too large to broadcast.
ADAPTIVE_JOBS = """
    alert_episodes apply_calibration arrival_disorder_report describe_numeric despike_readings distribution_drift
    flatline_runs forward_fill humidity_imputation iqr_outliers logger_backfill peer_drift quality_report
    rank_correlation reading_gaps resample_interpolate rolling_stats running_rainfall site_daily_report
    site_quantiles stream_alarm_transitions stream_anomaly_scoring stream_silence_alerts stream_sliding_stats
    time_weighted_daily_mean topic_partition_audit valid_range_filter zscore_outliers
    consumer_lag_report maintain_status_history recover_skipped_offsets variance_by_factor
""".split()

CASES = [
    *(("small", name) for name in JOBS_WITH_SQL),
    *(("odd", name) for name in JOBS_WITH_SQL),
    *(("awkward", name) for name in JOBS_WITH_SQL),
    *(("hot_keys", name) for name in ADAPTIVE_JOBS),
    *(("empty", name) for name in sorted(JOBS)),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_tables, odd_tables, awkward_tables, empty_tables):
    """Run the selected cases in a thread pool, since query planning dominates the runtime on tables this small."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(setting, value)
    setups = {
        "small": (spark, small_tables),
        "odd": (spark, odd_tables),
        "awkward": (spark, awkward_tables),
        "hot_keys": (large_data_session, awkward_tables),
        "empty": (spark, empty_tables),
    }

    def check_job(setup, name):
        session, tables = setups[setup]
        result = JOBS[name](session, tables)
        if setup == "awkward":
            assert run_sql(
                tables, load_sql(name)
            ), "the rows should give this job something to find"
        if has_statement(name):
            assert_matches_sql(result, tables, load_sql(name))
        elif name == "approx_column_cardinality":
            assert [
                (row.n_values, row.approx_distinct) for row in result.collect()
            ] == [(0, 0)] * 12
        else:
            assert result.collect() == []

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["setup"], case["name"]): pool.submit(check_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_job_returns_expected_result(outcomes, setup, name):
    outcomes[setup, name].result()
