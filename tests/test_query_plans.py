"""Tests for physical plan properties that results on small inputs would not reveal."""

from __future__ import annotations

import re
from unittest.mock import MagicMock, patch

import pytest

from fleetgauge.plans.catalog import discover_jobs
from fleetgauge.session import configured
from fleetgauge.workspace import materialize, new_run_dir, get_shared_dir


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    def explain_job(name):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            discover_jobs()[name](spark, awkward_tables).explain()
        return capsys.readouterr().out

    return explain_job


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("band_alerts")
    assert "GreaterThanOrEqual(temperature,-50.0)" in plan
    assert (
        "ReadSchema: struct<reading_id:bigint,sensor_id:bigint,event_ts:timestamp_ntz,temperature:double>"
        in plan
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("handle_nulls", 0),
        ("drop_duplicate_readings", 1),
        ("latest_per_sensor", 1),
        ("valid_range_filter", 1),
        ("alert_episodes", 2),
        ("apply_calibration", 2),
        ("rolling_stats", 2),
        ("running_rainfall", 2),
    ],
)
def test_plan_has_no_unnecessary_shuffles(plan_of, name, n_shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == n_shuffles


@pytest.mark.parametrize(
    ("name", "n_shuffles_before", "n_shuffles_after"),
    [
        ("alert_episodes", 2, 4),
        ("apply_calibration", 1, 3),
        ("flatline_runs", 2, 4),
        ("forward_fill", 1, 3),
        ("rolling_stats", 2, 3),
        ("running_rainfall", 1, 5),
    ],
)
def test_sliced_series_deduplicates_archive_once(
    plan_of, as_if_large, name, n_shuffles_before, n_shuffles_after
):
    """Materialized rows are shuffled once more. The other downstream shuffles move only partial aggregates or results."""
    with patch(
        "fleetgauge.operators.series.materialize", side_effect=materialize
    ) as materialize_spy:
        plan_after = plan_of(name)
    (plan_before,) = (
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in materialize_spy.call_args_list
    )
    assert (
        len(re.findall(r"FileScan parquet \[reading_id", plan_before)) == 1
        and "FileScan" not in plan_after
    )
    assert [
        len(re.findall(r"\bExchange ", plan)) for plan in (plan_before, plan_after)
    ] == [n_shuffles_before, n_shuffles_after]


@pytest.mark.parametrize(
    "name", ["forward_fill", "apply_calibration", "running_rainfall", "site_quantiles"]
)
def test_hot_key_windows_are_partitioned_by_slice(plan_of, as_if_large, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize("name", ["hottest_sensors", "stratified_sample", "top_values"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "missing_hours",
        "time_features",
        "hourly_trend",
        "reading_gaps",
        "zscore_outliers",
    ],
)
def test_large_tables_use_equi_joins_without_broadcast(plan_of, as_if_large, name):
    assert not re.search(
        r"Cartesian|NestedLoop|BroadcastHashJoin \[(sensor|site)_id", plan_of(name)
    )


def test_run_dir_is_under_configured_shared_dir(spark):
    assert new_run_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_shared_dir_raises():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_change_points_compute_each_window_once(spark, awkward_tables, capsys):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        discover_jobs()["change_point_segments"](spark, awkward_tables).explain()
    plan = capsys.readouterr().out
    assert (plan.count("collect_list("), plan.count("lead(")) == (2, 8)


def test_status_history_materializes_slices_only_for_hot_keys(plan_of, as_if_large):
    with patch(
        "fleetgauge.operators.series.materialize", side_effect=materialize
    ) as materialize_spy:
        plan_of("maintain_status_history")
    assert materialize_spy.called and all(
        call.args[0].filter("NOT _is_cut").isEmpty()
        for call in materialize_spy.call_args_list
    )
