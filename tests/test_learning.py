"""Tests that validate fitted models against brute-force solutions, synthetic ground truth and held-out data."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.clipping import sigma_clip
from fleetgauge.operators.clustering import CONVERGENCE_TOLERANCE, kmeans
from fleetgauge.operators.offsets import fit_offsets
from fleetgauge.operators.similarity import CorrelationCriteria, find_correlated_groups
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.learning import faults, per_sensor, structure
from fleetgauge.plans.statements import load_sql
from fleetgauge.plans.timeline.change_points import change_point_segments
from fleetgauge.session import configured
from tests.building import (
    LARGE_DATA_CONF,
    at,
    make_dataframe,
    make_reading,
    stored_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def least_squares_offsets(points):
    """Solve for member offsets from ``(group, member, step, value)`` points using each group's full design matrix."""
    offsets = {}
    for _, group_points in itertools.groupby(
        sorted(points), key=lambda point: point[0]
    ):
        _, members, steps, values = zip(*group_points)
        (member_ids, member_idx), (unique_steps, step_idx) = (
            np.unique(labels, return_inverse=True) for labels in (members, steps)
        )
        design = np.hstack(
            [
                np.identity(len(member_ids))[member_idx],
                np.identity(len(unique_steps))[step_idx],
            ]
        )
        penalty = np.eye(len(member_ids), design.shape[1])
        solution = np.linalg.lstsq(
            np.vstack([design, penalty]), [*values, *[0] * len(member_ids)]
        )[0]
        offsets.update(zip(member_ids.tolist(), solution))
    return offsets


def test_cross_calibration_matches_least_squares_offsets(spark, tables):
    expected = least_squares_offsets(run_sql(tables, load_sql("hourly_means_by_site")))
    actual = dict(
        structure.cross_calibration(spark, tables)
        .select("sensor_id", "sensor_offset")
        .collect()
    )
    assert actual == pytest.approx(expected, abs=0.001)


def test_distributed_offset_fit_matches_least_squares_for_oversized_group(
    spark, as_if_large
):
    rng = Random(2)
    steps_by_member = {
        1: range(0, 60),
        2: range(55, 120),
        3: range(100, 130),
        4: range(500, 510),
        5: range(3),
        6: range(2),
    }
    points = [
        (member // 5, member, step, math.sin(step) + 3 * member + rng.gauss(0, 0.1))
        for member, steps in steps_by_member.items()
        for step in steps
    ]
    df = make_dataframe(
        spark, points, "site bigint, sensor bigint, hour bigint, value double"
    )
    actual = dict(
        fit_offsets(df, "site", "sensor", "hour", "value", 0.001)
        .select("sensor", "offset")
        .collect()
    )
    assert actual == pytest.approx(least_squares_offsets(points), abs=0.001)


def test_sigma_clip_of_oversized_group_matches_single_task_result(spark, request):
    rng = Random(4)
    values = [(1, rng.uniform(10, 20)) for _ in range(150)] + [
        (1, 1e15),
        (1, -999.0),
        (1, math.nan),
    ]
    values += (
        [(2, rng.uniform(0, 1)) for _ in range(150)]
        + [(3, 0.1)] * 30
        + [(3, 85.0), (4, 7.0), (None, 1.0)]
    )
    df = make_dataframe(spark, values, "sensor bigint, value double")
    single_task_rows = collect_rows(sigma_clip(df, "sensor", "value"))
    assert sorted(row[:4] for row in single_task_rows) == [
        (1, 150, 2, 2),
        (2, 150, 0, 0),
        (3, 30, 1, 1),
        (4, 1, 0, 0),
    ]
    request.getfixturevalue("as_if_large")
    assert_same_rows(sigma_clip(df, "sensor", "value"), single_task_rows)


def test_correlated_series_are_grouped_transitively_across_blocks(spark):
    """Only waves adjacent in phase meet the threshold. Series 50 would too, but has too little variance over shared steps."""
    waves = [
        (1, key, step, math.sin(step * math.pi / 12 + key * 0.25))
        for key in range(12)
        for step in range(48)
    ]
    low_variance = [
        (1, 50, step, 30.0 if step >= 48 else 1e-7 * math.sin(step * math.pi / 12))
        for step in range(60)
    ]
    other_site = [(2, 60, step, math.sin(step * math.pi / 12)) for step in range(48)]
    short_overlap = [
        (1, 70, step, math.sin(step * math.pi / 12)) for step in range(-10, 23)
    ]
    points_df = make_dataframe(
        spark,
        waves + low_variance + other_site + short_overlap,
        "site bigint, sensor bigint, hour bigint, value double",
    )
    groups_df = find_correlated_groups(
        points_df,
        "site",
        "sensor",
        "hour",
        "value",
        CorrelationCriteria(24, 1e-6, 0.95),
        block_size=3,
    )
    assert_same_rows(
        groups_df, [(key, 1 if key in (0, 11) else 2, 0) for key in range(12)]
    )


def test_principal_components_decompose_the_correlation_matrix(spark, tables):
    sql = f"""
        SELECT temperature, humidity, pressure FROM ({load_sql("unique_readings")})
        WHERE real_temperature IS NOT NULL AND real_humidity IS NOT NULL AND isfinite(pressure) AND pressure > 0
    """
    samples = np.array(run_sql(tables, sql))
    result = np.array(
        sorted(collect_rows(structure.principal_components(spark, tables)))
    )
    eigenvalues = result[:, 2]
    eigenvectors = result[:, 4:]
    assert (
        (result[:, 1] == len(samples)).all()
        and (np.diff(eigenvalues) <= 0).all()
        and (eigenvectors[:, 0] > 0).all()
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.identity(3))
    assert eigenvectors.T @ np.diag(eigenvalues) @ eigenvectors == pytest.approx(
        np.corrcoef(samples.T)
    )


def test_principal_components_are_empty_when_a_feature_is_constant(spark, tmp_path):
    rows = [
        make_reading(
            step, 1, at(), temperature=1.0 * step, humidity=0.1, pressure=900.0 + step
        )
        for step in range(9)
    ]
    assert structure.principal_components(
        spark, write_tables(tmp_path, sensor_readings=rows)
    ).isEmpty()


def min_kmeans_cost(points, k, starts):
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(100):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_profile_clustering_has_low_cost_persists_centroids_and_is_deterministic(
    spark, medium_tables, tmp_path
):
    sql = f"""
        SELECT sensor_id, day, list(mean ORDER BY block)
        FROM (
            SELECT sensor_id, event_ts::DATE AS day, hour(event_ts) // 4 AS block, avg(temperature) AS mean
            FROM ({load_sql("timed_temperatures")}) GROUP BY ALL
        )
        GROUP BY sensor_id, day HAVING count(*) = 6 ORDER BY sensor_id, day
    """
    sensor_days = run_sql(medium_tables, sql)
    profiles = np.array(
        [np.subtract(means, np.mean(means)) for *_, means in sensor_days]
    )
    actual = sorted(
        collect_rows(
            structure.run_profile_clustering(Fleet(spark, medium_tables), str(tmp_path))
        )
    )
    assert [row[:2] for row in actual] == [sensor_day[:2] for sensor_day in sensor_days]

    cluster_ids = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[cluster_ids], axis=1)
    )
    assert (distances**2).sum() <= 1.25 * min_kmeans_cost(profiles, k=5, starts=10)
    stored_centroids = (
        spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster_id").collect()
    )
    assert np.array([row.centre for row in stored_centroids]) == pytest.approx(
        centroids
    )

    reversed_rows = stored_rows(medium_tables, "sensor_readings")[::-1]
    reordered_tables = write_tables(
        tmp_path / "reordered", sensor_readings=reversed_rows
    )
    assert_same_rows(structure.daily_profile_clusters(spark, reordered_tables), actual)


@pytest.mark.parametrize("n_shapes", [1, 3, 6])
def test_cluster_count_matches_distinct_profiles_up_to_five(spark, tmp_path, n_shapes):
    slopes = [0.1] * 40 + [0.1 * (shape + 1) for shape in range(n_shapes)]
    rows = [
        make_reading(
            sensor * 6 + block, sensor, at(240 * block), temperature=slope * block
        )
        for sensor, slope in enumerate(slopes)
        for block in range(6)
    ]
    clusters_df = structure.daily_profile_clusters(
        spark, write_tables(tmp_path, sensor_readings=rows)
    )
    assert {row.cluster_id for row in clusters_df.collect()} == set(
        range(min(n_shapes, 5))
    )


def test_fault_classifier_has_high_holdout_auc_without_data_leakage(
    spark, medium_tables, tmp_path
):
    inspections, readings = (
        stored_rows(medium_tables, name) for name in ("inspections", "sensor_readings")
    )
    holdout = [
        row
        for row in inspections
        if row["inspected_ts"] and row["inspected_ts"] >= faults.TRAINING_END
    ]
    scores = dict(
        faults.fault_classifier(spark, medium_tables)
        .select("inspection_id", "score")
        .collect()
    )
    assert scores.keys() == {row["inspection_id"] for row in holdout}
    faulty_scores, healthy_scores = (
        [scores[row["inspection_id"]] for row in holdout if row["faulty"] == label]
        for label in (1, 0)
    )
    assert (
        np.sign(np.subtract.outer(faulty_scores, healthy_scores)).mean() + 1
    ) / 2 >= 0.9

    cutoff = datetime(2025, 4, 1, 12, 30)
    for row in holdout:
        row["faulty"] = 0 if row["faulty"] else 1
    past_readings = [row for row in readings if row["received_ts"] < cutoff]
    blinded_df = faults.fault_classifier(
        spark,
        write_tables(tmp_path, inspections=inspections, sensor_readings=past_readings),
    )
    blinded_scores = dict(blinded_df.select("inspection_id", "score").collect())
    past_inspection_ids = [
        row["inspection_id"] for row in holdout if row["inspected_ts"] <= cutoff
    ]
    assert [blinded_scores[key] for key in past_inspection_ids] == pytest.approx(
        [scores[key] for key in past_inspection_ids], abs=1e-9
    )


def test_fault_classifier_returns_probabilities_without_readings_or_labels(
    spark, awkward_tables, tmp_path
):
    unlabelled_tables = write_tables(
        tmp_path, inspections=[(1, 1, faults.TRAINING_END, None)]
    )
    assert_same_rows(faults.fault_classifier(spark, unlabelled_tables), [(1, 1, 0.5)])
    scores = [
        row.score for row in faults.fault_classifier(spark, awkward_tables).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, tables, tmp_path):
    def query_hourly_means(condition):
        sql = f"""
            SELECT sensor_id, date_trunc('hour', event_ts), avg(temperature)
            FROM ({load_sql("timed_temperatures")}) WHERE {condition} GROUP BY ALL
        """
        return {(sensor, hour): mean for sensor, hour, mean in run_sql(tables, sql)}

    history = defaultdict(list)
    for (sensor, _), mean in query_hourly_means(
        "greatest(event_ts, received_ts) < '2025-04-02'"
    ).items():
        history[sensor].append(mean)
    forecasts = collect_rows(per_sensor.temperature_forecast(spark, tables))
    eligible_sensors = [sensor for sensor, means in history.items() if len(means) >= 48]
    forecast_hours = [datetime(2025, 4, 2, hour) for hour in range(24)]
    assert sorted(row[:2] for row in forecasts) == sorted(
        itertools.product(eligible_sensors, forecast_hours)
    )

    actual = query_hourly_means("true")
    eval_rows = [
        (actual[sensor, hour], forecast, sensor)
        for sensor, hour, forecast in forecasts
        if (sensor, hour) in actual
    ]
    total_abs_error = sum(abs(value - forecast) for value, forecast, _ in eval_rows)
    assert total_abs_error <= 0.5 * sum(
        abs(value - np.mean(history[sensor])) for value, _, sensor in eval_rows
    )

    past_readings = [
        row
        for row in stored_rows(tables, "sensor_readings")
        if row["received_ts"] < per_sensor.FORECAST_START
    ]
    assert_same_rows(
        per_sensor.temperature_forecast(
            spark, write_tables(tmp_path, sensor_readings=past_readings)
        ),
        forecasts,
    )


def test_detects_injected_change_points_and_ignores_weather_spikes_and_gaps(
    spark, tmp_path
):
    rng, change_hour = Random(5), 130

    def sample_baseline(hour):
        return (
            15
            + 8 * math.sin(hour * math.pi / 12)
            + 3 * math.sin(hour / 15)
            + rng.gauss(0, 0.2)
        )

    signals = {
        1: lambda hour: sample_baseline(hour) + (30 if hour == change_hour else 0),
        2: lambda hour: sample_baseline(hour) + (7 if hour >= change_hour else 0),
        3: lambda hour: sample_baseline(hour)
        + (rng.gauss(0, 4) if hour >= change_hour else 0),
        4: lambda hour: sample_baseline(hour) if hour < change_hour else 21.0,
    }
    rows = [
        make_reading(
            sensor * 1000 + hour, sensor, at(60 * hour), temperature=signal(hour)
        )
        for sensor, signal in signals.items()
        for hour in range(240)
    ]
    hours_with_gaps = [
        hour
        for hour in range(240)
        if not (hour > change_hour and math.sin(hour / 3) > 0.3)
    ]
    rows += [
        make_reading(9000 + hour, 9, at(60 * hour), temperature=sample_baseline(hour))
        for hour in hours_with_gaps
    ]
    rows += [
        make_reading(1, 5, at()),
        make_reading(2, 5, None),
        make_reading(3, 6, at(), temperature=math.nan),
    ]
    segments = change_point_segments(
        spark, write_tables(tmp_path, sensor_readings=rows)
    ).collect()

    changes = sorted(
        (row.sensor_id, row.cause, row.start_ts)
        for row in segments
        if row.segment_no > 1
    )
    assert [change[:2] for change in changes] == [
        (2, "level"),
        (3, "noise"),
        (4, "noise"),
    ]
    assert all(
        at(60 * (change_hour - 4)) <= start_ts <= at(60 * (change_hour + 4))
        for *_, start_ts in changes
    )
    assert sum(row.n for row in segments) == 4 * 240 + len(hours_with_gaps) + 1


@pytest.mark.parametrize("unevenness", [0, 0.4])
def test_detects_change_points_across_sampling_rates_close_together_and_near_series_end(
    spark, tmp_path, unevenness
):
    rng, rows, reading_indices = Random(6), [], {}
    # Per sensor: (sampling interval in minutes, reading count, indices shifted by +20 degrees, noisy indices).
    scenarios = {
        1: (60, 240, range(120, 240), ()),
        2: (180, 80, range(40, 80), ()),
        3: (1, 1200, range(600, 1200), ()),
        4: (60, 240, range(230, 240), ()),
        5: (60, 240, range(100, 118), ()),
        6: (1, 1200, (), range(700, 1200)),
        7: (1, 6, range(3, 6), ()),
        **{
            100 + interval_minutes: (interval_minutes, 300, (), ())
            for interval_minutes in (1, 15, 60, 180, 360, 720)
        },
    }
    for sensor, (
        interval_minutes,
        count,
        shifted_indices,
        noisy_indices,
    ) in scenarios.items():
        for i in range(count):
            minute = interval_minutes * (i + rng.uniform(-unevenness, unevenness))
            baseline = 15 + 8 * math.sin(minute * math.pi / 720)
            temperature = (
                baseline
                + 20 * (i in shifted_indices)
                + rng.gauss(0, 2 if i in noisy_indices else 0.1)
            )
            rows.append(
                make_reading(len(rows), sensor, at(minute), temperature=temperature)
            )
            reading_indices[sensor, at(minute)] = i
    tables = write_tables(tmp_path, sensor_readings=rows)
    segments = change_point_segments(spark, tables).collect()

    post_change_segments = (row for row in segments if row.segment_no > 1)
    changes = sorted(
        (row.sensor_id, reading_indices[row.sensor_id, row.start_ts], row.cause)
        for row in post_change_segments
    )
    level_shifts = [
        (*position, "level")
        for position in [(1, 120), (2, 40), (3, 600), (4, 230), (5, 100), (5, 118)]
    ]
    assert changes == [
        *level_shifts,
        (6, pytest.approx(700, abs=2), "noise"),
        (7, 3, "level"),
    ]
    with configured(spark, LARGE_DATA_CONF):
        assert_same_rows(change_point_segments(spark, tables), segments)


def test_kmeans_runs_until_convergence(spark):
    """On evenly spaced points, Lloyd's algorithm needs far more than Spark ML's default limit of 20 iterations."""
    points_df = spark.range(3000).select("id", (F.col("id") / 100).alias("x"))
    values, cluster_ids = np.array(
        collect_rows(
            kmeans(points_df, ["id"], ["x"], k=12, starts=1).select("x", "cluster_id")
        )
    ).T
    centroids = np.array(
        [values[cluster_ids == cluster_id].mean() for cluster_id in range(12)]
    )
    assignments = np.abs(values[:, None] - centroids).argmin(axis=1)
    centroid_shifts = [
        values[assignments == cluster_id].mean() - centroids[cluster_id]
        for cluster_id in range(12)
    ]
    assert np.abs(centroid_shifts).max() <= 1.01 * CONVERGENCE_TOLERANCE
