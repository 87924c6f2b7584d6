"""Check approximate aggregates, samples and content hashes against exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from fleetgauge.plans.estimates import sketches
from fleetgauge.plans.exploration.quality import duplicate_report
from fleetgauge.plans.statements import load_sql
from tests.building import at, make_reading, stored_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_within_rank_error(estimate, values, quantile, error):
    n_below = sum(value < estimate for value in values)
    n_at_or_below = sum(value <= estimate for value in values)
    return (
        estimate in values
        and n_below <= (quantile + error) * len(values) + 1
        and n_at_or_below >= (quantile - error) * len(values) - 1
    )


def test_approx_column_cardinality_is_within_tolerance(spark, tables):
    profile = run_sql(
        tables,
        f"SELECT column_name, n_rows - n_null, n_distinct FROM ({load_sql('profile_columns')})",
    )
    estimates = {
        name: stats
        for name, *stats in sketches.approx_column_cardinality(spark, tables).collect()
    }
    assert len(estimates) == len(profile)
    for name, n_values, n_distinct in profile:
        assert estimates[name][0] == n_values and is_within_tolerance(
            estimates[name][1], n_distinct
        )


def test_approx_quantiles_are_within_rank_error(spark, tables):
    sql = """
        SELECT model, metric, list(value)
        FROM (
            SELECT model, temperature, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
            FROM sensor_readings LEFT JOIN sensors USING (sensor_id)
        ) UNPIVOT (value FOR metric IN (temperature, delay_seconds))
        WHERE isfinite(value)
        GROUP BY ALL
    """
    groups = {(model, metric): values for model, metric, values in run_sql(tables, sql)}
    rows = sketches.approx_quantiles(spark, tables).collect()
    assert Counter((row.model, row.metric) for row in rows) == dict.fromkeys(groups, 5)
    for row in rows:
        values = groups[row.model, row.metric]
        assert row.n == len(values) and is_within_rank_error(
            row.estimate, values, row.pct / 100, 0.005
        )


def test_active_sensors_are_counted_once_per_rolling_week(spark, tables):
    sql = """
        WITH seen AS (
            SELECT DISTINCT
                received_ts::DATE AS day,
                CASE WHEN lower(trim(status)) IN ('ok', 'warn', 'error', 'maintenance')
                    THEN lower(trim(status)) ELSE 'other' END AS class,
                sensor_id
            FROM sensor_readings WHERE sensor_id IS NOT NULL
        )
        SELECT DISTINCT
            day, class,
            count(*) OVER (PARTITION BY class, day),
            count(DISTINCT sensor_id) OVER (PARTITION BY class ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
        FROM seen ORDER BY ALL
    """
    rows = sorted(collect_rows(sketches.active_sensor_sketches(spark, tables)))
    for row, exact in zip(rows, run_sql(tables, sql), strict=True):
        assert (
            row[:2] == exact[:2]
            and is_within_tolerance(row[2], exact[2])
            and is_within_tolerance(row[3], exact[3])
        )


def test_heavy_hitters_are_found_when_key_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    sensor_ids = [-1] * 50 + [-2] * 49 + list(range(3901)) + [-3] * 1000
    tables = write_tables(
        tmp_path,
        sensor_readings=[
            make_reading(reading_id, key, at())
            for reading_id, key in enumerate(sensor_ids)
        ],
    )
    assert_same_rows(
        sketches.heavy_hitter_sensors(spark, tables), [(-1, 50, 5000), (-3, 1000, 5000)]
    )


def test_stratified_sample_covers_every_stratum_without_bias(spark, tables):
    sql = """
        SELECT
            reading_id, count(*) OVER own AS n, (row_number() OVER (own ORDER BY received_ts, reading_id) - 0.5) / n
        FROM (SELECT DISTINCT * FROM sensor_readings) WINDOW own AS (PARTITION BY sensor_id)
    """
    readings = {
        reading_id: (stratum_size, position)
        for reading_id, stratum_size, position in run_sql(tables, sql)
    }
    sample = sketches.stratified_sample(spark, tables).collect()
    sample_counts = Counter(row.sensor_id for row in sample)
    assert len({row.reading_id for row in sample}) == len(sample)
    assert all(
        sample_counts[row.sensor_id] == min(readings[row.reading_id][0], 20)
        for row in sample
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(readings))
    mean_position = sum(readings[row.reading_id][1] for row in sample) / len(sample)
    assert abs(mean_position - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_stratified_sample_is_independent_of_row_order(spark, awkward_tables, tmp_path):
    reversed_tables = write_tables(
        tmp_path, sensor_readings=stored_rows(awkward_tables, "sensor_readings")[::-1]
    )
    assert_same_rows(
        *(
            sketches.stratified_sample(spark, tables)
            for tables in (reversed_tables, awkward_tables)
        )
    )


def test_duplicate_groups_have_distinct_hashes(spark, tables):
    report_df = duplicate_report(spark, tables)
    assert_matches_sql(
        report_df.drop("content_hash"), tables, load_sql("repeated_contents")
    )
    assert report_df.select("content_hash").distinct().count() == report_df.count()


def test_content_hash_depends_only_on_content(spark, tmp_path):
    def compute_hashes(dir_name, first_id, temperatures):
        rows = [
            make_reading(first_id + index, 1, at(), temperature=value)
            for index, value in enumerate(temperatures * 2)
        ]
        report_df = duplicate_report(
            spark, write_tables(tmp_path / dir_name, sensor_readings=rows)
        )
        return {row.content_hash for row in report_df.collect()}

    first_hashes = compute_hashes("first", 0, [0.0, None, math.nan])
    assert len(first_hashes) == 3 and first_hashes == compute_hashes(
        "second", 100, [math.nan, -0.0, None]
    )
