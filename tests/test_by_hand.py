"""Test jobs on small synthetic boundary cases against hand-computed results.

Times are minute offsets from the start of Sunday, 2025-03-30, the day daylight saving time begins in Madrid.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from fleetgauge.plans.catalog import discover_jobs
from tests.building import at, make_message, payload, make_reading, write_tables
from tests.comparing import assert_same_rows

SATURDAY, SUNDAY, MONDAY = (date(2025, 3, day) for day in (29, 30, 31))
MICROSECOND_IN_MINUTES = 1 / 60_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job_name: str,
        columns: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list,
    ) -> None:
        result_df = discover_jobs()[job_name](
            spark, write_tables(tmp_path / job_name, **tables)
        )
        assert_same_rows(result_df.filter(where).select(*columns.split()), expected)

    return assert_job_output


def series(
    *points: tuple[float, object], sensor: int | None = 1, column: str = "temperature"
) -> list[dict]:
    """Build one sensor's readings from (minute, value) pairs and append a duplicate of the first.

    Reading IDs start at ``100 * (sensor - 1)``.
    """
    first_id = 100 * ((sensor or 0) - 1)
    rows = [
        make_reading(n, sensor, at(minute), **{column: value})
        for n, (minute, value) in enumerate(points, first_id)
    ]
    return [*rows, rows[0]]


def values(*column_values: object, **options: object) -> list[dict]:
    return series(*enumerate(column_values), **options)


def test_calibration_start_is_inclusive_and_ties_use_highest_id(check):
    invalid_calibrations = [(9, 1, at(15), math.nan, 0.0), (6, 1, None, 3.0, 0.0)]
    calibrations = [
        (8, 1, at(10), 2.0, 1.0),
        (7, 1, at(10), 5.0, 5.0),
        *invalid_calibrations,
    ]
    check(
        "apply_calibration",
        "reading_id calibration_id calibrated",
        [(0, None, 10.0), (1, 8, 21.0), (2, 8, 161.0)],
        sensor_readings=series(
            (10 - MICROSECOND_IN_MINUTES, 10.0), (10, 10.0), (20, 80.0), (30, 85.0)
        ),
        calibrations=calibrations,
    )


def test_forward_fill_is_limited_to_three_hours_inclusive(check):
    check(
        "forward_fill",
        "reading_id temperature fill_kind",
        [
            (0, None, "missing"),
            (1, 7.0, "measured"),
            (2, 7.0, "carried"),
            (3, 7.0, "carried"),
            (4, None, "missing"),
        ],
        sensor_readings=series(
            (0, None),
            (0, 7.0),
            (90, -999.0),
            (180, math.nan),
            (180 + MICROSECOND_IN_MINUTES, None),
        ),
    )


def test_interpolation_fills_gaps_up_to_three_hours_using_first_received_reading(check):
    check(
        "resample_interpolate",
        "grid_ts temperature interpolated",
        [
            (at(60), 11.0, True),
            (at(120), 13.0, True),
            (at(180), 15.0, True),
            (at(420), 4.0, False),
        ],
        sensor_readings=series(
            (30, 10.0),
            (30, 50.0),
            (210, 16.0),
            (390 + MICROSECOND_IN_MINUTES, 0.0),
            (420, 4.0),
        ),
    )


def test_time_weighted_mean_splits_intervals_at_midnight_and_caps_them_at_two_hours(
    check,
):
    check(
        "time_weighted_daily_mean",
        "event_date covered_seconds weighted_temperature",
        [(SATURDAY, 1800.0, 10.0), (SUNDAY, 12_600.0, (90 * 10 + 120 * 17) / 210)],
        sensor_readings=series((-30, 70.0), (-30, 10.0), (600, 17.0)),
    )


def test_alert_episode_spans_three_hour_gap_and_error_code_but_ends_at_band_limit(
    check,
):
    points = [
        (0, 36.0),
        (5, 85.0),
        (180, 39.0),
        (360 + MICROSECOND_IN_MINUTES, 37.0),
        (370, 4.0),
        (380, -2.0),
        (390, 5.0),
        (400, 4.9),
    ]
    check(
        "alert_episodes",
        "first_reading_id band end_ts n peak_temperature",
        [
            (0, "high", at(180), 2, 39.0),
            (3, "high", at(360, micros=1), 1, 37.0),
            (4, "low", at(380), 2, -2.0),
            (7, "low", at(400), 1, 4.9),
        ],
        sensor_readings=series(*points),
    )


def test_flatline_requires_six_readings_and_one_full_hour(check):
    minutes_by_temperature = {
        1.0: [0, 1, 2, 3, 4, 60],
        2.0: [70, 71, 72, 73, 74, 130 - MICROSECOND_IN_MINUTES],
        3.0: range(200, 700, 100),
        4.0: range(700, 1400, 100),
    }
    check(
        "flatline_runs",
        "temperature start_ts end_ts n ongoing",
        [(1.0, at(), at(60), 6, False), (4.0, at(700), at(1300), 7, True)],
        sensor_readings=series(
            *(
                (minute, value)
                for value, minutes in minutes_by_temperature.items()
                for minute in minutes
            )
        ),
    )


def test_local_day_has_23_hours_at_dst_start_and_sensors_are_weighted_equally(check):
    tables = {
        "sensor_readings": [
            *series((-61, 1.0), (-60, 10.0), (1319, 20.0), (1320, 2.0)),
            *series((0, 20.0), sensor=2),
        ],
        "sensors": [(1, 9), (2, 9)],
        "sites": [(9, "Sol", "Centre", "Europe/Madrid")],
        "calibrations": [(1, 2, at(), 2.0, 5.0)],
    }
    check(
        "site_daily_report",
        "local_date n n_sensors min_temperature max_temperature avg_temperature",
        [
            (SATURDAY, 1, 1, 1.0, 1.0, 1.0),
            (SUNDAY, 3, 2, 10.0, 45.0, 30.0),
            (MONDAY, 1, 1, 2.0, 2.0, 2.0),
        ],
        **tables,
    )
    expected = [(0, 7, 22, at(-1)), (3, 1, 22, at(1440))]
    check(
        "time_features",
        "reading_id weekday event_hour local_ts",
        expected,
        "reading_id IN (0, 3)",
        **tables,
    )


def test_distribution_drift_is_ks_distance_between_consecutive_days(check):
    daily_samples = {-1440: [1.0, 2.0, 3.0, 4.0], 0: [3.0, 3.0, 9.0], 2880: [1.0]}
    check(
        "distribution_drift",
        "model event_date n n_previous ks_distance",
        [(None, SUNDAY, 3, 4, 0.5)],
        sensor_readings=series(
            *(
                (minute, value)
                for minute, samples in daily_samples.items()
                for value in samples
            )
        ),
    )


def test_peer_drift_uses_median_of_at_least_three_sensors(check):
    def make_hourly_readings(
        sensor: int, offset: float, slope: float, n_hours: int
    ) -> list[dict]:
        return series(
            *((60 * hour, hour % 5 + offset + slope * hour) for hour in range(n_hours)),
            sensor=sensor,
        )

    check(
        "peer_drift",
        "sensor_id n_hours mean_deviation drift_per_day",
        [(1, 24, -2.0, 0.0), (2, 24, 0.0, 0.0), (3, 24, 1 + 0.5 * 11.5, 12.0)],
        sensor_readings=[
            *make_hourly_readings(1, -2, 0, 30),
            *make_hourly_readings(2, 0, 0, 24),
            *make_hourly_readings(3, 1, 0.5, 30),
        ],
        sensors=[(1, 9), (2, 9), (3, 9)],
    )


def test_rolling_stats_use_five_row_window_and_inclusive_three_hour_window_with_ties(
    check,
):
    check(
        "rolling_stats",
        "reading_id avg_last5 min_last5 n_3h avg_3h",
        [
            (2, 2.0, 1.0, 4, 2.5),
            (3, 2.5, 1.0, 4, 2.5),
            (4, 3.0, 1.0, 4, 3.5),
            (5, 4.0, 2.0, 1, 6.0),
        ],
        "reading_id >= 2",
        sensor_readings=series(
            (0, 1.0),
            (9, 2.0),
            (180, 3.0),
            (180, 4.0),
            (180 + MICROSECOND_IN_MINUTES, 5.0),
            (999, 6.0),
        ),
    )


def test_rainfall_accumulates_per_row_and_daily_total_resets_at_midnight(check):
    check(
        "running_rainfall",
        "reading_id running_total day_total",
        [(0, 1.0, 1.0), (1, 3.0, 2.0), (2, 7.0, 6.0)],
        sensor_readings=series(
            (-MICROSECOND_IN_MINUTES, 1.0),
            (0, 2.0),
            (0, 4.0),
            (5, -1.0),
            (6, math.inf),
            column="rainfall",
        ),
    )


def test_gap_is_overdue_only_above_twice_the_reporting_interval(check):
    check(
        "reading_gaps",
        "reading_id gap_seconds overdue",
        [(0, None, None), (1, 0.0, False), (2, 120.0, False), (3, 120.000001, True)],
        sensor_readings=series(
            (0, None), (0, None), (2, None), (4 + MICROSECOND_IN_MINUTES, None)
        ),
        sensors=[{"sensor_id": 1, "interval_s": 60}],
    )


def test_missing_hours_require_active_feed_and_installed_sensor(check):
    check(
        "missing_hours",
        "sensor_id hour_start",
        [(1, at(180)), (2, at()), (2, at(180))],
        sensor_readings=[
            *series((-1, None), (0, None)),
            make_reading(9, 1, at(179), received_ts=at(180)),
        ],
        sensors=[{"sensor_id": 1}, {"sensor_id": 2, "installed_on": SUNDAY}],
    )


def test_spike_is_more_than_ten_degrees_from_five_row_median(check):
    check(
        "despike_readings",
        "reading_id temperature",
        [(5, 1.0)],
        "is_spike",
        sensor_readings=values(1.0, 1.0, 11.0, 1.0, 1.0, 11.1, 1.0, 1.0, 70.0),
    )


def test_out_of_order_arrivals_are_measured_against_max_prior_event_time(check):
    times = [(10, 10), (4, 11), (10, 15), (9, 19), (99, 20)]
    readings = [
        make_reading(n, 1, at(event), received_ts=at(received))
        for n, (event, received) in enumerate(times)
    ]
    columns = (
        "n n_out_of_order max_behind_seconds median_delay_seconds max_delay_seconds"
    )
    check(
        "arrival_disorder_report",
        columns,
        [(4, 2, 360.0, 360.0, 600.0)],
        sensor_readings=readings,
    )
    expected = [(1, 3, 0.75), (5, 2, 0.5), (10, 0, 0.0)]
    columns = "wait_minutes n_later later_fraction"
    check(
        "waiting_time_losses",
        columns,
        expected,
        "wait_minutes <= 10",
        sensor_readings=readings,
    )
    check("latest_per_sensor", "reading_id", [(2,)], sensor_readings=readings)
    expected = [(0, 2), (1, 0), (3, 0), (4, 0)]
    check(
        "drop_duplicate_readings",
        "reading_id n_dropped",
        expected,
        sensor_readings=[*readings, readings[2]],
    )


def test_scorecard_counts_reporting_slots_and_includes_sensors_without_readings(check):
    late_error = make_reading(
        7, 1, at(1440), received_ts=at(1450, micros=1), status=" ERROR"
    )
    check(
        "sensor_health_scorecard",
        "sensor_id n bad_fraction error_fraction late_fraction availability",
        [(1, 4, 0.5, 0.25, 0.25, 0.2), (2, 0, None, None, None, None)],
        sensor_readings=[*values(80.0, None, 80.1), late_error],
        sensors=[
            {"sensor_id": 1, "interval_s": 86_400},
            {"sensor_id": 2, "interval_s": 0},
        ],
    )


def test_range_limits_are_inclusive_and_null_limit_is_unbounded(check):
    rows = [*values(-10.0, -10.1, 200.0), *values(80.0, 80.1, 35.0, sensor=2)]
    tables = {
        "sensor_readings": [{**row, "humidity": 100.0} for row in rows],
        "sensors": [(1, None, "open")],
        "sensor_models": [("open", -10.0)],
    }
    check("valid_range_filter", "reading_id", [(0,), (2,), (100,), (102,)], **tables)
    check(
        "band_alerts",
        "reading_id band excess",
        [(0, "low", 15.0), (1, "low", 15.1), (100, "high", 45.0)],
        **tables,
    )


def test_summary_statistics_for_four_temperatures(check):
    tables = {
        "sensor_readings": values(1.0, 1.0, 1.0, 9.0, math.nan),
        "sensors": [(1, 9)],
    }
    columns = "n n_temperature n_distinct avg_temperature sd"
    check("sensor_summary", columns, [(5, 4, 2, 3.0, 4.0)], **tables)
    check(
        "describe_numeric",
        "n mean_value sd q1 q2 q3",
        [(4, 3.0, 4.0, 1.0, 1.0, 3.0)],
        "n > 0",
        **tables,
    )
    check("site_quantiles", "site_id p01 p75 p95", [(9, 1.0, 3.0, 7.8)], **tables)
    check(
        "distribution_shape",
        "skewness excess_kurtosis",
        [(48 / 12**1.5, 336 / 144 - 3)],
        **tables,
    )
    check(
        "measure_histograms",
        "bin bin_low n",
        [(0, 1.0, 3), (19, 8.6, 1)],
        "n > 0",
        **tables,
    )
    check(
        "calendar_profile",
        "weekday event_hour n avg_temperature",
        [(1, 0, 5, 3.0)],
        "n > 0",
        **tables,
    )


def test_values_on_iqr_fence_or_zscore_threshold_are_not_outliers(check):
    near_fences = values(-1.0, 2.0, 3.0, 4.0, 7.1)
    check(
        "iqr_outliers",
        "reading_id q1 q3 side",
        [(4, 2.0, 4.0, "high")],
        sensor_readings=near_fences,
    )
    at_threshold = values(3.0, -3.0, *[0.0] * 17)
    above_threshold = values(16.0, *[0.0] * 15, sensor=2)
    check(
        "zscore_outliers",
        "reading_id z",
        [(100, 3.75)],
        sensor_readings=[*at_threshold, *above_threshold],
    )


def test_rank_correlation_assigns_same_rank_to_ties(check):
    measures = [(1.0, 10.0), (2.0, 10.0), (60.0, 40.0)]
    rows = [
        make_reading(n, 1, at(), temperature=t, humidity=h, pressure=900.0)
        for n, (t, h) in enumerate(measures)
    ]
    expected = [
        ("humidity", "pressure", None),
        ("humidity", "temperature", 0.75**0.5),
        ("pressure", "temperature", None),
    ]
    check(
        "rank_correlation", "metric_a metric_b spearman", expected, sensor_readings=rows
    )
    expected = [("humidity", "temperature", 1170 / math.sqrt(2282 * 600))]
    check(
        "correlation_matrix",
        "metric_a metric_b pearson",
        expected,
        "pearson IS NOT NULL",
        sensor_readings=rows,
    )


def test_district_hourly_trend_peak_ranking_and_rollup(check):
    tables = {
        "sensor_readings": [
            *series((0, 10.0), (60, 30.0), (180, 30.0)),
            *series((60 - MICROSECOND_IN_MINUTES, 30.0), sensor=2),
            *series((0, 50.0), sensor=None),
        ],
        "sensors": [(1, 9), (2, 9)],
        "sites": [(9, "Sol", "Centre")],
    }
    expected = [
        (at(), 2, 20.0, None),
        (at(60), 1, 30.0, 20.0),
        (at(180), 1, 30.0, None),
    ]
    columns = "hour_start n_sensors avg_temperature previous_avg"
    check("hourly_trend", columns, expected, "district = 'Centre'", **tables)
    check(
        "hottest_sensors",
        "place sensor_id peak_ts",
        [(1, 1, at(60)), (2, 2, at(60, micros=-1))],
        **tables,
    )
    expected = [
        ("district", "Centre", 4, 2, 25.0),
        ("district", None, 1, 0, 50.0),
        ("fleet", None, 5, 2, 30.0),
    ]
    check(
        "fleet_rollup",
        "grain district n n_sensors avg_temperature",
        expected,
        "grain <> 'site'",
        **tables,
    )


def test_statuses_are_normalized_in_crosstab_but_not_in_top_values(check):
    rows = values(" OK ", "ok", "ok", "  ", None, "\tok", column="status")
    check(
        "status_cross_tab",
        "n_ok n_missing n_other n_total",
        [(3, 2, 1, 6)],
        sensor_readings=rows,
    )
    expected = [(1, "ok", 0.4), (2, "\tok", 0.2), (3, "  ", 0.2), (4, " OK ", 0.2)]
    check(
        "top_values",
        "place value_text fraction",
        expected,
        "column_name = 'status'",
        sensor_readings=rows,
    )


def test_missing_value_patterns(check):
    defaults = {
        "humidity": -1.0,
        "pressure": 0.0,
        "rainfall": 0.0,
        "battery": 0,
        "rssi": -90,
    }
    overrides = [
        {},
        {"temperature": math.nan, "rssi": None},
        {"temperature": None, "rssi": None},
    ]
    rows = [
        make_reading(reading_id, 1, at(), **{**defaults, **override})
        for reading_id, override in enumerate(overrides)
    ]
    check(
        "missing_value_patterns",
        "missing n",
        [("", 1), ("temperature,rssi", 2)],
        sensor_readings=rows * 2,
    )


def test_logger_backfill_fills_only_hours_missing_from_archive(check):
    lines = [
        "header",
        f"1,{at(59)},1,,",
        f"1,{at(60)},2,,",
        f"1,{at(60)},3,,",
        f"2,{at()},4,,",
    ]
    check(
        "logger_backfill",
        "sensor_id event_ts temperature",
        [(1, at(60), 2.0), (2, at(), 4.0)],
        sensor_readings=values(None),
        logger_lines=[
            (1, line_no, line) for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_message_key_and_partition_offset_audits(check):
    messages = [
        make_message(0, payload(1, 1, at()), msg_key=b"1"),
        make_message(1, payload(2, 2, at()), msg_key=b"1", msg_ts=at(-1)),
        make_message(5, payload(3, 3, at())),
        make_message(5, payload(4, 3, at()), msg_key=b"3", msg_partition=1),
    ]
    columns = "sensor_id n_partitions n_null_keys n_wrong_keys"
    check(
        "message_key_audit",
        columns,
        [(2, 1, 0, 1), (3, 2, 1, 0)],
        sensor_messages=messages,
    )
    columns = "msg_partition n_missing n_gaps n_reversals top_key_messages"
    check(
        "topic_partition_audit",
        columns,
        [(0, 3, 1, 1, 2), (1, 0, 0, 0, 1)],
        sensor_messages=messages,
    )


def test_consumer_lag_counts_messages_across_offset_gaps_and_ignores_those_sent_after_commit(
    check,
):
    send_minute_by_offset = {10: 0, 11: 9, 15: 5, 16: 6}
    commit_points = [(10, -1), (10, 5), (11, 5), (12, 7), (17, 7)]
    commits = [
        (increment, "c", increment, 0, None, end, at(minute))
        for increment, (end, minute) in enumerate(commit_points)
    ]
    check(
        "consumer_lag_report",
        "increment_no log_end_offset offsets_behind n_waiting seconds_behind",
        [
            (0, None, 0, 0, 0.0),
            (1, 16, 6, 3, 300.0),
            (2, 16, 5, 2, 0.0),
            (3, 17, 5, 2, 120.0),
            (4, 17, 0, 0, 0.0),
        ],
        sensor_messages=[
            make_message(offset, None, msg_ts=at(minute))
            for offset, minute in send_minute_by_offset.items()
        ],
        consumer_commits=[
            *commits,
            (-1, "c", 1, 0, None, 99, at(5)),
            (9, "c", 1, 0, None, None, at(8)),
        ],
    )


def test_only_offsets_between_committed_ranges_count_as_skipped(check):
    committed_ranges = [
        (1, 9),
        (2, 3),
        (9, 10),
        (11, 11),
        (None, 12),
        (13, 14),
        (2**62, 2**63 - 1),
    ]
    check(
        "recover_skipped_offsets",
        "range_start range_end n_valid n_invalid first_ts last_ts",
        [(10, 13, 2, 1, at(10), at(12)), (14, 2**62, 0, 0, None, None)],
        sensor_messages=[
            make_message(11, None),
            *(make_message(n, payload(n, 1, at(n))) for n in (0, 9, 10, 12, 13)),
        ],
        consumer_commits=[
            *((n, "c", n, 0, *bounds) for n, bounds in enumerate(committed_ranges)),
            (99, "C", 0, 0, 10, 13),
        ],
    )


def test_late_readings_split_and_backdate_status_history_versions(check):
    on_time = [(0, 0, "OK"), (1500, 1500, " ok"), (3000, 3000, "ÉRR")]
    late = [(20, 9000, "warn"), (2990, 9000, "érr"), (0, 9000, "x")]
    rows = [
        make_reading(n, 1, at(event), received_ts=at(received), status=status)
        for n, (event, received, status) in enumerate(on_time + late)
    ]
    check(
        "maintain_status_history",
        "status valid_from valid_to n",
        [
            ("ok", at(), at(20), 1),
            ("warn", at(20), at(1500), 1),
            ("ok", at(1500), at(2990), 1),
            ("érr", at(2990), None, 2),
        ],
        sensor_readings=rows,
    )


@pytest.mark.parametrize(
    ("hours", "seasonal", "remainder"), [(48, 23.0, 0.0), (47, None, None)]
)
def test_seasonal_decomposition_requires_trend_for_every_hour_of_day(
    check, hours, seasonal, remainder
):
    check(
        "seasonal_decomposition",
        "hour_start trend seasonal remainder",
        [(at(), None, seasonal, None), (at(1440), 1 + 0.5 * 24, seasonal, remainder)],
        "hour(hour_start) = 0",
        sensor_readings=series(
            *((60 * hour, 0.5 * hour + 24 * (hour % 24 == 0)) for hour in range(hours))
        ),
        sensors=[(1, 9)],
    )


def test_variance_between_and_within_sensors(check):
    check(
        "variance_by_factor",
        "factor n n_levels eta_squared f_statistic",
        [
            ("sensor", 4, 2, 0.8, 8.0),
            ("site", 4, 1, None, None),
            ("model", 2, 1, None, None),
            ("hour", 4, 4, None, None),
        ],
        "n > 0",
        sensor_readings=[
            *series((0, 1.0), (60, 3.0)),
            *series((120, 5.0), (180, 7.0), sensor=2),
        ],
        sensors=[(1, 9, "a"), (2, 9, None)],
    )
