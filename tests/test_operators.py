"""Tests for the generic operators on non-fleet schemas and degenerate groups."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, valid_zone_or_null, to_local_time
from fleetgauge.operators import (
    cleaning,
    correlation,
    distributions,
    outliers,
    timeline,
)
from tests.building import at, make_dataframe
from tests.comparing import assert_same_rows


def test_cast_columns_returns_null_for_invalid_values(spark):
    df = make_dataframe(
        spark, [("12", "2025-03-30"), ("x", "2025-02-30")], "n string, day string"
    )
    assert_same_rows(
        cleaning.cast_columns(df, {"n": "int", "day": "date"}),
        [(12, at().date()), (None, None)],
    )


def test_range_filter_without_upper_bound_rejects_non_finite_values(spark):
    df = make_dataframe(
        spark,
        [(value,) for value in (-0.1, 0.0, 1e300, math.inf, math.nan, None)],
        "x double",
    )
    assert_same_rows(
        cleaning.filter_valid_range(df, {"x": (0, None)}), [(0.0,), (1e300,)]
    )


def test_handle_nulls_is_idempotent(spark):
    df = make_dataframe(
        spark,
        [(1, math.nan, 2.0), (2, math.inf, None), (None, 1.0, 1.0)],
        "id int, x double, y double",
    )
    for _ in range(2):
        df = cleaning.handle_nulls(
            df, required=["id"], one_of=["x", "y"], fill={"x": 0.0}
        )
        assert_same_rows(df, [(1, 0.0, 2.0)])


def test_local_time_requires_exact_iana_zone_name(spark):
    expected = {
        "Europe/Madrid": datetime(2025, 3, 30, 3, 0, 0, 1),
        "UTC": datetime(2025, 3, 30, 1, 0, 0, 1),
        "EST": datetime(2025, 3, 29, 20, 0, 0, 1),
        "GMT+0": datetime(2025, 3, 30, 1, 0, 0, 1),
        **dict.fromkeys(
            ["europe/madrid", " UTC", "PST", "+02:00", "SystemV/EST5", "", None]
        ),
    }
    df = make_dataframe(
        spark,
        [(zone, at(60, micros=1)) for zone in expected],
        "zone string, time timestamp_ntz",
    )
    assert_same_rows(
        df.select(
            "zone",
            to_local_time(F.col("time"), valid_zone_or_null(spark, F.col("zone"))),
        ),
        expected.items(),
    )


def test_statistics_handle_single_row_constant_and_all_missing_groups(spark):
    df = make_dataframe(
        spark,
        [("one", 7.0), *[("flat", 0.1)] * 7, ("none", None), ("none", math.nan)],
        "g string, x double",
    )
    assert sorted(
        distributions.describe(df, ["g"], "x", {"p90": 0.9})
        .drop("mean_value")
        .collect()
    ) == [
        ("flat", 7, 0.0, 0.1, 0.1, 0.1),
        ("one", 1, None, 7.0, 7.0, 7.0),
    ]
    finite_df = df.filter("g != 'none'")
    assert_same_rows(
        distributions.shape(finite_df, ["g"], "x"),
        [("flat", 7, None, None), ("one", 1, None, None)],
    )
    assert outliers.zscore_outliers(finite_df, finite_df, ["g"], "x").isEmpty()


def test_global_quantiles_are_exact_on_sliced_input(spark, as_if_large):
    quantiles = distributions.exact_quantiles(
        spark.range(1001), [], "id", {"low": 0.0, "odd": 0.3335, "high": 1.0}
    )
    assert_same_rows(quantiles, [(1001, 0.0, 333.5, 1000.0)])


def test_constant_column_falls_in_first_bin_and_has_null_correlation(spark):
    df = make_dataframe(
        spark,
        [(5.0, 1, None), (5.0, 2, None)],
        "flat double, rising int, absent double",
    )
    assert_same_rows(
        distributions.histograms(df, ["flat", "absent"], bins=2),
        [("flat", 0, 5.0, 5.0, 2), ("flat", 1, 5.0, 5.0, 0)],
    )
    assert_same_rows(
        correlation.pearson_pairs(df, df.columns),
        [
            ("absent", "flat", 0, None),
            ("absent", "rising", 0, None),
            ("flat", "rising", 2, None),
        ],
    )


def test_rolling_mean_keeps_precision_after_dense_burst(spark):
    burst = [(1, at(micros=i), i, 79.99 - i * 1e-5) for i in range(20_000)]
    df = make_dataframe(
        spark,
        [*burst, (1, at(600), -1, 0.01)],
        "key int, time timestamp_ntz, id bigint, x double",
    )
    stats = (
        timeline.rolling_stats_by_time(df, ["key"], ("time", "id"), "x", HOUR, "hour")
        .filter("id = -1")
        .first()
    )
    assert stats.n_hour == 1 and math.isclose(stats.avg_hour, 0.01, rel_tol=1e-12)
