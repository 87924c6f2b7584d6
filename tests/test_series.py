"""Tests that compare sliced windows with standard Spark windows."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.operators.series import Series, greatest, total
from fleetgauge.operators.slicing import (
    IS_BOUNDARY_COLUMN,
    SAMPLES_PER_SLICE,
    SLICE_COLUMN,
)
from fleetgauge.session import configured
from tests.building import make_dataframe
from tests.comparing import assert_same_rows


def ordered_window(*extra_partition_columns):
    return Window.partitionBy("key", *extra_partition_columns).orderBy("time", "id")


@pytest.fixture(params=["hot", None])
def rows(spark, request):
    """Skewed data: two keys hold most rows, half the rows share one time, and some times and many values are null."""
    rng = Random(1)
    keys = [request.param] * 5 + ["a", "a", "a", "", "é"]
    times = [*[50] * 100, *[None] * 20, *range(80)]
    records = [
        (
            rng.choice(keys),
            rng.choice(times),
            row_id,
            rng.choice([None, None, row_id - 300]),
        )
        for row_id in range(800)
    ]
    return make_dataframe(
        spark, records, "key string, time int, id bigint, value bigint"
    )


def neighbours(window):
    return {
        "third_before": F.lag("id", 3).over(window),
        "next": F.lead("id").over(window),
        "around": F.sum("value").over(window.rowsBetween(-3, 2)),
    }


def test_hot_key_is_split_even_when_times_are_tied(rows, as_if_large):
    series = Series.of(rows, ["key"], ["time", "id"])
    max_slice_size = (
        series.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < rows.count() / 4


def test_small_input_is_not_sliced(rows):
    assert not Series.of(rows, ["key"], ["time", "id"]).cuts


def test_window_functions_span_slice_boundaries(rows, as_if_large):
    sliced = Series.of(rows, ["key"], ["time", "id"]).nearby(
        neighbours, before=3, after=2
    )
    assert_same_rows(sliced.to_frame(), rows.withColumns(neighbours(ordered_window())))


def test_window_functions_span_boundaries_sampled_from_duplicated_rows(
    rows, as_if_large
):
    n_copies = F.when(F.col("id") < 3, 100).otherwise(2)
    duplicated_df = rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), n_copies))
    ).drop("copy")
    series = Series.of(rows, ["key"], ["time", "id"], like=duplicated_df)
    assert series.cuts
    assert_same_rows(
        series.nearby(neighbours, before=3, after=2).to_frame(),
        rows.withColumns(neighbours(ordered_window())),
    )


def test_slice_overlap_is_sufficient_when_every_row_is_sampled(rows, as_if_large):
    small_df = rows.filter(F.col("id") < 300)
    series = Series.of(small_df, ["key"], ["time", "id"])
    slice_sizes = [
        row["count"]
        for row in series.rows.filter(IS_BOUNDARY_COLUMN)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert min(slice_sizes) == SAMPLES_PER_SLICE
    assert_same_rows(
        series.nearby(neighbours, before=3, after=2).to_frame(),
        small_df.withColumns(neighbours(ordered_window())),
    )


def test_running_aggregates_span_slice_boundaries(rows, as_if_large):
    rows = rows.withColumn("decade", F.floor(F.col("time") / 10))
    value = F.col("value")
    series = Series.of(rows, ["key"], ["time", "id"])
    sliced = series.running(
        {
            "sum": total(value),
            "max": greatest(value),
            "last": series.latest(F.when(value > 480, value)),
        }
    ).running({"decade_sum": total(value).per("decade"), "all": total(value).overall()})
    expected_columns = {
        "sum": F.sum(value).over(ordered_window()),
        "max": F.max(value).over(ordered_window()),
        "last": F.last(F.when(value > 480, value), ignorenulls=True).over(
            ordered_window()
        ),
        "decade_sum": F.sum(value).over(ordered_window("decade")),
        "all": F.sum(value).over(Window.partitionBy("key")),
    }
    assert_same_rows(sliced.to_frame(), rows.withColumns(expected_columns))


def test_series_handles_thousands_of_slice_boundaries(spark, as_if_large):
    df = spark.range(60_000).select(
        "id", F.lit(1).alias("key"), F.floor(F.col("id") / 1000).alias("time")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1000"}):
        series = Series.of(df, ["key"], ["time", "id"])
    assert len(series.cuts) > 2000
    deltas = series.nearby(
        lambda window: {"step": F.col("id") - F.lag("id", default=0).over(window)},
        before=1,
    )
    cumulative_df = deltas.running({"walked": total(F.col("step"))}).to_frame()
    assert cumulative_df.filter(F.col("walked") == F.col("id")).count() == 60_000


def test_series_without_partition_keys_spans_whole_table(rows, as_if_large):
    series = Series.of(rows, [], ["id"]).running({"n": total(F.lit(1))})
    assert series.cuts
    assert_same_rows(
        series.to_frame().select("id", "n"), [(i, i + 1) for i in range(800)]
    )
