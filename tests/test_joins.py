"""Tests for broadcast joins, salted shuffle joins and connected components."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import fits_broadcast, skew_aware_join
from fleetgauge.session import configured
from fleetgauge.workspace import materialize
from tests.building import make_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture
def facts(spark):
    keys = [1] * 400 + [None] * 400 + list(range(400))
    return make_dataframe(spark, enumerate(keys), "id bigint, key bigint")


@pytest.fixture
def names(spark):
    return make_dataframe(
        spark,
        [(key, f"name {key}") for key in (None, *range(1, 500, 2))],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(facts, names, as_if_large, how):
    assert_same_rows(
        skew_aware_join(facts, names, ["key"], how), facts.join(names, "key", how)
    )


def test_hot_keys_including_null_are_spread_across_partitions(
    spark, facts, names, as_if_large
):
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = skew_aware_join(facts, names, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partitions_per_key = dict(
            joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert min(partitions_per_key[1], partitions_per_key[None]) >= 6


def test_duplicate_rows_are_spread_across_partitions(spark, names, as_if_large):
    duplicates_df = spark.range(800, numPartitions=16).select(
        F.lit(1).cast("bigint").alias("key")
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = skew_aware_join(materialize(duplicates_df), names, ["key"]).select(
            "name", F.spark_partition_id().alias("task")
        )
        assert joined_df.distinct().count() >= 4


def test_string_length_counts_towards_broadcast_threshold(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert fits_broadcast(
            make_dataframe(spark, [(1, "short")], "key bigint, name string")
        )
        assert not fits_broadcast(
            make_dataframe(spark, [(1, "long" * 300)], "key bigint, name string")
        )


def test_connected_components_handles_long_chains(spark):
    chain = [17, 3, 40, 8, 25, 1, 33, 12, 50, 6, 29, 44]
    edges = [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 101), (7, 7)]
    expected = [(node, 1) for node in chain if node != 1] + [(101, 100), (102, 100)]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "a bigint, b bigint")),
        expected,
    )
