"""Test the append-only changelog table across segment merges, restarts and failures."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetgauge.sinks.changelog import ChangeLog, newest
from fleetgauge.workspace import LoopState
from tests.building import make_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "key bigint, n bigint"


@pytest.fixture(autouse=True)
def merging_pairs():
    with patch("fleetgauge.sinks.changelog.SEGMENTS_PER_MERGE", 2):
        yield


def open_changelog(spark, table_dir) -> ChangeLog:
    return ChangeLog(spark, str(table_dir), SCHEMA, newest(["key"]))


def list_segments(table_dir) -> set[str]:
    return {path.name.removeprefix("segment=") for path in table_dir.iterdir()}


def test_merges_keep_latest_row_per_key_and_preserve_reader_snapshot(spark, tmp_path):
    changelog = open_changelog(spark, tmp_path)
    expected = {}
    for increment, key in enumerate([1, None, 1, 2, None, 3]):
        snapshot_df = changelog.read()
        changelog.append(
            make_dataframe(spark, [(key, 9 - increment)], SCHEMA), increment
        )
        assert_same_rows(snapshot_df, expected.items())
        expected[key] = 9 - increment
    assert_same_rows(changelog.read(), expected.items())
    assert list_segments(tmp_path) == {"3_0_4", "4_4_1", "5_4_2"}


def test_restart_skips_committed_increments_and_keeps_existing_segments(
    spark, tmp_path
):
    open_changelog(spark, tmp_path).append(make_dataframe(spark, [(1, 1)], SCHEMA), 0)
    changelog = open_changelog(spark, tmp_path)
    for increment in range(4):
        changelog.append(make_dataframe(spark, [(increment + 1, 7)], SCHEMA), increment)
    assert_same_rows(changelog.read(), [(1, 1), (2, 7), (3, 7), (4, 7)])
    assert "0_0_1" in list_segments(tmp_path)


def test_failed_append_leaves_changelog_unchanged(spark, tmp_path):
    changelog = open_changelog(spark, tmp_path)
    with pytest.raises(Exception, match="stopped on purpose"):
        changelog.append(
            spark.range(1).select(
                F.col("id").alias("key"), F.raise_error("stopped on purpose").alias("n")
            ),
            0,
        )
    assert changelog.last_increment() is None and changelog.read().isEmpty()


def test_loop_state_retains_only_latest_iteration(spark):
    loop_state = LoopState()
    first_df = loop_state.advance(spark.range(1))
    assert_same_rows(
        loop_state.advance(first_df.select((F.col("id") + 1).alias("id"))), [(1,)]
    )
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        first_df.collect()
