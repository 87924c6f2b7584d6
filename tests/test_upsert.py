"""Tests for UpsertTable idempotency and recovery from interrupted changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetgauge.sinks.upsert import UpsertTable
from tests.building import make_dataframe, stopped_while_replacing
from tests.comparing import assert_same_rows

SCHEMA = "key bigint, n bigint, day int"
INITIAL_ROWS = [(1, 10, 1), (None, 20, 1), (3, 30, 2)]


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), SCHEMA, partition="day")
    table.change("first", lambda: make_dataframe(spark, INITIAL_ROWS, SCHEMA))
    return table


def add(spark, table, change_id, *rows):
    table.merge(
        change_id, make_dataframe(spark, rows, SCHEMA), ["key"], [F.sum("n").alias("n")]
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, table
):
    unaffected_files = sorted((tmp_path / "table" / "day=2").iterdir())
    for _ in range(2):
        add(spark, table, "second", (1, 1, 1), (4, 4, 3))
    assert_same_rows(table.read(), [(1, 11, 1), (None, 20, 1), (3, 30, 2), (4, 4, 3)])
    assert sorted((tmp_path / "table" / "day=2").iterdir()) == unaffected_files


def test_upsert_replaces_row_with_null_key(spark, table):
    table.upsert("second", make_dataframe(spark, [(None, None, 1)], SCHEMA), ["key"])
    assert_same_rows(table.read(), [(1, 10, 1), (None, None, 1), (3, 30, 2)])


def test_change_interrupted_after_delete_is_recovered_by_next_change(spark, table):
    with stopped_while_replacing():
        add(spark, table, "second", (1, 1, 1))
    add(spark, table, "third", (1, 100, 1))
    add(spark, table, "second", (1, 1, 1))
    assert_same_rows(table.read(), [(1, 111, 1), (None, 20, 1), (3, 30, 2)])


def test_failed_computation_leaves_table_and_journal_unchanged(spark, tmp_path, table):
    failing_column = F.raise_error("stopped on purpose").cast("bigint")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.change("second", lambda: table.read().withColumn("n", failing_column))
    assert table.applied_changes() == ["first"]
    assert not list((tmp_path / "table.journal" / "pending").iterdir())
    assert_same_rows(table.read(), INITIAL_ROWS)
