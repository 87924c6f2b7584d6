"""Sensor status history as SCD Type 2 versions, corrected as late readings arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.readings import has_sensor, is_from_future, normalized_status
from fleetgauge.functions.times import EPOCH, MICROSECOND, as_utc, time_literal
from fleetgauge.operators.cleaning import first_per_key
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.series import Series
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.changelog import ChangeLog, newest
from fleetgauge.sinks.results import build_pruning_filter
from fleetgauge.workspace import materialize, new_run_dir

VERSION_SCHEMA = "sensor_id bigint, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, n bigint"
_STATUS_SCHEMA = """
    sensor_id bigint, event_date date, event_ts timestamp_ntz, status string,
    received_ts timestamp_ntz, reading_id bigint
"""
_SENSOR_DAY_KEYS = ["sensor_id", "event_date"]


def maintain_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's status history across incremental loads. Late readings split or shift versions."""
    arrivals = Fleet(spark, data_dir).arrivals()
    return run_status_history(
        arrivals.table, arrivals.period_ends(), new_run_dir(spark, "status-history")
    )


def run_status_history(
    readings: DataFrame, load_cutoffs: Sequence[datetime], output: str
) -> DataFrame:
    """Update ``<output>/history`` with the readings received up to each of ``load_cutoffs``, one load at a time.

    A version is a maximal run of a sensor's readings with the same status. For equal event times, the first
    reading received wins. Two intermediate tables hold per-reading ``statuses`` and their ``runs`` within each day.
    Each load reads statuses for the affected days only, rebuilds the history from the much smaller runs
    table, and writes only the changes. Completed loads are skipped and an interrupted load is resumed.
    """
    spark = readings.sparkSession
    latest_per_version = newest(["sensor_id", "valid_from"])
    statuses = ChangeLog(
        spark,
        f"{output}/statuses",
        _STATUS_SCHEMA,
        clustered_by=["event_date", "sensor_id"],
    )
    runs = ChangeLog(
        spark,
        f"{output}/runs",
        f"{VERSION_SCHEMA}, event_date date",
        newest([*_SENSOR_DAY_KEYS, "valid_from"]),
    )
    history = ChangeLog(spark, f"{output}/history", VERSION_SCHEMA, latest_per_version)

    cleaned = readings.withColumns(
        {"status": normalized_status(), "event_date": F.to_date("event_ts")}
    )
    cleaned = cleaned.filter(has_sensor() & ~is_from_future() & (F.col("status") != ""))
    # A load's ID is its cutoff in epoch microseconds. An interrupted load finishes first, whatever the new cutoffs.
    load_ids = {(as_utc(cutoff) - EPOCH) // MICROSECOND for cutoff in load_cutoffs} | {
        statuses.last_increment()
    }
    for load_id in sorted(load_ids - {None}):
        if history.has(load_id):
            continue
        statuses.append(
            cleaned.filter(
                _received_by(load_id) & ~_received_by(history.last_increment())
            ),
            load_id,
        )
        affected_days = materialize(
            statuses.changes(since=load_id).select(*_SENSOR_DAY_KEYS).distinct()
        )
        date_filter = build_pruning_filter(affected_days, "event_date")
        affected_rows = skew_aware_join(
            statuses.read().filter(date_filter),
            affected_days,
            _SENSOR_DAY_KEYS,
            "inner",
        )
        deduped = first_per_key(
            affected_rows,
            [*_SENSOR_DAY_KEYS, "event_ts"],
            ["received_ts", "reading_id"],
        )
        segments = deduped.select(
            *_SENSOR_DAY_KEYS,
            "status",
            F.col("event_ts").alias("valid_from"),
            F.lit(1).alias("n"),
        )
        existing_runs = (
            _drop_tombstones(runs)
            .filter(date_filter)
            .join(affected_days, _SENSOR_DAY_KEYS, "left_semi")
        )
        runs.append(
            _diff_versions(existing_runs, _merge_versions(segments, _SENSOR_DAY_KEYS)),
            load_id,
        )
        versions = _merge_versions(
            _drop_tombstones(runs).drop("event_date", "valid_to"), ["sensor_id"]
        )
        history.append(_diff_versions(_drop_tombstones(history), versions), load_id)
    return _drop_tombstones(history)


def _received_by(load_id: int | None) -> Column:
    return (
        F.lit(False)
        if load_id is None
        else F.col("received_ts") <= time_literal(EPOCH + load_id * MICROSECOND)
    )


def _drop_tombstones(versions: ChangeLog) -> DataFrame:
    """Read ``versions``, excluding deleted ones, which are stored as tombstones with ``n = 0``."""
    return versions.read().filter(F.col("n") > 0)


def _merge_versions(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive segments with the same status into one version, per key."""
    status = F.col("status")
    valid_from = F.col("valid_from")

    def mark_boundaries(window: WindowSpec) -> dict[str, Column]:
        return {
            "opens_at": F.when(
                ~status.eqNullSafe(F.lag(status).over(window)), valid_from
            ),
            "valid_to": F.when(
                status != F.lead(status).over(window), F.lead(valid_from).over(window)
            ),
        }

    def merge_segments(series: Series) -> DataFrame:
        marked = series.nearby(mark_boundaries, before=1, after=1)
        with_version_start = marked.running(
            {"version_start": marked.latest(F.col("opens_at"))}
        ).to_frame()
        by_version = with_version_start.groupBy(
            *keys, status, F.col("version_start").alias("valid_from")
        )
        return by_version.agg(
            F.max("valid_to").alias("valid_to"), F.sum("n").alias("n")
        )

    return Series.apart(materialize(segments), keys, ["valid_from"], merge_segments)


def _diff_versions(existing: DataFrame, desired: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that turn the ``existing`` versions into the ``desired`` ones."""
    value_columns = ["status", "valid_to", "n"]
    keys = desired.drop(*value_columns).columns
    old, new = (
        df.select(*keys, F.struct(*value_columns).alias(name))
        for name, df in (("old", existing), ("new", desired))
    )
    changes = old.join(new, keys, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return changes.select(*keys, "new.*").fillna({"n": 0})
