"""Consumer lag reporting and skipped offset recovery, based on committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import seconds_between
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.operators.intervals import join_ranges, find_range_gaps
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.series import Series, greatest, total
from fleetgauge.plans.feed.messages import (
    validate_messages,
    split_valid_and_quarantined,
)
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.sources.files import spread, write_files
from fleetgauge.sources.topics import OffsetRange, Topic
from fleetgauge.workspace import materialize, new_run_dir

SKIPPED_RANGE_SCHEMA = (
    "consumer string, msg_partition int, range_start bigint, range_end bigint"
)

# Nearby ranges are merged into a single fetch to limit the number of broker requests.
FETCHES_PER_PARTITION = 8


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag at each commit, in offsets, records and seconds."""
    fleet = Fleet(spark, data_dir)
    return consumer_lag(fleet.table("consumer_commits"), fleet.messages)


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute lag per consumer, micro-batch and partition, using the latest commit with a timestamp and end offset.

    The log end offset is one past the highest offset produced by commit time. Commits and records are unioned into one
    series per partition and scanned by offset, then by time, so the cost scales with their sum, not their product.
    """
    keys = ["consumer", "increment_no", "msg_partition"]
    commits = last_per_key(
        commits.dropna(subset=["end_offset", "committed_ts"]),
        keys,
        ["committed_ts", "commit_id"],
    )
    commits = commits.drop("start_offset").withColumnsRenamed(
        {"end_offset": "offset", "committed_ts": "time"}
    )
    log = records.select(
        "msg_partition",
        F.col("msg_offset").alias("offset"),
        F.col("msg_ts").alias("time"),
    )
    offset = F.col("offset")
    time = F.col("time")
    is_record = F.col("commit_id").isNull()
    merged = commits.unionByName(log, allowMissingColumns=True)
    merged = materialize(merged.withColumn("backwards", F.bitwise_not(offset)))

    # Records have a null commit_id, so they sort before tied commits in both orderings.
    by_offset = Series.of(
        merged, ["msg_partition"], ["backwards", "commit_id"], is_stored=True
    )
    backlog_aggs = {
        "n_onwards": total(is_record.cast("long")),
        "next_sent": by_offset.latest(F.when(is_record, time)),
    }
    by_time = Series.of(
        by_offset.running(backlog_aggs).to_frame(),
        ["msg_partition"],
        ["time", "commit_id"],
        like=merged,
    )
    log_end_aggs = {
        "log_end_offset": greatest(F.when(is_record, offset + 1)),
        "less_unsent": greatest(F.when(is_record, 1 - F.col("n_onwards"))),
    }
    has_lag = F.col("log_end_offset") > offset
    lag_metrics = {
        "offsets_behind": F.col("log_end_offset") - offset,
        "n_waiting": F.col("n_onwards") + F.col("less_unsent"),
        "seconds_behind": F.greatest(
            seconds_between(F.col("next_sent"), time), F.lit(0.0)
        ),
    }
    lag_columns = (
        F.when(has_lag, value).otherwise(0).alias(name)
        for name, value in lag_metrics.items()
    )
    commit_rows = by_time.running(log_end_aggs).to_frame().filter(~is_record)
    return commit_rows.select(
        *keys,
        time.alias("committed_ts"),
        offset.alias("end_offset"),
        "log_end_offset",
        *lag_columns,
    )


def recover_skipped_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that each consumer skipped and recover their readings from the topic."""
    fleet = Fleet(spark, data_dir)
    return run_recovery(
        skipped_ranges(fleet.table("consumer_commits")),
        fleet.topic,
        new_run_dir(spark, "recovery"),
    )


def skipped_ranges(commits: DataFrame) -> DataFrame:
    """Return the gaps between committed offset ranges for each consumer and partition."""
    return find_range_gaps(
        commits, ["consumer", "msg_partition"], "start_offset", "end_offset"
    )


def run_recovery(ranges: DataFrame, topic: Topic, output: str) -> DataFrame:
    """Fetch ``ranges`` (``SKIPPED_RANGE_SCHEMA``); overwrite ``readings``, ``quarantine`` and ``ranges`` in ``output``.

    Return the ``ranges`` table, which summarizes the records found in each range and includes empty ranges.
    """
    ranges = materialize(ranges)
    records = spread(
        topic.read_offsets(ranges.sparkSession, _plan_fetch_ranges(ranges))
    )
    skipped_records = join_ranges(records, ranges, ["msg_partition"], "msg_offset")
    validated = materialize(
        validate_messages(
            skipped_records, keep=["consumer", "range_start", "range_end"]
        )
    )
    valid, invalid = split_valid_and_quarantined(validated)
    write_files(valid, f"{output}/readings")
    write_files(invalid, f"{output}/quarantine")

    valid_event_ts = F.when(F.col("reason").isNull(), F.col("event_ts"))
    by_range = validated.unionByName(ranges, allowMissingColumns=True).groupBy(
        *ranges.columns
    )
    summary = by_range.agg(
        F.count(valid_event_ts).alias("n_valid"),
        F.count("reason").alias("n_invalid"),
        F.min(valid_event_ts).alias("first_ts"),
        F.max(valid_event_ts).alias("last_ts"),
    )
    return store_result(summary, f"{output}/ranges")


def _plan_fetch_ranges(ranges: DataFrame) -> list[OffsetRange]:
    """Merge ``ranges`` into at most ``FETCHES_PER_PARTITION`` covering offset ranges per partition."""
    start = F.col("range_start").cast("double")
    bounds = materialize(
        ranges.groupBy("msg_partition").agg(
            F.min(start).alias("low"), F.max(start).alias("high")
        )
    )
    bucket = F.least(
        F.width_bucket(start, "low", "high", FETCHES_PER_PARTITION),
        F.lit(FETCHES_PER_PARTITION),
    )
    fetches = skew_aware_join(ranges, bounds, ["msg_partition"]).groupBy(
        "msg_partition", bucket.alias("fetch")
    )
    return [
        OffsetRange(*row)
        for row in fetches.agg(F.min("range_start"), F.max("range_end"))
        .drop("fetch")
        .collect()
    ]
