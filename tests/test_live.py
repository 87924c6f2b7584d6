"""Tests for streaming jobs across micro-batches: output timing, state eviction and failure recovery."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.codec import valid_messages
from fleetgauge.operators.joins import STREAM_SALTS
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.live import alerts, tables, topic_analytics
from fleetgauge.plans.statements import load_sql
from fleetgauge.session import configured
from fleetgauge.sinks.results import read_stored
from fleetgauge.sources import schemas
from fleetgauge.sources.files import stream_files
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.streaming.progress import progress_report, run_monitored
from fleetgauge.streaming.runner import rows_path, start_appending, start_foreach_batch
from tests.building import (
    StreamingSourceDir,
    at,
    delete_last_checkpoint_commit,
    make_message,
    payload,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingSourceDir(spark, tmp_path / "readings", schemas.READINGS)


@pytest.fixture
def topic(spark, tmp_path):
    return StreamingSourceDir(spark, tmp_path / "topic", schemas.MESSAGES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def resume_append_stream(stream, output):
    """Resume a query from its checkpoint and return all rows appended so far and the state row count."""
    query = start_appending(stream, str(output))
    query.awaitTermination()
    n_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    return (
        collect_rows(
            read_stored(stream.sparkSession, rows_path(str(output)), stream.schema)
        ),
        n_state_rows,
    )


def test_silence_alert_survives_restart_and_is_emitted_after_watermark_passes(
    spark, tmp_path, feed, output
):
    fleet = Fleet(
        spark,
        write_tables(tmp_path / "tables", sensors=[{"sensor_id": 1, "interval_s": 60}]),
    )
    silences = alerts.silences(feed.stream, fleet)
    feed.add(
        make_reading(1, 1, at()), make_reading(2, 1, at(3)), make_reading(3, 2, at(16))
    )
    assert resume_append_stream(silences, output)[0] == []
    feed.add(make_reading(4, 2, at(16, micros=1)))
    assert resume_append_stream(silences, output)[0] == [(1, at(3), at(6))]


def test_deduplicates_across_batches_and_evicts_expired_ids(feed, output):
    ids = tables.deduplicate_deliveries(feed.stream).select("reading_id")
    feed.add(make_reading(1, None, None), make_reading(1, None, None))
    assert resume_append_stream(ids, output) == ([(1,)], 1)
    late_reading = make_reading(2, 1, at(-9999), received_ts=at(500))
    feed.add(make_reading(1, None, None), late_reading)
    assert resume_append_stream(ids, output)[1] == 1
    delete_last_checkpoint_commit(output)
    feed.add(late_reading)
    rows, n_state_rows = resume_append_stream(ids, output)
    assert (sorted(rows), n_state_rows) == ([(1,), (2,)], 1)


def test_deduplication_keeps_late_readings_exactly_once(spark, feed, output):
    def run(*readings):
        feed.add(*readings)
        tables.start_deduplication(
            feed.stream, str(output), disorder=timedelta(minutes=30)
        ).awaitTermination()

    run(make_reading(1, 1, at()), make_reading(2, 1, at(300)))
    run(
        make_reading(1, 1, at()),
        *[make_reading(3, 1, at(5))] * 2,
        make_reading(4, 1, at(270)),
        make_reading(5, 1, at(270, micros=1)),
    )
    delete_last_checkpoint_commit(output)
    run()
    assert_same_rows(
        spark.read.parquet(str(output / "stragglers")).select("reading_id"),
        [(1,), (3,), (3,), (4,)],
    )
    assert_same_rows(
        tables.read_deduplicated(spark, str(output)).select("reading_id"),
        [(1,), (2,), (3,), (4,), (5,)],
    )


def test_inspection_join_writes_late_rows_to_side_outputs(
    spark, tmp_path, feed, output
):
    inspections = StreamingSourceDir(
        spark, tmp_path / "inspections", schemas.INSPECTIONS
    )
    for i, time in enumerate([at(900), at(5)]):
        feed.add(make_reading(i, 1, time))
        inspections.add((i, 1, time, 0))
        tables.start_inspection_join(
            inspections.stream, feed.stream, str(output)
        ).awaitTermination()
    id_columns = {
        "rows": "reading_id",
        "straggling_readings": "reading_id",
        "straggling_inspections": "inspection_id",
    }
    actual = [
        collect_rows(spark.read.parquet(str(output / table)).select(column))
        for table, column in id_columns.items()
    ]
    assert actual == [[(0,)], [(1,)], [(1,)]]


def test_stream_join_spreads_hot_sensor_key_across_tasks(
    spark, as_if_large, empty_tables, feed, output
):
    feed.add(*(make_reading(i, 1, at(i)) for i in range(200)))
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        joined = Fleet(spark, empty_tables).with_sensor(feed.stream, "site_id")
        start_appending(
            joined.select(F.spark_partition_id().alias("task")), str(output)
        ).awaitTermination()
    assert spark.read.parquet(rows_path(str(output))).distinct().count() >= 4


def test_query_inherits_session_shuffle_and_checkpoint_settings(spark, feed, output):
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "true",
    }
    recorded_values = []

    def record_settings(batch_df, _batch_id):
        recorded_values.extend(map(batch_df.sparkSession.conf.get, settings))

    feed.add(make_reading(1, 1, at()))
    with configured(spark, settings):
        query = start_foreach_batch(feed.stream, record_settings, str(output))
    query.awaitTermination()
    assert recorded_values == list(settings.values())


def test_topic_analytics_accounts_for_every_message_and_evicts_closed_windows(
    spark, topic, output
):
    def make_sensor_message(offset, sensor_id, time, delay=0, **fields):
        return make_message(
            offset,
            payload(sensor_id, sensor_id, time, **fields),
            msg_ts=time + timedelta(minutes=delay),
        )

    def run(*records):
        topic.add(*records)
        query = topic_analytics.start_topic_analytics(topic.stream, str(output))
        query.awaitTermination()
        return (
            collect_rows(
                read_stored(
                    spark, str(output / "periods"), topic_analytics.PERIOD_SCHEMA
                )
            ),
            query.lastProgress,
        )

    initial_messages = [
        make_sensor_message(offset, 1, at(30), 5 * offset, temperature=value)
        for offset, value in enumerate([0.0, -0.0, 3])
    ]
    assert (
        run(
            *initial_messages,
            make_sensor_message(3, 1, at(31), 11),
            make_message(4, "made-up garbage"),
            make_sensor_message(5, 2, at(70)),
        )[0]
        == []
    )
    assert run(make_sensor_message(6, 2, at(70, micros=1)))[0] == [
        (1, "hour", at(), at(60), 2, 1.5)
    ]
    delete_last_checkpoint_commit(output)
    periods, progress = run(
        make_sensor_message(7, 1, at(5)), make_sensor_message(8, 3, at(1500))
    )
    assert_same_rows(
        [row[1:5] for row in periods if row[0] == 1],
        [
            ("hour", at(), at(60), 2),
            ("session", at(30), at(120), 2),
            ("day", at(), at(1440), 2),
        ],
    )
    assert sorted(operator.numRowsTotal for operator in progress.stateOperators) == [
        1,
        3,
    ]
    late_messages = spark.read.parquet(str(output / "untimely")).select(
        "msg_offset", "punctuality"
    )
    assert_same_rows(late_messages, [(3, "late"), (7, "overtaken")])
    assert_same_rows(
        spark.read.parquet(str(output / "quarantine")).select("msg_offset", "reason"),
        [(4, "not_object")],
    )


@pytest.mark.parametrize("readings_run_ahead", [True, False])
def test_inspection_join_waits_for_slower_stream_and_evicts_state(
    spark, tmp_path, feed, output, readings_run_ahead
):
    inspections = StreamingSourceDir(
        spark, tmp_path / "inspections", schemas.INSPECTIONS
    )
    pairs = tables.inspected_readings(inspections.stream, feed.stream).select(
        "inspection_id", "reading_id"
    )
    times = [at(0, micros=-1), at(0), at(120), at(120, micros=1), at(9000)]
    readings = [make_reading(i, 1, time) for i, time in enumerate(times)]
    steps = [
        partial(feed.add, *readings, readings[1]),
        partial(inspections.add, (10, 1, at(120), 1), (11, 2, at(9000), 0)),
    ]
    for step in steps if readings_run_ahead else reversed(steps):
        step()
        rows, _ = resume_append_stream(pairs, output)
    assert sorted(rows) == [(10, 1), (10, 2)]

    feed.add(make_reading(20, 1, at(20_000)))
    inspections.add((21, 2, at(20_000), 0))
    state_rows_per_inspection = 2 * STREAM_SALTS
    assert resume_append_stream(pairs, output)[1] == state_rows_per_inspection + 1


@pytest.mark.parametrize("readings_run_ahead", [True, False])
def test_inspection_job_keeps_only_matchable_rows_in_state(
    spark, tmp_path, feed, output, readings_run_ahead
):
    inspections = StreamingSourceDir(
        spark, tmp_path / "inspections", schemas.INSPECTIONS
    )

    def run():
        query = tables.start_inspection_join(
            inspections.stream, feed.stream, str(output)
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return read_stored(
            spark, rows_path(str(output)), "inspection_id bigint, reading_id bigint"
        )

    times = [at(0, micros=-1), at(0), at(120), at(120, micros=1), at(8900), at(9000)]
    readings = [make_reading(i, 1, time) for i, time in enumerate(times)]
    steps = [
        partial(feed.add, *readings, readings[1]),
        partial(inspections.add, (10, 1, at(120), 1), (11, 1, at(9000), 0)),
    ]
    for step in steps if readings_run_ahead else reversed(steps):
        step()
        pairs = run()
    first_pairs = [(10, 1), (10, 2), (11, 4), (11, 5)]
    assert_same_rows(pairs, first_pairs)
    assert spark.read.parquet(str(output / "state-odd")).count() == 3

    feed.add(readings[5], make_reading(6, 1, at(8990)), make_reading(7, 1, at(20_000)))
    inspections.add((12, 1, at(9020), 0), (13, 2, at(20_000), 0))
    run()
    delete_last_checkpoint_commit(output)
    assert_same_rows(run(), [*first_pairs, (11, 6), (12, 4), (12, 5), (12, 6)])
    assert spark.read.parquet(str(output / "state-even")).count() == 2


def test_alarms_follow_event_time_across_restarts_and_batch_retries(
    spark, feed, output
):
    def run():
        alerts.start_heat_alarms(feed.stream, str(output)).awaitTermination()
        return read_stored(
            spark, rows_path(str(output)), alerts.TRANSITION_SCHEMA
        ).select("reading_id", "transition")

    feed.add(
        make_reading(1, 1, at(0), temperature=36.0),
        make_reading(2, 1, at(15), temperature=31.0),
        make_reading(3, 2, at(20)),
    )
    assert_same_rows(run(), [(1, "raised")])
    feed.add(make_reading(4, 2, None))
    run()
    feed.add(
        make_reading(5, 1, at(12), received_ts=at(21), temperature=32.0),
        make_reading(6, 1, at(13), received_ts=at(21), temperature=31.9),
        make_reading(7, 1, at(30), temperature=35.0),
        make_reading(8, 1, at(31), temperature=40.0),
        make_reading(9, 2, at(41)),
    )
    run()
    delete_last_checkpoint_commit(output)
    assert_same_rows(run(), [(1, "raised"), (6, "cleared")])
    feed.add(make_reading(10, 2, at(41, micros=1)))
    assert_same_rows(run(), [(1, "raised"), (6, "cleared"), (8, "raised")])


def test_late_routing_writes_each_row_exactly_once(spark, feed, output):
    delays = [0, 10, 11, -1]
    feed.add(
        *(make_reading(delay, 1, at(), received_ts=at(delay)) for delay in delays),
        make_reading(99, 1, None),
    )
    tables.start_late_routing(feed.stream, str(output)).awaitTermination()
    delete_last_checkpoint_commit(output)
    tables.start_late_routing(feed.stream, str(output)).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(output / "rows/route=main")).select("reading_id"),
        [(0,), (10,)],
    )
    side_output = spark.read.parquet(str(output / "rows/route=side")).select(
        "reading_id", "punctuality"
    )
    assert_same_rows(side_output, [(11, "late"), (-1, "future"), (99, "no_time")])


def test_archive_and_ledger_writes_are_idempotent_on_batch_retry(spark, topic, output):
    for records in (
        [make_message(0, b"\xff"), make_message(7, b"")],
        [make_message(8, None)],
    ):
        topic.add(*records)
        tables.start_raw_archive(topic.stream, str(output)).awaitTermination()
    delete_last_checkpoint_commit(output)
    tables.start_raw_archive(topic.stream, str(output)).awaitTermination()
    archive = spark.read.parquet(str(output / "archive")).select(
        "increment", "msg_offset", "msg_value"
    )
    assert_same_rows(archive, [(0, 0, b"\xff"), (0, 7, b""), (1, 8, None)])
    ledger = spark.read.parquet(str(output / "ledger")).select(
        "increment", "n_records", "first_offset", "last_offset"
    )
    assert_same_rows(ledger, [(0, 2, 0, 7), (1, 1, 8, 8)])


def test_latest_state_applies_corrections_and_ignores_stale_or_future_readings(
    spark, topic, output
):
    topic.add(
        make_message(0, payload(1, 1, at(-5), temperature=1)),
        make_message(1, payload(2, 2, at(-5), temperature=2)),
    )
    tables.start_latest_state(topic.stream, str(output)).awaitTermination()
    delete_last_checkpoint_commit(output)
    topic.add(
        make_message(2, payload(1, 1, at(-5))),
        make_message(3, payload(3, 2, at(-6))),
        make_message(4, payload(4, 2, at(1))),
    )
    tables.start_latest_state(topic.stream, str(output)).awaitTermination()
    latest = (
        tables.latest_state(spark, str(output))
        .read()
        .select("sensor_id", "reading_id", "temperature")
    )
    assert_same_rows(latest, [(1, 1, None), (2, 2, 2.0)])
    topic.add(make_message(5, payload(5, 2, at())))
    tables.start_latest_state(topic.stream, str(output)).awaitTermination()
    assert tables.latest_state(spark, str(output)).changes(since=2).count() == 1


def test_batch_retry_does_not_publish_duplicate_alerts(
    spark, empty_tables, topic, output
):
    alerts_topic = FolderTopic.new(spark, "alerts")
    start_query = partial(
        alerts.start_band_alerts,
        topic.stream,
        Fleet(spark, empty_tables),
        alerts_topic,
        str(output),
    )
    topic.add(
        *(
            make_message(degrees, payload(degrees, 7, at(), temperature=degrees))
            for degrees in (35, 36, 85)
        )
    )
    start_query().awaitTermination()
    delete_last_checkpoint_commit(output)
    start_query().awaitTermination()
    assert_same_rows(
        alerts_topic.read(spark).select("topic", "msg_key"), [("alerts", b"7")]
    )


def test_alert_cleaning_matches_reference_sql_on_batch_input(spark, awkward_tables):
    fleet = Fleet(spark, awkward_tables)
    actual = alerts.detect_plausible_alerts(valid_messages(fleet.messages), fleet)
    assert_matches_sql(actual, awkward_tables, load_sql("stream_clean_alerts"))


def test_progress_report_includes_batches_beyond_recent_progress_limit(
    spark, tmp_path, feed, output
):
    for i in range(10):
        feed.add(make_reading(i, 1, at()))
    rate_limited_stream = stream_files(
        spark, str(tmp_path / "readings"), schemas.READINGS, per_increment=1
    )
    with configured(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        run_monitored(
            spark,
            partial(start_appending, rate_limited_stream, str(output)),
            str(output),
        )
    report = progress_report(spark, str(output)).select("increment", "n_input_rows")
    assert_same_rows(report, [(batch_id, 1) for batch_id in range(10)])
