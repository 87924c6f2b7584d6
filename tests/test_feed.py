"""Tests for feed job outputs and their idempotency across reruns, restarts and micro-batch replays."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans.feed import (
    batch,
    consumer,
    history,
    landing,
    messages,
    statuses,
    storage,
)
from fleetgauge.plans.feed.producer import run_producer, start_producer
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.statements import load_sql
from fleetgauge.session import configured
from fleetgauge.sinks.changelog import ChangeLog
from fleetgauge.sources import schemas
from fleetgauge.sources.files import stream_files, write_files
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.streaming.runner import stop_when_caught_up
from tests.building import (
    StreamingSourceDir,
    at,
    delete_last_checkpoint_commit,
    make_dataframe,
    make_message,
    payload,
    make_reading,
    stopped_while_replacing,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    count_scanned_rows,
)

HEADER = "sensor_id,event_ts,temperature,humidity,note\n"


@pytest.fixture
def fleet(spark, awkward_tables):
    return Fleet(spark, awkward_tables)


def test_batch_job_accounts_for_all_lines_and_overwrites_on_rerun(
    spark, fleet, tmp_path
):
    stale_df = make_dataframe(
        spark, [(1, 2, "1,2020-01-01 00:00:00,1,1,"), (1, 3, "")], schemas.LOGGER_LINES
    )
    batch.run_batch(stale_df, str(tmp_path))
    lines_df = fleet.table("logger_lines")
    assert_matches_sql(
        batch.run_batch(lines_df, str(tmp_path)),
        fleet.data_dir,
        load_sql("batch_clean_and_analyze"),
    )

    counts = dict(spark.read.parquet(str(tmp_path / "line_counts")).collect())
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sum(counts.values()) == lines_df.count() and min(counts.values()) > 0
    assert counts["kept"] == spark.read.parquet(str(tmp_path / "readings")).count()
    assert counts["quarantined"] == quarantine_df.count()
    expected_reasons = {
        "blank_line",
        "field_count",
        "bad_sensor_id",
        "bad_time",
        "bad_temperature",
        "bad_humidity",
    }
    assert {row.reason for row in quarantine_df.collect()} == expected_reasons
    assert (tmp_path / "readings" / "event_date=2025-03-30").is_dir()


def test_quarantine_accounts_for_all_messages_and_preserves_raw_bytes(
    spark, fleet, tmp_path
):
    quarantined_rows = messages.run_quarantine(fleet.messages, str(tmp_path)).collect()
    valid_rows = spark.read.parquet(str(tmp_path / "readings")).collect()
    sent_by_offset = {
        row.msg_offset: (row.msg_key, row.msg_value) for row in fleet.messages.collect()
    }
    assert sorted(row.msg_offset for row in valid_rows + quarantined_rows) == sorted(
        sent_by_offset
    )
    assert all(
        (row.msg_key, row.msg_value) == sent_by_offset[row.msg_offset]
        for row in quarantined_rows
    )


def test_trial_recovery_rerun_adds_only_missing_messages(fleet, tmp_path):
    messages.run_trial_recovery(
        fleet.messages.filter(F.col("msg_partition") == 0), str(tmp_path)
    )
    for _ in range(2):
        recovered_df = messages.run_trial_recovery(fleet.messages, str(tmp_path))
    assert_matches_sql(recovered_df, fleet.data_dir, load_sql("recover_trial_messages"))


def test_history_merge_is_idempotent_for_repeated_or_older_messages(fleet, tmp_path):
    older_df = fleet.messages.filter(
        F.col("msg_ts") < F.lit("2025-04-02 12:00:00").cast("timestamp_ntz")
    )
    for messages_df in (fleet.messages, fleet.messages, older_df):
        merged_df = history.run_history_merge(
            fleet.readings, messages_df, str(tmp_path)
        )
    assert_matches_sql(merged_df, fleet.data_dir, load_sql("merge_topic_into_history"))


def test_interrupted_history_merge_recovers_without_data_loss(fleet, tmp_path):
    history.run_history_merge(fleet.readings, fleet.messages.limit(0), str(tmp_path))
    with stopped_while_replacing():
        history.run_history_merge(fleet.readings, fleet.messages, str(tmp_path))
    merged_df = history.run_history_merge(fleet.readings, fleet.messages, str(tmp_path))
    assert_matches_sql(merged_df, fleet.data_dir, load_sql("merge_topic_into_history"))


def test_interrupted_retention_recovers_without_data_loss(spark, fleet, tmp_path):
    storage.run_export(fleet.readings, str(tmp_path))
    with stopped_while_replacing():
        storage.run_retention(spark, str(tmp_path / "parquet"))
    partition_stats_df = storage.describe_store(
        storage.run_retention(spark, str(tmp_path / "parquet"))
    )
    assert_matches_sql(
        partition_stats_df, fleet.data_dir, load_sql("compact_and_downsample")
    )


def test_daily_summary_is_independent_of_load_boundaries_reruns_and_interruptions(
    fleet, tmp_path
):
    history.run_daily_summary(
        fleet.readings, [datetime(2025, 3, 30, 5), datetime(2025, 3, 31)], str(tmp_path)
    )
    with stopped_while_replacing():
        history.run_daily_summary(
            fleet.readings, [datetime(2025, 4, 1, 9)], str(tmp_path)
        )
    rerun_cutoffs = [
        datetime(2025, 3, 30, 17),
        datetime(2025, 3, 31),
        datetime(2030, 1, 1),
    ]
    summary_df = history.run_daily_summary(fleet.readings, rerun_cutoffs, str(tmp_path))
    assert_matches_sql(
        summary_df, fleet.data_dir, load_sql("incremental_daily_summary")
    )


def test_retention_is_idempotent_and_merges_late_readings_into_old_partitions(
    spark, fleet, tmp_path
):
    store_path = str(tmp_path / "parquet")
    storage.run_export(fleet.readings, str(tmp_path))
    first_run_rows = collect_rows(storage.run_retention(spark, store_path))
    assert_same_rows(storage.run_retention(spark, store_path), first_run_rows)

    late_df = make_dataframe(spark, [make_reading(1, 1, at())], schemas.READINGS)
    late_df = late_df.withColumn("received_date", F.to_date("received_ts"))
    write_files(late_df, store_path, partition_by=["received_date"], mode="append")
    partition_stats = storage.describe_store(
        storage.run_retention(spark, store_path)
    ).collect()
    assert (
        sum(row.n_readings for row in partition_stats)
        == fleet.readings.distinct().count() + 1
    )
    assert [
        row.tier for row in partition_stats if row.received_date == date(2025, 3, 30)
    ] == ["hourly"]


def test_capture_is_exactly_once_across_restarts_and_micro_batch_replays(
    spark, tmp_path
):
    source = StreamingSourceDir(spark, tmp_path / "topic", schemas.MESSAGES)
    output_dir = tmp_path / "output"

    def run():
        consumer.start_capture(source.stream, str(output_dir)).awaitTermination()

    source.add(make_message(0, payload(1, 1, at())), make_message(1, "made-up garbage"))
    run()
    source.add(
        make_message(2, payload(1, 1, at())),
        make_message(3, payload(2, 1, at()), msg_ts=at(1440)),
        make_message(4, None),
    )
    run()
    delete_last_checkpoint_commit(output_dir)
    run()
    run()
    captured_df = consumer.read_captured(spark, str(output_dir)).select(
        "msg_offset", "capture_date"
    )
    assert_same_rows(
        captured_df,
        [(0, date(2025, 3, 30)), (2, date(2025, 3, 30)), (3, date(2025, 3, 31))],
    )
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "msg_offset", "msg_value", "reason"
    )
    assert_same_rows(
        quarantine_df, [(1, b"made-up garbage", "not_object"), (4, None, "empty")]
    )


def test_tail_skips_backlog_but_consumes_messages_sent_during_downtime(spark, tmp_path):
    topic = FolderTopic.new(spark)

    def send(reading_id):
        run_producer(
            make_dataframe(
                spark, [make_reading(reading_id, 1, at())], schemas.READINGS
            ),
            topic,
        )

    for id_while_stopped, id_while_running in ((1, 2), (3, 4)):
        send(id_while_stopped)
        query = consumer.start_tail(spark, topic, str(tmp_path))
        send(id_while_running)
        stop_when_caught_up(query)
    assert_same_rows(
        consumer.read_captured(spark, str(tmp_path)).select("reading_id"),
        [(2,), (3,), (4,)],
    )


def test_tail_skips_backlog_when_first_micro_batch_is_replayed(spark, tmp_path):
    topic = FolderTopic.new(spark)

    def run():
        stream_df = consumer.subscribe(spark, topic, str(tmp_path), "latest")
        consumer.start_capture(stream_df, str(tmp_path)).awaitTermination()

    run_producer(
        make_dataframe(spark, [make_reading(1, 1, at())], schemas.READINGS), topic
    )
    run()
    delete_last_checkpoint_commit(tmp_path)
    run_producer(
        make_dataframe(spark, [make_reading(2, 1, at())], schemas.READINGS), topic
    )
    run()
    assert_same_rows(
        consumer.read_captured(spark, str(tmp_path)).select("reading_id"), [(2,)]
    )


def test_hourly_averages_scan_bounded_rows_per_micro_batch(spark, tmp_path):
    source = StreamingSourceDir(spark, tmp_path / "topic", schemas.MESSAGES)
    output_dir = str(tmp_path / "output")
    rows_per_hour, scanned_counts = 100, []
    original_append = ChangeLog.append

    def append_with_scan_count(table, df, batch_id):
        if "hour" in df.columns:
            scanned_counts.append(count_scanned_rows(df))
        original_append(table, df, batch_id)

    # Parquet skips data at page granularity, so scale the page size down to match the small dataset.
    with configured(spark, {"parquet.page.row.count.limit": "50"}), patch.object(
        ChangeLog, "append", append_with_scan_count
    ):
        stream_df = stream_files(
            spark, str(tmp_path / "topic"), schemas.MESSAGES, per_increment=1
        )
        for hour in [*range(24), 3]:
            source.add(
                *(
                    make_message(sensor, payload(hour, sensor, at(60 * hour)))
                    for sensor in range(rows_per_hour)
                )
            )
        consumer.start_hourly_averages(stream_df, output_dir).awaitTermination()
    assert (
        len(scanned_counts) == 25
        and max(scanned_counts[:-1]) == 0
        and rows_per_hour <= scanned_counts[-1] <= 2 * rows_per_hour
    )
    assert_same_rows(
        consumer.hourly_averages(spark, output_dir).read().groupBy("n").count(),
        [(1, 24 * rows_per_hour)],
    )


def test_status_history_is_independent_of_load_boundaries_reruns_and_interruptions(
    fleet, tmp_path
):
    original_append = ChangeLog.append

    def fail_before_history_write(table, df, batch_id):
        if "event_date" not in df.columns:
            raise InterruptedError
        original_append(table, df, batch_id)

    statuses.run_status_history(
        fleet.readings, [datetime(2025, 3, 30, 5)], str(tmp_path)
    )
    with patch.object(ChangeLog, "append", fail_before_history_write), pytest.raises(
        InterruptedError
    ):
        statuses.run_status_history(
            fleet.readings, [datetime(2025, 4, 1, 9)], str(tmp_path)
        )
    rerun_cutoffs = [
        datetime(2025, 3, 30, 5),
        datetime(2025, 3, 31),
        datetime(2030, 1, 1),
    ]
    history_df = statuses.run_status_history(
        fleet.readings, rerun_cutoffs, str(tmp_path)
    )
    assert_matches_sql(history_df, fleet.data_dir, load_sql("maintain_status_history"))


def test_streaming_producer_sends_replayed_micro_batch_once(spark, tmp_path):
    source = StreamingSourceDir(spark, tmp_path / "rows", schemas.SITES)
    topic = FolderTopic.new(spark)
    output_dir = tmp_path / "output"
    for site_id in (1, 2):
        source.add((site_id, "", None, " é ", math.inf))
        start_producer(
            source.stream, topic, str(output_dir), "site_id", keep_nulls=True
        ).awaitTermination()
        delete_last_checkpoint_commit(output_dir)
    sent_messages = [
        (row.msg_key, json.loads(row.msg_value))
        for row in topic.read(spark).orderBy("msg_offset").collect()
    ]
    expected_fields = {
        "site_name": "",
        "district": None,
        "time_zone": " é ",
        "elevation": None,
    }
    assert sent_messages == [
        (b"1", {"site_id": 1, **expected_fields}),
        (b"2", {"site_id": 2, **expected_fields}),
    ]


def test_hourly_averages_include_late_corrections_and_deduplicate_retries(
    spark, tmp_path
):
    source = StreamingSourceDir(spark, tmp_path / "topic", schemas.MESSAGES)
    output_dir = tmp_path / "output"

    def run():
        consumer.start_hourly_averages(
            source.stream, str(output_dir)
        ).awaitTermination()

    source.add(
        make_message(0, payload(1, 7, at(5), temperature=10)),
        make_message(1, payload(2, 7, at(100_020), humidity=50)),
    )
    run()
    retry = payload(1, 7, at(5), temperature=10.0, humidity=None)
    correction = payload(1, 7, at(5), temperature=20)
    source.add(
        make_message(2, retry),
        make_message(3, correction),
        make_message(4, payload(3, 7, at(6), temperature=85)),
    )
    run()
    delete_last_checkpoint_commit(output_dir)
    run()
    averages_df = consumer.hourly_averages(spark, str(output_dir)).read()
    assert_same_rows(
        averages_df.select("window_start", "n", "avg_temperature", "avg_humidity"),
        [(at(), 3, 15.0, None), (at(100_020), 1, None, 50.0)],
    )


def test_file_ingest_loads_each_file_once_and_records_it_in_manifest(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def run():
        landing.start_file_ingest(
            spark, str(landing_dir), str(output_dir)
        ).awaitTermination()

    (landing_dir / "1.csv").write_text(
        f"{HEADER}7,{at()},err,,\n\n{HEADER}7,{at(60)},21,50,fine\n"
    )
    run()
    (landing_dir / "2.csv").write_text(HEADER)
    run()
    delete_last_checkpoint_commit(output_dir)
    run()
    assert_same_rows(
        landing.read_manifest(spark, str(output_dir)),
        [(1, 2, 2, at(), at(60)), (2, 0, 0, None, None)],
    )
    loaded_df = spark.read.parquet(str(output_dir / "readings")).select(
        "file_id", "line_no", "temperature"
    )
    assert_same_rows(loaded_df, [(1, 2, None), (1, 5, 21.0)])
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "line_no", "reason"
    )
    assert_same_rows(quarantine_df, [(3, "blank_line"), (4, "bad_sensor_id")])


def test_consumer_disables_cache_compression(spark, tmp_path):
    source = StreamingSourceDir(spark, tmp_path / "topic", schemas.MESSAGES)
    compression_settings = []

    def record_compression_setting(batch_df, _batch_id):
        compression_settings.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.inMemoryColumnarStorage.compressed"
            )
        )

    source.add(make_message(0, payload(1, 1, at())))
    consumer.start_consumer(
        source.stream, record_compression_setting, str(tmp_path / "output")
    ).awaitTermination()
    assert compression_settings == ["false"]
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
