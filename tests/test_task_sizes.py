"""Tests that task count scales with row count so that task size stays bounded."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans.catalog import discover_jobs
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.live.tables import start_deduplication, start_late_routing
from fleetgauge.plans.statements import load_sql
from fleetgauge.session import configured
from fleetgauge.sources import schemas
from fleetgauge.streaming.replay import replay_appending
from fleetgauge.streaming.runner import start_appending
from tests.building import StreamingSourceDir, at, make_reading, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows

TASK_ROWS, TASKS = 40, 15


def count_tasks_by_stage(spark, job_group):
    """Return the completed task count per executed stage for each Spark job in the group."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages_by_job = (
        map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )
    return [
        [
            stage.numCompletedTasks
            for stage in stages
            if stage and stage.numCompletedTasks
        ]
        for stages in stages_by_job
    ]


@pytest.fixture
def run_in_small_tasks(spark, tmp_path):
    """Yield a function that checks a job on input sized for ``TASKS`` tasks and returns its result and per-stage task counts."""
    times = (at(i + 300 * (i // 100)) for i in range(TASK_ROWS * TASKS))
    rows = [
        make_reading(i, i % 50, time, temperature=i % 7, humidity=50.0)
        for i, time in enumerate(times)
    ]
    sensors = [{"sensor_id": i, "interval_s": 600} for i in range(40)]
    tables = write_tables(
        tmp_path, sensor_readings=[*rows[:-1], rows[-2]], sensors=sensors
    )

    def run(name):
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        result = discover_jobs()[name](spark, tables)
        assert_matches_sql(result, tables, load_sql(name))
        return result, [
            n_tasks
            for task_counts in count_tasks_by_stage(spark, job_group)
            for n_tasks in task_counts
        ]

    with configured(spark, {"spark.fleetgauge.taskRows": str(TASK_ROWS)}):
        yield run
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_late_row_detection_does_not_scan_batch_in_single_task(spark, tmp_path):
    feed = StreamingSourceDir(spark, tmp_path / "readings", schemas.READINGS)
    feed.add(*(make_reading(i, 1, at()) for i in range(20)))
    query = start_deduplication(feed.stream, str(tmp_path / "output"))
    query.awaitTermination()
    assert min(map(max, count_tasks_by_stage(spark, str(query.runId)))) > 1


def test_column_profile_tasks_scale_with_cell_count(run_in_small_tasks):
    assert max(run_in_small_tasks("profile_columns")[1]) == TASKS * len(
        schemas.READINGS
    )


def test_silence_alert_state_partitions_scale_with_rows_per_period(run_in_small_tasks):
    output = get_input_files(run_in_small_tasks("stream_silence_alerts")[0])[0].parents[
        1
    ]
    assert len(list(output.glob("checkpoint/state/0/[0-9]*"))) == TASKS // 3


def test_sensor_summary_shuffle_partitions_scale_with_row_count(run_in_small_tasks):
    assert run_in_small_tasks("sensor_summary")[1].count(TASKS) >= 3


def test_late_routing_limits_rows_per_task(spark, run_in_small_tasks):
    files = get_input_files(run_in_small_tasks("stream_late_routing")[0])
    rows_per_file = (
        spark.read.parquet(*map(str, files)).groupBy("_metadata.file_path").count()
    )
    assert max(row["count"] for row in rows_per_file.collect()) <= 2 * TASK_ROWS


def test_scorecard_shuffle_partitions_scale_with_row_count(run_in_small_tasks):
    assert run_in_small_tasks("sensor_health_scorecard")[1].count(TASKS) >= 3


def test_range_filter_joins_and_deduplicates_in_small_tasks(
    as_if_large, run_in_small_tasks
):
    assert run_in_small_tasks("valid_range_filter")[1].count(TASKS) == 2


def test_replay_does_not_sort_row_group_in_single_task(spark, tmp_path):
    rows = [
        make_reading(i, i % 5 or None, at(i % 30)) for i in range(TASK_ROWS * TASKS)
    ]
    arrivals = Fleet(
        spark, write_tables(tmp_path, sensor_readings=[*rows, rows[0]])
    ).arrivals("sensor_id", "event_ts")
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    with configured(spark, {"spark.fleetgauge.taskRows": str(TASK_ROWS)}):
        replayed = replay_appending(
            lambda stream: stream.withColumn("task", task_id), arrivals
        )
    assert Counter(replayed.drop("task").collect()) == Counter(arrivals.table.collect())
    assert (
        max(row["count"] for row in replayed.groupBy("task").count().collect())
        <= 2 * TASK_ROWS
    )


def test_stream_join_does_not_broadcast_registry_that_is_small_only_on_disk(
    spark, tmp_path, capsys
):
    sensors = [{"sensor_id": i, "interval_s": 600} for i in range(20_000)]
    fleet = Fleet(spark, write_tables(tmp_path, sensors=sensors))
    feed = StreamingSourceDir(spark, tmp_path / "readings", schemas.READINGS)
    feed.add(
        make_reading(1, 7, at()), make_reading(2, -1, at()), make_reading(3, None, at())
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        joined = fleet.with_sensor(feed.stream, "interval_s").select(
            "reading_id", "interval_s"
        )
        query = start_appending(joined, str(tmp_path / "output"))
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/rows")),
        [(1, 600), (2, None), (3, None)],
    )


class QueryPlanRecorder:
    """Listener that records the physical plan of every successful query in a session, including its streams."""

    def __init__(self):
        self.plans = []

    def onSuccess(self, action, execution, duration_ns):
        self.plans.append(execution.executedPlan().toString())

    def onFailure(self, action, execution, error):
        pass

    class Java:
        implements = ("org.apache.spark.sql.util.QueryExecutionListener",)


def test_late_routing_writes_both_outputs_in_one_pass_without_sort(spark, tmp_path):
    session = spark.newSession()
    recorder = QueryPlanRecorder()
    session._jsparkSession.listenerManager().register(recorder)
    feed = StreamingSourceDir(session, tmp_path / "readings", schemas.READINGS)
    feed.add(*(make_reading(i, 1, at(), received_ts=at(i % 2 * 11)) for i in range(4)))
    start_late_routing(feed.stream, str(tmp_path / "output")).awaitTermination()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (write_plan,) = (plan for plan in recorder.plans if "WriteFiles" in plan)
    assert "Sort " not in write_plan
    routed = spark.read.parquet(str(tmp_path / "output/rows")).select(
        "reading_id", "route"
    )
    assert_same_rows(routed, [(0, "main"), (1, "side"), (2, "main"), (3, "side")])
