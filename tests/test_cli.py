"""End-to-end tests for every CLI command, from argument parsing to written output."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.types import StructType

from fleetgauge.cli import main
from fleetgauge.plans.catalog import discover_jobs
from fleetgauge.plans.feed.replication import read_replica
from fleetgauge.plans.feed.storage import STORE_SCHEMA, describe_store
from fleetgauge.plans.statements import load_sql
from fleetgauge.sources.schemas import TABLES
from tests.comparing import assert_same_rows, run_sql

TOPIC_SOURCE_ARGS = "--source {data}/sensor_messages.parquet"


@pytest.fixture(scope="module")
def data(small_tables, tmp_path_factory):
    """Copy each small table into its own directory, since streaming file sources require a directory."""
    data_dir = tmp_path_factory.mktemp("data")
    for name in TABLES:
        (data_dir / f"{name}.parquet").mkdir()
        shutil.copyfile(
            f"{small_tables}/{name}.parquet",
            data_dir / f"{name}.parquet" / "all.parquet",
        )
    return str(data_dir)


@pytest.fixture
def run(spark, data, tmp_path):
    return lambda command: main(command.format(data=data, tmp=tmp_path).split(), spark)


def assert_table_matches_sql(df, data, sql):
    columns = [name for name, *_ in run_sql(data, f"DESCRIBE {sql}")]
    assert_same_rows(df.select(*columns), run_sql(data, sql))


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        (
            f"archive {TOPIC_SOURCE_ARGS}",
            "archive",
            "SELECT msg_partition, msg_offset, msg_value FROM sensor_messages",
        ),
        (
            "route --input {data}/sensor_readings.parquet",
            "rows/route=main",
            f"SELECT reading_id FROM ({load_sql('on_time_rows')})",
        ),
        (
            "estimates --input {data}/sensor_readings.parquet",
            "rows",
            "SELECT date_trunc('hour', received_ts) AS received_hour, count(*) AS n FROM sensor_readings GROUP BY 1",
        ),
    ],
    ids=["archive", "route", "estimates"],
)
def test_command_writes_expected_table(spark, run, data, tmp_path, command, table, sql):
    run(command + " --output {tmp}/out")
    assert_table_matches_sql(spark.read.parquet(f"{tmp_path}/out/{table}"), data, sql)


def test_producer_consumer_and_analysis_run_independently(spark, run, data, tmp_path):
    publish_cmd = (
        "publish --input {data}/sensor_readings.parquet --destination {tmp}/topic"
    )
    capture_cmd = "capture --all-fields --starting latest --source {tmp}/topic --output {tmp}/captured"
    for command in (
        publish_cmd,
        capture_cmd,
        publish_cmd,
        capture_cmd,
        "analyze --input {tmp}/captured --output {tmp}",
    ):
        run(command)
    single_publish_sql = "SELECT reading_id FROM sensor_readings WHERE sensor_id IS NOT NULL AND event_ts IS NOT NULL"
    assert_table_matches_sql(
        spark.read.parquet(f"{tmp_path}/captured/readings"), data, single_publish_sql
    )
    assert_table_matches_sql(
        spark.read.parquet(f"{tmp_path}/analysis"),
        data,
        load_sql("publish_consume_analyze"),
    )


def test_replicate_rebuilds_table_with_custom_schema_even_if_published_twice(
    spark, run, data, tmp_path
):
    schema = "struct<model:string,max_humidity:double>"
    for _ in range(2):
        run(
            f"publish --input {{data}}/sensor_models.parquet --schema {schema} --key model --destination {{tmp}}/topic"
        )
        run(f"replicate --source {{tmp}}/topic --schema {schema} --output {{tmp}}/out")
    replica_df = read_replica(spark, StructType.fromDDL(schema), f"{tmp_path}/out")
    assert_table_matches_sql(
        replica_df,
        data,
        "SELECT model AS msg_key, model, max_humidity FROM sensor_models",
    )


def test_recover_offsets_is_idempotent(spark, run, data, tmp_path):
    [(partition, first_offset)] = run_sql(
        data,
        "SELECT msg_partition, msg_offset FROM sensor_messages ORDER BY ALL LIMIT 1",
    )
    for _ in range(2):
        run(
            f"recover-offsets {TOPIC_SOURCE_ARGS} --offsets {partition}:{first_offset + 1}:{first_offset + 9} --output {{tmp}}"
        )
    offset_filter = (
        f"msg_partition = {partition} AND msg_offset - {first_offset} BETWEEN 1 AND 8"
    )
    recovered_df = spark.read.parquet(f"{tmp_path}/readings")
    assert_table_matches_sql(
        recovered_df, data, f"FROM ({load_sql('valid_messages')}) WHERE {offset_filter}"
    )


def test_streaming_command_logs_effective_watermark_for_each_increment(
    run, data, caplog
):
    run("sessions --input {data}/sensor_readings.parquet --output {tmp}/out")
    [(n_rows,)] = run_sql(data, "SELECT count(*) FROM sensor_readings")
    on_time_sql = f"({load_sql('on_time_rows')}) WHERE sensor_id IS NOT NULL"
    [(watermark,)] = run_sql(
        data,
        f"SELECT max(event_ts) - INTERVAL 10 MINUTE - INTERVAL 1 MICROSECOND FROM {on_time_sql}",
    )
    assert f"increment=0 n_input_rows={n_rows} horizon_ts=None " in caplog.text
    assert f"increment=1 n_input_rows=0 horizon_ts={watermark} " in caplog.text


def test_scoring_uses_stored_baseline(spark, run, data, tmp_path):
    run("train-baseline --data {data} --until 2025-04-02 --output {tmp}/baseline")
    run(
        f"score {TOPIC_SOURCE_ARGS} --baseline {{tmp}}/baseline --output {{tmp}}/scores"
    )
    assert_table_matches_sql(
        spark.read.parquet(f"{tmp_path}/scores/rows"),
        data,
        load_sql("stream_anomaly_scoring"),
    )


def test_retention_applies_to_exported_store(spark, run, data, tmp_path):
    run("export --data {data} --output {tmp}")
    run("retain --store {tmp}/parquet")
    stored_df = spark.read.schema(STORE_SCHEMA).parquet(f"{tmp_path}/parquet")
    assert_table_matches_sql(
        describe_store(stored_df), data, load_sql("compact_and_downsample")
    )


def test_clean_and_ingest_of_raw_csv_match_results_from_logger_lines_table(
    spark, run, data, tmp_path
):
    (tmp_path / "files").mkdir()
    files = run_sql(
        data,
        "SELECT file_id, list(line_text ORDER BY line_no) FROM logger_lines GROUP BY 1",
    )
    for file_id, lines in files:
        (tmp_path / "files" / f"{file_id}.csv").write_text(
            "\n".join([*lines, ""]), encoding="utf-8"
        )
    run("clean --input {tmp}/files --output {tmp}/batch")
    run("ingest --input {tmp}/files --output {tmp}/ingest")
    assert_table_matches_sql(
        spark.read.parquet(f"{tmp_path}/batch/analysis"),
        data,
        load_sql("batch_clean_and_analyze"),
    )
    loadable_sql = f"SELECT file_id, line_no, sensor_id, event_ts FROM ({load_sql('loadable_lines')})"
    assert_table_matches_sql(
        spark.read.parquet(f"{tmp_path}/ingest/readings"), data, loadable_sql
    )


@pytest.mark.parametrize(
    "command",
    ["analyze --input {tmp}/typo --output {tmp}/out", "retain --store {tmp}/typo"],
)
def test_missing_input_is_not_treated_as_empty_table(run, command):
    with pytest.raises(SystemExit, match="typo does not exist"):
        run(command)


def test_list_prints_all_jobs_and_report_rejects_unknown_job(run, capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
    with pytest.raises(SystemExit, match="no job"):
        run("report nothing --data {data} --output {tmp}/out")
