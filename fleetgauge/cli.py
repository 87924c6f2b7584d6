"""Publish, capture, clean and analyze telemetry from a fleet of climate sensors."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetgauge.filesystem import Folder
from fleetgauge.plans import catalog
from fleetgauge.plans.feed import (
    batch,
    commits,
    consumer,
    flow,
    history,
    landing,
    messages,
    producer,
    replication,
    statuses,
    storage,
)
from fleetgauge.plans.fleet import Fleet
from fleetgauge.plans.live import alerts, statistics, tables, topic_analytics
from fleetgauge.session import build_session
from fleetgauge.sources import schemas
from fleetgauge.sources.files import (
    FORMAT_OPTIONS,
    read_files,
    stream_files,
    write_files,
)
from fleetgauge.sources.logger_files import read_logger_files
from fleetgauge.sources.topics import (
    ALERTS_TOPIC,
    READINGS_TOPIC,
    OffsetRange,
    Topic,
    open_topic,
    filter_by_send_time,
)
from fleetgauge.streaming.progress import run_monitored
from fleetgauge.streaming.runner import start_appending, start_updating

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]

_LOCATION_HELP = "kafka://host:port, or a folder of message records"

_ARGUMENTS = {
    "job": {"help": "a name that 'list' shows"},
    "--data": {
        "required": True,
        "help": "folder with the fleet's tables as <name>.parquet",
    },
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--format": {"choices": list(FORMAT_OPTIONS), "default": "parquet"},
    "--line-table": {
        "action": "store_true",
        "help": "the input is a Parquet table of lines and not CSV files",
    },
    "--source": {"required": True, "help": _LOCATION_HELP},
    "--destination": {"required": True, "help": _LOCATION_HELP},
    "--topic": {"default": READINGS_TOPIC},
    "--alerts-topic": {"default": ALERTS_TOPIC},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "passed on to Spark's connector",
    },
    "--starting": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a new job begins",
    },
    "--every": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "metavar": "SECONDS",
        "help": "keep running at this pace; without it, take what has arrived and end",
    },
    "--per-increment": {
        "type": int,
        "metavar": "N",
        "help": "at most N records of a broker, or files of a folder",
    },
    "--disorder": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "metavar": "MINUTES",
        "help": "how far out of order rows may come before they are set aside",
    },
    "--schema": {
        "default": "sensor_readings",
        "help": "a table of the fleet, or columns as in 'id int, name string'",
    },
    "--key": {"default": "sensor_id", "help": "the column that keys the messages"},
    "--commits": {"help": "Parquet table of the consumers' commits"},
    "--offsets": {
        "type": lambda text: OffsetRange(*map(int, text.split(":"))),
        "nargs": "+",
        "metavar": "PARTITION:START:END",
        "help": "only these offsets, each range without its end",
    },
    "--all-fields": {
        "action": "store_true",
        "help": "decode all twelve columns of a reading",
    },
    "--start": {
        "type": datetime.fromisoformat,
        "help": "first time of sending, inclusive; UTC unless it has a zone",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "help": "last time of sending, exclusive",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "how far the archive is complete",
    },
    "--inspections": {
        "required": True,
        "help": "folder in which Parquet files of inspections land",
    },
    "--baseline": {"required": True, "help": "output of 'train-baseline'"},
    "--store": {
        "required": True,
        "help": "the folder 'parquet' in an output of 'export'",
    },
    "--raw-dates": {
        "type": int,
        "default": storage.RAW_RETENTION_DAYS,
        "help": "how many of the latest dates stay raw",
    },
}
# Names separated by "|" form a mutually exclusive group: exactly one is required.
_STREAM_ARGS = ("--output", "--every", "--per-increment")
_TOPIC_RANGE_ARGS = (
    "--source",
    "--topic",
    "--option",
    "--start",
    "--end",
    "--offsets",
    "--output",
)
_TOPIC_STREAM_ARGS = ("--source", "--topic", "--option", "--starting", *_STREAM_ARGS)
_READINGS_STREAM_ARGS = (
    "--input|--source",
    "--topic",
    "--option",
    "--starting",
    *_STREAM_ARGS,
)
_PRODUCER_ARGS = (
    "--input",
    "--schema",
    "--key",
    "--destination",
    "--topic",
    "--option",
)

_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name}: {_get_doc_summary(job)}"
                for name, job in catalog.discover_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    spark = spark or build_session(f"fleetgauge {args.command}")
    if "--every" in _COMMANDS[args.run]:
        run_monitored(spark, lambda: args.run(spark, args), args.output)
    else:
        args.run(spark, args)


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_register_command("job", "--data", "--output", "--format")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a job from the catalog on the fleet tables and write the result under the job's name."""
    job = catalog.discover_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job!r}; see 'fleetgauge list'")
    write_files(job(spark, args.data), f"{args.output}/{args.job}", args.format)


@_register_command("--input", "--line-table", "--output")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Validate, clean and analyze logger files in a batch job."""
    if args.line_table:
        batch.run_batch(
            read_files(spark, args.input, schemas.LOGGER_LINES), args.output
        )
    else:
        batch.run_batch(read_logger_files(spark, args.input), args.output)


@_register_command(*_PRODUCER_ARGS, "--format")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table to a topic, one message per row."""
    input_df = read_files(spark, args.input, _schema(args), args.format)
    producer.run_producer(
        input_df,
        _open_topic_from_args(args.destination, args.topic, args),
        args.key,
        keep_nulls=True,
    )


@_register_command(*_PRODUCER_ARGS, *_STREAM_ARGS)
def publish_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream rows to a topic as Parquet files arrive in a directory."""
    input_df = stream_files(spark, args.input, _schema(args), args.per_increment)
    topic = _open_topic_from_args(args.destination, args.topic, args)
    return producer.start_producer(
        input_df, topic, args.output, args.key, args.every, keep_nulls=True
    )


@_register_command(*_TOPIC_STREAM_ARGS, "--schema")
def replicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Replicate a published table from its topic and keep it up to date."""
    return replication.start_replica(
        _read_topic_stream(spark, args), _schema(args), args.output, args.every
    )


@_register_command(*_TOPIC_STREAM_ARGS, "--disorder")
def analyze_live(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Validate topic messages and append finalized hourly, daily and session windows per sensor."""
    records_df = _read_topic_stream(spark, args)
    return topic_analytics.start_topic_analytics(
        records_df, args.output, args.every, **_get_watermark_kwargs(args)
    )


@_register_command(*_TOPIC_STREAM_ARGS)
def consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume the topic and maintain hourly averages per sensor."""
    return consumer.start_hourly_averages(
        _read_topic_stream(spark, args), args.output, args.every
    )


@_register_command(*_TOPIC_STREAM_ARGS, "--all-fields")
def capture(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Write every valid message exactly once to a date-partitioned table."""
    payload_schema = schemas.READINGS if args.all_fields else schemas.PAYLOAD
    return consumer.start_capture(
        _read_topic_stream(spark, args), args.output, args.every, payload_schema
    )


@_register_command("--input", "--output")
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Summarize the output of 'capture --all-fields' by date and status."""
    captured_df = consumer.read_captured(
        spark, _require_existing_path(spark, args.input), schemas.READINGS
    )
    flow.run_status_analysis(captured_df, args.output)


@_register_command(*_TOPIC_RANGE_ARGS)
def analyze_range(spark: SparkSession, args: Namespace) -> None:
    """Clean the topic's messages in a time range and summarize them per sensor."""
    messages.run_range_analysis(_read_topic_range(spark, args), args.output)


@_register_command(*_TOPIC_RANGE_ARGS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's valid and invalid messages to separate outputs."""
    messages.run_quarantine(_read_topic_range(spark, args), args.output)


@_register_command(*_TOPIC_RANGE_ARGS)
def recover_trials(spark: SparkSession, args: Namespace) -> None:
    """Load the trial producer's messages into a readings table."""
    messages.run_trial_recovery(_read_topic_range(spark, args), args.output)


@_register_command("--source", "--topic", "--option", "--commits|--offsets", "--output")
def recover_offsets(spark: SparkSession, args: Namespace) -> None:
    """Recover readings from offset ranges skipped by consumers, or from explicitly specified ranges."""
    if args.commits:
        ranges_df = commits.skipped_ranges(
            read_files(spark, args.commits, schemas.COMMITS)
        )
    else:
        ranges_df = spark.createDataFrame(
            [(None, *offset_range) for offset_range in set(args.offsets)],
            commits.SKIPPED_RANGE_SCHEMA,
        )
    commits.run_recovery(
        ranges_df, _open_topic_from_args(args.source, args.topic, args), args.output
    )


@_register_command(*_TOPIC_RANGE_ARGS, "--data")
def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert readings from the topic into a history table initialized from the archive."""
    history.run_history_merge(
        Fleet(spark, args.data).readings, _read_topic_range(spark, args), args.output
    )


@_register_command("--data", "--until", "--output")
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily summary with readings received since the last run."""
    history.run_daily_summary(
        Fleet(spark, args.data).readings, [args.until], args.output
    )


@_register_command("--data", "--until", "--output")
def track_statuses(spark: SparkSession, args: Namespace) -> None:
    """Update each sensor's status history with readings received since the last run."""
    statuses.run_status_history(
        Fleet(spark, args.data).readings, [args.until], args.output
    )


@_register_command("--data", "--output", "--format")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the archive losslessly, partitioned by arrival date."""
    storage.run_export(Fleet(spark, args.data).readings, args.output, args.format)


@_register_command("--store", "--raw-dates")
def retain(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's recent date partitions and replace older readings with hourly rollups."""
    storage.run_retention(
        spark, _require_existing_path(spark, args.store), args.raw_dates
    )


@_register_command("--input", *_STREAM_ARGS)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest logger files as they arrive in a directory and maintain a manifest."""
    return landing.start_file_ingest(
        spark, args.input, args.output, args.every, args.per_increment
    )


@_register_command(*_TOPIC_STREAM_ARGS)
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive the topic's raw messages byte for byte and maintain an audit ledger."""
    return tables.start_raw_archive(
        _read_topic_stream(spark, args), args.output, args.every
    )


@_register_command(*_TOPIC_STREAM_ARGS)
def latest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table with the latest reading for each sensor."""
    return tables.start_latest_state(
        _read_topic_stream(spark, args), args.output, args.every
    )


@_register_command(*_TOPIC_STREAM_ARGS, "--data", "--destination", "--alerts-topic")
def alert(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish valid temperatures outside the allowed range to the alerts topic."""
    alerts_topic = _open_topic_from_args(args.destination, args.alerts_topic, args)
    records_df = _read_topic_stream(spark, args)
    return alerts.start_band_alerts(
        records_df, Fleet(spark, args.data), alerts_topic, args.output, args.every
    )


@_register_command("--data", "--until", "--output")
def train_baseline(spark: SparkSession, args: Namespace) -> None:
    """Train a temperature baseline for each sensor by time of day."""
    alerts.run_baseline_training(Fleet(spark, args.data), args.until, args.output)


@_register_command(*_TOPIC_STREAM_ARGS, "--baseline")
def score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute anomaly scores for the topic's readings against a trained baseline."""
    baseline = alerts.read_baseline(spark, args.baseline)
    return start_appending(
        alerts.anomaly_scores(_read_topic_stream(spark, args), baseline),
        args.output,
        args.every,
    )


@_register_command(*_READINGS_STREAM_ARGS, "--disorder")
def deduplicate(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate incoming readings and append them to the output."""
    return tables.start_deduplication(
        _read_readings_stream(spark, args),
        args.output,
        args.every,
        **_get_watermark_kwargs(args),
    )


@_register_command(*_READINGS_STREAM_ARGS)
def route(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route on-time readings and all other readings to separate outputs."""
    return tables.start_late_routing(
        _read_readings_stream(spark, args), args.output, args.every
    )


@_register_command(*_READINGS_STREAM_ARGS)
def hours(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append finalized hourly windows per sensor."""
    return start_appending(
        statistics.closed_hours(_read_readings_stream(spark, args)),
        args.output,
        args.every,
    )


@_register_command(*_READINGS_STREAM_ARGS)
def days(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append finalized daily windows per sensor."""
    return start_appending(
        statistics.closed_days(_read_readings_stream(spark, args)),
        args.output,
        args.every,
    )


@_register_command(*_READINGS_STREAM_ARGS, "--data")
def site_hours(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append per-site aggregates over one-hour windows that slide every 15 minutes."""
    windows_df = statistics.sliding_site_hours(
        _read_readings_stream(spark, args), Fleet(spark, args.data)
    )
    return start_appending(windows_df, args.output, args.every)


@_register_command(*_READINGS_STREAM_ARGS)
def sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append finalized session windows per sensor."""
    return start_appending(
        statistics.closed_sessions(_read_readings_stream(spark, args)),
        args.output,
        args.every,
    )


@_register_command(*_READINGS_STREAM_ARGS)
def totals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain running totals per sensor."""
    return start_updating(
        statistics.running_totals(_read_readings_stream(spark, args)),
        ["sensor_id"],
        args.output,
        args.every,
    )


@_register_command(*_READINGS_STREAM_ARGS)
def estimates(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain approximate hourly statistics for the fleet."""
    estimates_df = statistics.hourly_estimates(_read_readings_stream(spark, args))
    return start_updating(estimates_df, ["received_hour"], args.output, args.every)


@_register_command(*_READINGS_STREAM_ARGS, "--data")
def silences(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append an alert whenever a sensor stops reporting."""
    alerts_df = alerts.silences(
        _read_readings_stream(spark, args), Fleet(spark, args.data)
    )
    return start_appending(alerts_df, args.output, args.every)


@_register_command(*_READINGS_STREAM_ARGS)
def alarms(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append an event whenever a heat alarm is raised or cleared."""
    return alerts.start_heat_alarms(
        _read_readings_stream(spark, args), args.output, args.every
    )


@_register_command(*_READINGS_STREAM_ARGS, "--inspections", "--disorder")
def join_inspections(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join each incoming inspection to the sensor's readings from the preceding two hours."""
    inspections_df = stream_files(spark, args.inspections, schemas.INSPECTIONS)
    return tables.start_inspection_join(
        inspections_df,
        _read_readings_stream(spark, args),
        args.output,
        args.every,
        **_get_watermark_kwargs(args),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="Show the jobs that 'report' can run."
    ).set_defaults(run=None)
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            if "|" in name:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in name.split("|"):
                    exclusive_group.add_argument(
                        flag, **{**_ARGUMENTS[flag], "required": False}
                    )
            else:
                subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Folder(spark, path).exists():
        raise SystemExit(f"{path} does not exist")
    return path


def _open_topic_from_args(location: str, topic_name: str, args: Namespace) -> Topic:
    return open_topic(
        location, topic_name, dict(option.split("=", 1) for option in args.option)
    )


def _read_topic_range(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = _open_topic_from_args(args.source, args.topic, args)
    if args.offsets:
        return filter_by_send_time(
            topic.read_offsets(spark, args.offsets), args.start, args.end
        )
    return topic.read(spark, args.start, args.end)


def _read_topic_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    topic = _open_topic_from_args(args.source, args.topic, args)
    return consumer.subscribe(
        spark, topic, args.output, args.starting, args.per_increment
    )


def _read_readings_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream readings from the topic, or from Parquet files arriving in the input directory."""
    if args.source:
        return messages.decode_readings(_read_topic_stream(spark, args))
    return stream_files(spark, args.input, schemas.READINGS, args.per_increment)


def _schema(args: Namespace) -> StructType:
    return schemas.TABLES.get(args.schema) or StructType.fromDDL(args.schema)


def _get_watermark_kwargs(args: Namespace) -> dict[str, timedelta]:
    """Return the watermark delay as kwargs, omitting it when unset so that each job uses its own default."""
    return {} if args.disorder is None else {"disorder": args.disorder}
