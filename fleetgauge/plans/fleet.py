"""Access to the fleet's tables in a data directory, plus common queries shared by jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.readings import has_valid_temperature, has_sensor_and_time
from fleetgauge.functions.times import to_epoch_hours, valid_zone_or_null, time_literal
from fleetgauge.operators.dealing import repartition_by_keys
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.series import Series
from fleetgauge.sources.files import read_table
from fleetgauge.sources.topics import FolderTopic
from fleetgauge.streaming.replay import ReplaySource

# Sort order for a sensor's readings.
TIME_ORDER = ("event_ts", "reading_id")


@dataclass(frozen=True)
class Fleet:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def readings(self) -> DataFrame:
        """The raw readings archive, including duplicates."""
        return self.table("sensor_readings")

    @property
    def messages(self) -> DataFrame:
        return self.table("sensor_messages")

    @property
    def topic(self) -> FolderTopic:
        """A file-backed topic over the retained message log."""
        return FolderTopic(f"{self.data_dir}/sensor_messages.parquet")

    @property
    def traffic(self) -> DataFrame:
        """The row ``count`` per sensor. Scans only the ``sensor_id`` column."""
        return self.readings.groupBy("sensor_id").count()

    def arrivals(self, *columns: str) -> ReplaySource:
        """Return a source that replays the archive, or just ``columns`` and ``received_ts``, in arrival order."""
        return ReplaySource(
            self.readings.select(*columns, "received_ts") if columns else self.readings,
            "received_ts",
        )

    def sent_messages(self) -> ReplaySource:
        """Return a source that replays the retained message log in send order."""
        return ReplaySource(self.messages, "msg_ts")

    def sensors(self, *columns: str | Column) -> DataFrame:
        return self.table("sensors").select("sensor_id", *columns)

    def with_sensor(self, readings: DataFrame, *columns: str | Column) -> DataFrame:
        """Enrich batch or streaming readings with sensor registry ``columns``, which are null for unknown sensors."""
        return skew_aware_join(readings, self.sensors(*columns), ["sensor_id"])

    def sensor_sites(self, *columns: str, how: str = "left") -> DataFrame:
        """Join registered sensors to their site's ``columns``. A non-IANA ``time_zone`` becomes null."""
        sites = self.table("sites").withColumn(
            "time_zone", valid_zone_or_null(self.spark, F.col("time_zone"))
        )
        return (
            self.sensors("site_id")
            .join(sites, "site_id", how)
            .select("sensor_id", *columns)
        )

    def unique_readings(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return deduplicated readings with ``reading_id`` and ``columns``.

        Rows with the same ID are exact duplicates, so filtering and column pruning run first to reduce the shuffle.
        """
        readings = self.readings if where is None else self.readings.filter(where)
        return self.without_repeats(readings.select("reading_id", *columns))

    def without_repeats(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows selected from the archive, repartitioning so task size stays bounded as it grows."""
        return repartition_by_keys(df, ["reading_id"], self.readings.count()).distinct()

    def timed_temperatures(self, *columns: str) -> DataFrame:
        """Return readings with a sensor ID, a timestamp and a valid temperature, including duplicates."""
        valid = self.readings.filter(has_sensor_and_time() & has_valid_temperature())
        return valid.select(
            "reading_id", "sensor_id", "event_ts", "temperature", *columns
        )

    def hourly_means(self, known_before: datetime | None = None) -> DataFrame:
        """Return mean ``temperature`` and count ``n`` per sensor and epoch hour. Aggregating removes sensor skew."""
        df = self.timed_temperatures("received_ts")
        if known_before is not None:
            cutoff = time_literal(known_before)
            df = df.filter(
                (F.col("event_ts") < cutoff) & (F.col("received_ts") < cutoff)
            )
        grouped = (
            df.drop("received_ts")
            .distinct()
            .groupBy("sensor_id", to_epoch_hours(F.col("event_ts")).alias("hour"))
        )
        return grouped.agg(
            F.avg("temperature").alias("temperature"), F.count("*").alias("n")
        )

    def hourly_means_by_site(self) -> DataFrame:
        """Return hourly means with ``site_id`` for the sensors assigned to a site."""
        return self.hourly_means().join(
            self.sensors("site_id").filter(F.col("site_id").isNotNull()), "sensor_id"
        )


def sensor_series(readings: DataFrame) -> Series:
    """Build an ordered, deduplicated series per sensor. Range boundaries are sampled before the dedup shuffle."""
    return Series.of(readings.distinct(), ["sensor_id"], TIME_ORDER, like=readings)
