"""Full-table writes and exactly-once appends of streaming micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.filesystem import Folder
from fleetgauge.sources.files import write_files

INCREMENT_COLUMN = "increment"
MAX_FILTER_VALUES = 10_000


def store_result(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    write_files(rebalance_for_write(df, partition_by), path, partition_by=partition_by)
    return read_stored(df.sparkSession, path, df.schema)


def read_stored(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_dirs: Sequence[str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table, or return an empty DataFrame if it does not exist.

    If ``partition_dirs`` is given, only those partitions are read, and files in the others are not listed.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = Folder(spark, path)
    if partition_dirs is None:
        existing_paths = [table.path] if table.exists() else []
    else:
        existing_paths = [
            f"{table.path}/{name}"
            for name in sorted(set(partition_dirs).intersection(table.names()))
        ]
    if not existing_paths:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_paths)
        .select(*schema.names)
    )


def get_partition_dirs(df: DataFrame, column: str) -> list[str]:
    """Return the partition directory names for ``df``. ``column`` must be a non-null date or numeric column."""
    return [
        f"{column}={value}"
        for (value,) in df.select(F.col(column).cast("string")).distinct().collect()
    ]


def build_pruning_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that prunes a scan to the values of a non-null date or numeric ``column`` in ``df``.

    Nothing is pruned if there are more than ``MAX_FILTER_VALUES`` distinct values.
    """
    values = (
        df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .limit(MAX_FILTER_VALUES + 1)
        .collect()
    )
    if len(values) > MAX_FILTER_VALUES:
        return F.lit(True)
    sql_type = df.schema[column].dataType.simpleString()
    literals = ", ".join(f"CAST('{value}' AS {sql_type})" for (value,) in values)
    return F.expr(f"{column} IN ({literals})") if values else F.lit(False)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def append_increment(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a table partitioned by batch ID, so a retry overwrites the batch's earlier output."""
    if partition_by:
        replace_partitions(
            df.withColumn(INCREMENT_COLUMN, F.lit(batch_id)),
            path,
            [*partition_by, INCREMENT_COLUMN],
        )
    else:
        write_files(df, increment_path(path, batch_id))


def increment_path(path: str, batch_id: int) -> str:
    return f"{path}/{INCREMENT_COLUMN}={batch_id}"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Co-locate rows by partition key. Unlike ``repartition``, this splits oversized partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df
