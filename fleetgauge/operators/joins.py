"""Skew-aware joins between a large fact table and a dimension table that also grows with the fleet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.dealing import repartition_by_keys
from fleetgauge.session import (
    broadcast_threshold,
    parallelism,
    slice_rows,
    required_task_count,
)
from fleetgauge.workspace import materialize

# Keys ranked beyond this limit each hold less than 0.01% of the rows and need no salting.
MAX_SALTED_KEYS = 10_000

# Streaming join state is keyed by salt, so changing this requires new checkpoints.
STREAM_SALTS = 16


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``left`` or ``inner`` join that spreads hot keys across tasks.

    ``dimension`` is scanned first to measure its size, so it should be stored or materialized. It is
    broadcast if it fits Spark's broadcast threshold. Otherwise a shuffle join is used, salting the fact
    rows of hot keys and replicating their dimension rows for each salt. Adaptive query execution alone
    would not handle the skew when an aggregation on the same key precedes or follows the join.

    Detecting hot keys costs an extra pass over ``facts``, unless ``traffic`` provides a ``count`` per key.
    A stream can't be counted in advance and any key may become hot, so all its keys are salted.
    When ``facts`` is counted here, the number of partitions is scaled to its row count.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    n_facts = 0
    if facts.isStreaming:
        # Without the hint, Spark would estimate the replicated dimension from its compressed files and broadcast it.
        sides = (facts, dimension.hint("merge"))
        n_salts = F.lit(min(STREAM_SALTS, parallelism(facts.sparkSession)))
    else:
        if traffic is None:
            traffic = materialize(facts.groupBy(*keys).count())
            n_facts = traffic.agg(F.sum("count")).first()[0] or 0
        hot_keys = F.broadcast(_find_hot_keys(traffic, keys, n_facts))
        sides = [
            side.join(hot_keys, F.xxhash64(*keys) == F.col("_key"), "left")
            for side in (facts, dimension)
        ]
        n_salts = F.coalesce("_salts", F.lit(1))

    # Hashing the partition ID also spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), n_salts)
    salted = sides[0].select(*facts.columns, salt.alias("_salt"))
    replicated = sides[1].select(
        *dimension.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    salted, replicated = (
        repartition_by_keys(side, [*keys, "_salt"], n_facts)
        for side in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the values of ``rows`` add up to no more than ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = F.lit(8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _find_hot_keys(traffic: DataFrame, keys: Sequence[str], n_facts: int) -> DataFrame:
    """Return the hash (``_key``) and salt count (``_salts``) of each key whose row count exceeds the slice size."""
    spark = traffic.sparkSession
    count = F.col("count")
    hot_keys = (
        traffic.filter(count > slice_rows(spark))
        .orderBy(count.desc())
        .limit(MAX_SALTED_KEYS)
    )
    n_tasks = max(parallelism(spark), required_task_count(spark, n_facts))
    n_salts = F.least(F.ceil(F.sum(count) / slice_rows(spark)), F.lit(n_tasks)).cast(
        "int"
    )
    return materialize(
        hot_keys.groupBy(F.xxhash64(*keys).alias("_key")).agg(n_salts.alias("_salts"))
    )
