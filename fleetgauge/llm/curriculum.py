"""Curriculum mixing of data sources, with weights that change during training.

Each source has a weight schedule. Its integral determines the source's share of the word budget, and its
cumulative integral gives the demand: the words required by each point in training. Each source's documents
are read in a shuffled order, repeated every epoch. A document is scheduled when the demand reaches its
midpoint, and its position is the total number of words consumed from all sources at that point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.documents import annotate_texts
from fleetgauge.llm.texts import find_words
from fleetgauge.workspace import materialize_step

MAX_SOURCES = 100_000
# Demand is integrated over this many equal training intervals and linearly interpolated within each.
SCHEDULE_STEPS = 120
# Target number of documents per shuffle bucket (the "stretch" column), and minimum number of buckets per source.
_STRETCH_DOCUMENTS, _LEAST_STRETCHES = 20_000, 256


def count_sources(docs: DataFrame) -> dict[str | None, int]:
    """Count rows per source, in code point order with null last. Raise ``ValueError`` above ``MAX_SOURCES`` sources."""
    counts = (
        docs.groupBy(F.col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(counts, key=lambda row: (row[0] is None, row[0])))


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess over a cap while other entries have capacity."""
    shares = np.zeros(len(weights))
    has_capacity = weights > 0
    while has_capacity.any():
        shares[has_capacity] = (
            (budget - shares[~has_capacity].sum())
            * weights[has_capacity]
            / weights[has_capacity].sum()
        )
        exceeds_cap = shares > caps
        if not exceeds_cap.any():
            break
        shares[exceeds_cap], has_capacity[exceeds_cap] = caps[exceeds_cap], False
    return shares


def mix_curriculum(
    docs: DataFrame,
    schedules: Mapping[str | None, Sequence[float]],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each time a document is sampled, range-partitioned and sorted by position.

    ``schedules`` gives each source's weights at evenly spaced points from the start to the end of training,
    linearly interpolated. The total budget is ``budget_share`` times the word count of ``docs``, and each
    source is capped at ``max_epochs`` passes over its documents. A source deviates from its target by at most
    half a document, and the output is deterministic regardless of input partitioning.

    The columns are ``document`` (the input row as a struct), its ``size`` in words, the ``source_size`` and
    ``target`` of its source, its number of ``draws``, the zero-based ``epoch`` and the ``position``. A document
    that is never sampled has one row at the end, with null epoch and position. This includes all null and
    empty texts and sources without a schedule. A null source is treated as a regular source, and duplicate
    rows count as separate documents.
    """
    counts = count_sources(docs)
    bucketed_df = _assign_shuffle_buckets(docs, counts, seed)
    buckets = materialize_step(
        bucketed_df.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    )
    sizes = (
        buckets.groupBy("number")
        .agg(F.sum("words").alias("size"))
        .toArrow()
        .sort_by("number")["size"]
        .to_numpy()
    )
    demand = np.array(
        [_integrate_schedule(schedules.get(source, [0])) for source in counts]
    ).reshape(-1, SCHEDULE_STEPS + 1)
    targets = allocate_capped_shares(
        demand[:, -1], max_epochs * sizes, budget_share * sizes.sum()
    )
    sources = pa.table(
        {"number": np.arange(len(counts)), "source_size": sizes, "target": targets}
    )

    bucket_offset = F.sum("words").over(
        Window.partitionBy("number").orderBy("stretch")
    ) - F.col("words")
    buckets = buckets.select("number", "stretch", bucket_offset.alias("earlier_words"))
    running_window = (
        Window.partitionBy("number", "stretch")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    draws = F.ceil(
        F.try_divide(F.col("target") - F.col("middle"), F.col("source_size"))
    )
    consumed = F.col("epoch") * F.col("source_size") + F.col("middle")
    document = F.struct(
        *(F.col(temp_name).alias(name) for temp_name, name in _carried(docs).items())
    ).alias("document")
    return (
        bucketed_df.join(buckets, ["number", "stretch"])
        .withColumn(
            "middle",
            F.col("earlier_words")
            + F.sum("size").over(running_window)
            - F.col("size") / 2,
        )
        .join(F.broadcast(docs.sparkSession.createDataFrame(sources)), "number")
        .withColumn("draws", F.when(F.col("size") > 0, draws).otherwise(0).cast("int"))
        .withColumn(
            "epoch",
            F.explode_outer(
                F.when(F.col("draws") > 0, F.sequence(F.lit(0), F.col("draws") - 1))
            ),
        )
        .withColumn(
            "position",
            _position(
                demand,
                targets,
                F.col("number"),
                F.try_divide(consumed, F.col("target")),
            ),
        )
        .orderBy(F.col("position").asc_nulls_last(), "number", "lot")
        .select(document, "size", "source_size", "target", "draws", "epoch", "position")
    )


def _assign_shuffle_buckets(
    docs: DataFrame, counts: Mapping[str | None, int], seed: int
) -> DataFrame:
    """Add the word count (``size``), source index (``number``), shuffle key (``lot``) and bucket (``stretch``).

    Running totals are computed per bucket, so no single task has to process an entire source.
    """
    num_buckets = np.maximum(
        _LEAST_STRETCHES,
        np.array(list(counts.values()), np.int64) // _STRETCH_DOCUMENTS,
    )
    sources = {
        "name": pa.array(list(counts), pa.string()),
        "number": np.arange(len(counts)),
        "stretches": num_buckets,
    }
    sources = docs.sparkSession.createDataFrame(pa.table(sources))
    shuffle_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    df = docs.select("*", "text", "source", shuffle_key).toDF(
        *_carried(docs), "text", "source", "lot"
    )
    df = df.join(
        F.broadcast(sources), F.col("source").cast("string").eqNullSafe(F.col("name"))
    )
    df = annotate_texts(
        df, lambda texts: [np.diff(find_words(texts).offsets)], "size long"
    )
    bucket = F.floor(F.col("lot") / 2.0**63 * F.col("stretches"))
    return df.select(*_carried(docs), "size", "number", "lot", bucket.alias("stretch"))


def _carried(docs: DataFrame) -> dict[str, str]:
    """Map collision-free aliases to input column names. Unlike a struct, aliases let Spark prune unused columns."""
    return {f"_column_{index}": name for index, name in enumerate(docs.columns)}


def _integrate_schedule(schedule: Sequence[float]) -> np.ndarray:
    """Return the cumulative integral of a schedule from the start of training to each step boundary."""
    weights = np.asarray(schedule, np.float64)
    if not (len(weights) and np.isfinite(weights).all() and (weights >= 0).all()):
        raise ValueError(
            f"a schedule needs finite weights of at least zero, not {schedule}"
        )
    steps = np.linspace(0, 1, SCHEDULE_STEPS + 1)
    knots = np.linspace(0, 1, len(weights))
    grid = np.union1d(steps, knots)
    grid_weights = np.interp(grid, knots, weights)
    areas = np.diff(grid) * (grid_weights[1:] + grid_weights[:-1]) / 2
    return np.interp(steps, grid, np.append(0, areas.cumsum()))


def _position(
    demand: np.ndarray, targets: np.ndarray, source_index: Column, progress: Column
) -> Column:
    """Return the words consumed from all sources when a source reaches the fraction ``progress`` of its target."""
    cdfs = np.divide(
        demand, demand[:, -1:], out=np.zeros_like(demand), where=demand[:, -1:] > 0
    )
    total_words = targets @ cdfs

    @F.arrow_udf("double")
    def invert_demand(source_indices: pa.Array, fractions: pa.Array) -> pa.Array:
        # Offset each demand CDF by its source index to form one monotonic curve, so a single search inverts them all.
        stacked_cdfs = (np.arange(len(cdfs))[:, None] + cdfs).ravel()
        points = source_indices.to_numpy() + fractions.to_numpy(zero_copy_only=False)
        return pa.array(
            np.interp(points, stacked_cdfs, np.tile(total_words, len(cdfs))),
            from_pandas=True,
        )

    return invert_demand(source_index, progress)
