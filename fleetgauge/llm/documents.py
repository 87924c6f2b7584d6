"""Utilities for applying vectorized functions to DataFrame text in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import to_list_array, changes, from_list_array
from fleetgauge.session import configured

SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, which also caps the number of rows in a slice.
ROW_BYTES = 64
IDENTITY_COLUMNS = ["_id", "_text_hash"]
_MAX_ID = 2**63 - 1
_SPLITS_PER_AGGREGATION_TASK = 16
_SUM_BLOCKS, _BLOCKS_PER_BATCH = 256, 16
_BATCH_BYTES = 1 << 21


def text_column() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``IDENTITY_COLUMNS``, a non-null composite key shared only by rows with the same id and text.

    The key sorts in ``doc_id`` order, with null ids last.
    """
    key_exprs = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        F.xxhash64("text"),
    ]
    return docs.withColumns(dict(zip(IDENTITY_COLUMNS, key_exprs)))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to a few megabytes.

    Spark's default is 64 MB, and every core holds several off-heap copies of a batch.
    """
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a string or binary array into at most ``slice_bytes`` plus one value at a time. Values are never split."""
    ends = np.cumsum(pc.binary_length(values).to_numpy().astype(np.int64) + ROW_BYTES)
    starts = np.flatnonzero(changes(ends // slice_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], slice_bytes):
            yield _to_int32_offsets(batch["text"][row_slice])


def add_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema_ddl: str,
    inputs: Sequence[Column | str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` with the arrays ``compute`` returns for slices of ``inputs``.

    The first input must be a non-null string or binary column and determines the slice boundaries.
    No shuffle is needed, and only the input columns are sent to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(*input_arrays: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(input_arrays[0], slice_bytes):
            results = compute(
                *(_to_int32_offsets(array[row_slice]) for array in input_arrays)
            )
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    computed = df.withColumn("_computed", compute_columns(*inputs)).drop(*schema.names)
    # Expand the struct with a generator so that a filter on the results does not re-evaluate the UDF.
    return computed.select("*", F.inline(F.array("_computed"))).drop("_computed")


def annotate_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Call :func:`add_computed_columns` with the text column as the only input."""
    return add_computed_columns(docs, compute, schema_ddl, [text_column()], slice_bytes)


def sum_over_texts(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate all texts into a zero-initialized array that ``accumulate(total, texts)`` updates in place.

    Each task aggregates several file splits. The partial sums are merged block by block in a shuffle, so
    the driver collects only one array of ``shape``, regardless of corpus size.
    """
    bounds = np.unique(np.linspace(0, np.prod(shape), _SUM_BLOCKS + 1, dtype=np.int64))
    element_type = {np.int64: "long", np.float32: "float"}[dtype]
    schema = f"start long, sums array<{element_type}>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for texts in iter_text_slices(batches, slice_bytes):
            accumulate(total, texts)
        if total.any():
            blocks = pa.table(
                {"start": bounds[:-1], "sums": to_list_array(total.ravel(), bounds)}
            )
            yield from blocks.to_batches(_BLOCKS_PER_BATCH)

    def merge_sums(block: pa.Table) -> pa.Table:
        sums = from_list_array(block["sums"])[0].reshape(len(block), -1).sum(axis=0)
        return pa.table({"start": block["start"][:1], "sums": [sums]})

    texts = docs.select(text_column().alias("text"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    texts = texts.coalesce(
        max(parallelism, texts.rdd.getNumPartitions() // _SPLITS_PER_AGGREGATION_TASK)
    )
    with limit_arrow_batch_size(docs.sparkSession):
        blocks = (
            texts.mapInArrow(sum_partition, schema)
            .groupBy("start")
            .applyInArrow(merge_sums, schema)
            .toArrow()
        )
    return (
        from_list_array(blocks.sort_by("start")["sums"])[0].reshape(shape)
        if len(blocks)
        else np.zeros(shape, dtype)
    )


def _to_int32_offsets(values: pa.Array) -> pa.Array:
    """Undo ``spark.sql.execution.arrow.useLargeVarTypes``, which a slice has no need for."""
    return values.cast(pa.string()) if pa.types.is_large_string(values.type) else values
