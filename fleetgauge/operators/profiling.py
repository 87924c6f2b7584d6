"""Data profiling: column statistics, frequent values, crosstabs, duplicates and rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from fleetgauge.functions.numbers import finite_or_null, is_finite
from fleetgauge.operators.cleaning import time_features
from fleetgauge.operators.reshaping import fill_missing_cells
from fleetgauge.sources.files import FORMAT_OPTIONS
from fleetgauge.workspace import materialize_if_large

# Every column is cast to one of these types. Integers are separate because a double loses 64-bit precision.
_STORAGE_TYPES = {
    "integer": "bigint",
    "fraction": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's min, max and row, null, non-finite and exact distinct counts, using a count and one scan."""
    cells = F.array(*(_cell(index, field) for index, field in enumerate(df.schema)))
    counts = df.select(F.inline(cells)).groupBy("index", *_STORAGE_TYPES).count()
    is_null = (
        F.col("integer").isNull()
        & F.col("fraction").isNull()
        & F.col("time").isNull()
        & F.col("text").isNull()
    )
    min_max_inputs = {
        "number": F.coalesce(
            F.col("integer").cast("double"), finite_or_null(F.col("fraction"))
        ),
        "time": F.col("time"),
        "text": F.col("text"),
    }
    profile = counts.groupBy(
        F.get(F.lit(df.columns), "index").alias("column_name")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
        F.sum(F.when(~is_finite(F.col("fraction")), F.col("count"))).alias(
            "n_nonfinite"
        ),
        F.count_if(~is_null).alias("n_distinct"),
        *(
            column
            for category, value in min_max_inputs.items()
            for column in _min_max_aggregates(value, category)
        ),
    )
    profile = materialize_if_large(profile, df.count() * len(df.columns))
    return fill_missing_cells(
        profile,
        {"column_name": df.columns},
        ["n_rows", "n_null", "n_nonfinite", "n_distinct"],
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows (``n``) for each combination of ``missing`` (null or non-finite) numeric ``columns``."""
    missing_flags = [
        F.isnull(finite_or_null(F.col(name))).alias(name) for name in columns
    ]
    pattern = F.concat_ws(",", *(F.when(F.col(name), name) for name in columns))
    return (
        df.groupBy(*missing_flags)
        .agg(F.count("*").alias("n"))
        .select(pattern.alias("missing"), "n")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number as ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only its local top ``k``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each column as strings, with their relative frequency."""
    string_df = df.select(*(F.col(name).cast("string").alias(name) for name in columns))
    values = string_df.unpivot([], list(columns), "column_name", "value_text").filter(
        F.col("value_text").isNotNull()
    )
    counts = values.groupBy("column_name", "value_text").agg(F.count("*").alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("n_total"))
    top_k = top_per_group(
        counts, ["column_name"], [F.desc("n"), F.asc("value_text")], k
    )
    return top_k.join(totals, "column_name").select(
        "column_name",
        "place",
        "value_text",
        "n",
        (F.col("n") / F.col("n_total")).alias("fraction"),
    )


def cross_tab(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    values: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Cross-tabulate ``row_col`` by ``pivot_col``, with a count ``n_<value>`` for each of ``values``, and ``n_total``.

    ``weight`` names a count column, for pre-aggregated input.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = [
        F.sum(F.when(F.col(pivot_col) == value, row_weight).otherwise(0)).alias(
            f"n_{value}"
        )
        for value in values
    ]
    return df.groupBy(row_col).agg(*counts, F.sum(row_weight).alias("n_total"))


def weekly_profile(
    df: DataFrame, time_col: str, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n`` and ``aggregates`` per ``weekday`` (1 is Sunday) and ``event_hour``, including empty buckets."""
    hourly = (
        time_features(df, time_col)
        .groupBy("weekday", "event_hour")
        .agg(F.count("*").alias("n"), *aggregates)
    )
    return fill_missing_cells(
        hourly, {"weekday": range(1, 8), "event_hour": range(24)}, ["n"]
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Return each group of duplicates on ``columns``, with ``first_id``, ``copies``, ``n_ids`` and ``content_hash``."""
    groups = df.groupBy(*columns).agg(
        F.min(id_col).alias("first_id"),
        F.count("*").alias("copies"),
        F.count_distinct(id_col).alias("n_ids"),
    )
    content_hash = F.sha2(F.to_json(F.struct(*columns), FORMAT_OPTIONS["json"]), 256)
    return groups.filter(F.col("copies") > 1).withColumn("content_hash", content_hash)


def rule_failures(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate ``rules`` in one pass, returning a row per rule. Each rule is an aggregate that counts failing rows."""
    failures = F.array(
        *(
            F.struct(F.lit(name).alias("rule_name"), n.alias("n_failed"))
            for name, n in rules.items()
        )
    )
    counts = df.agg(failures.alias("failures"), F.count("*").alias("n_rows")).select(
        F.inline("failures"), "n_rows"
    )
    return counts.withColumn("failed_fraction", F.try_divide("n_failed", "n_rows"))


def _min_max_aggregates(value: Column, category: str) -> list[Column]:
    return [
        F.min(value).alias(f"min_{category}"),
        F.max(value).alias(f"max_{category}"),
    ]


def _cell(index: int, field: StructField) -> Column:
    values = {_type_category(field): F.col(field.name)}
    typed_fields = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in _STORAGE_TYPES.items()
    )
    return F.struct(F.lit(index).alias("index"), *typed_fields)


def _type_category(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "integer"
    if isinstance(field.dataType, FractionalType):
        return "fraction"
    return "time" if isinstance(field.dataType, TimestampNTZType | DateType) else "text"
