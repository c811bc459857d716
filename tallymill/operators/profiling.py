"""Profile a table's columns in a single pass, regardless of how many there are."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tallymill.functions.columns import any_of, quoted, require_columns
from tallymill.operators.sizing import limit_sketch_partitions, estimate_input_bytes
from tallymill.session import WIDE_ROW_CONFIG, defaults
from tallymill.sources.literals import create_literal_df

# Candidate types for downcasting, smallest first.
_INTEGER_RANGES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_DOUBLE_SAFE_TYPES = ("tinyint", "smallint", "int", "float", "double")
_COLUMNS_PER_BATCH = 14


@dataclass(frozen=True)
class TableInfo:
    row_count: int
    column_types: dict[str, str]
    size_mb: float


def get_table_info(df: DataFrame) -> TableInfo:
    """Return the table's row count, column types and input file size."""
    return TableInfo(df.count(), dict(df.dtypes), estimate_input_bytes(df) / 2**20)


def column_profile(df: DataFrame) -> DataFrame:
    """Count each column's missing and distinct values, and list the distinct values if there are at most two."""

    def build_value_sql(field: StructField) -> str:
        name = quoted(field.name)
        number = (
            f"nanvl(double({name}), NULL)"
            if isinstance(field.dataType, NumericType)
            else "double(NULL)"
        )
        text = (
            "string(NULL)"
            if field.dataType.simpleString() in _DOUBLE_SAFE_TYPES
            else f"string({name})"
        )
        return f"{number}, {text}"

    def unpivot(fields: Mapping[int, StructField]) -> DataFrame:
        stack_args = ", ".join(
            f"{position}, {build_value_sql(field)}"
            for position, field in fields.items()
        )
        return df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (position, number, text)"
        )

    # At most two values are listed, so min and max suffice and no values need to be collected.
    summary = (
        _map_column_batches(df, unpivot)
        .groupBy("position", "number", "text")
        .agg(F.count("*").alias("cells"))
        .groupBy("position")
        .agg(
            F.expr(
                "sum(cells) FILTER (WHERE number IS NULL AND text IS NULL) AS missing_count"
            ),
            F.expr(
                "count_if(number IS NOT NULL OR text IS NOT NULL) AS distinct_count"
            ),
            F.expr("array(min(number), max(number)) AS numbers"),
            F.expr("array(min(text), max(text)) AS texts"),
        )
    )
    columns = [
        (index, field.name, isinstance(field.dataType, NumericType))
        for index, field in enumerate(df.schema)
    ]
    return (
        create_literal_df(
            df.sparkSession,
            columns,
            "position int, column_name string, is_numeric boolean",
        )
        .join(summary, "position", "left")
        .fillna(0, ["missing_count", "distinct_count"])
        .selectExpr(
            "column_name",
            "missing_count",
            "missing_count > 0 AS has_missing",
            "distinct_count",
            "if(is_numeric AND distinct_count <= 2, slice(nvl(numbers, array()), 1, int(distinct_count)), NULL)"
            " AS few_numbers",
            "if(NOT is_numeric AND distinct_count <= 2, slice(nvl(texts, array()), 1, int(distinct_count)), NULL)"
            " AS few_texts",
        )
    )


def describe(df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column's finite values.

    The quartiles are approximated with sketches and have a rank error of at most ``n / accuracy``.
    """
    require_columns(df, numeric=df.columns)

    def build_stats_sql(position: int, field: StructField) -> str:
        number = f"double({quoted(field.name)})"
        value = f"if(abs({number}) < double('inf'), {number}, NULL)"
        return f"""(
            {position} AS position, count({value}) AS value_count, avg({value}) AS mean,
            stddev_samp({value}) AS std, min({value}) AS min_value, max({value}) AS max_value,
            percentile_approx({value}, array(0.25, 0.5, 0.75), {accuracy}) AS quartiles)"""

    def compute_stats(fields: Mapping[int, StructField]) -> DataFrame:
        return limit_sketch_partitions(df).selectExpr(
            f"inline(array({', '.join(starmap(build_stats_sql, fields.items()))}))"
        )

    return _map_column_batches(df, compute_stats).select(
        F.get(F.lit(df.columns), "position").alias("column_name"),
        "value_count",
        "mean",
        "std",
        "min_value",
        *(
            F.get("quartiles", index).alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ),
        "max_value",
    )


def _map_column_batches(
    df: DataFrame, transform: Callable[[Mapping[int, StructField]], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to small batches of columns, keyed by position, and union the results.

    A columnar table is still read only once, but with more tasks and smaller generated code.
    """
    fields = list(enumerate(df.schema))
    batches = (
        dict(fields[start : start + _COLUMNS_PER_BATCH])
        for start in range(0, len(fields), _COLUMNS_PER_BATCH)
    )
    return reduce(DataFrame.union, map(transform, batches))


def downcast_numeric_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast integer and floating-point columns to the smallest type whose range strictly contains their values.

    Returns the downcast DataFrame and a report of old types, new types and bounds. Only the range is considered:
    casting a double to a float loses precision.
    """
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, FloatType, DoubleType))
    ]
    report = []
    for field, (min_value, max_value) in zip(fields, _collect_min_max(df, fields)):
        bounds = (
            (None, None) if min_value is None else (float(min_value), float(max_value))
        )
        report.append(
            (
                field.name,
                field.dataType.simpleString(),
                _get_narrowest_type(field, min_value, max_value),
                *bounds,
            )
        )
    casts = {
        name: f"cast({quoted(name)} AS {new_type}) AS {quoted(name)}"
        for name, _, new_type, _, _ in report
    }
    downcast_df = df.selectExpr(*(casts.get(name, quoted(name)) for name in df.columns))
    schema = "column_name string, old_type string, new_type string, min_value double, max_value double"
    return downcast_df, create_literal_df(df.sparkSession, report, schema)


def _collect_min_max(
    df: DataFrame, fields: Sequence[StructField]
) -> Sequence[Sequence]:
    values = [
        (
            quoted(field.name)
            if isinstance(field.dataType, IntegralType)
            else f"nanvl({quoted(field.name)}, NULL)"
        )
        for field in fields
    ]
    with defaults(df.sparkSession, WIDE_ROW_CONFIG):
        return (
            df.selectExpr(
                *(f"array(min({value}), max({value}))" for value in values)
            ).first()
            if fields
            else []
        )


def _get_narrowest_type(
    field: StructField, min_value: float | None, max_value: float | None
) -> str:
    if not isinstance(field.dataType, IntegralType):
        return (
            "float"
            if min_value is None
            or -_FLOAT32_MAX < min_value <= max_value < _FLOAT32_MAX
            else "double"
        )
    if min_value is None:
        return field.dataType.simpleString()
    return next(
        (
            name
            for name, limits in _INTEGER_RANGES.items()
            if limits.min < min_value <= max_value < limits.max
        ),
        "bigint",
    )


def find_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null or NaN in any of ``columns``, listing those columns in ``missing_columns``."""
    require_columns(df, columns)

    def is_missing(name: str) -> Column:
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        return F.isnull(name) | F.isnan(name) if is_float else F.isnull(name)

    conditions = {name: is_missing(name) for name in columns}
    missing_columns = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return df.where(any_of(conditions.values())).withColumn(
        "missing_columns", missing_columns
    )


def find_unique_key_suffixes(
    df: DataFrame, key_col: str, group_col: str, lengths: Sequence[int] = (16, 24, 32)
) -> DataFrame:
    """Check per group whether ``key_col`` is unique, and find the shortest of ``lengths`` that gives a unique suffix."""
    lengths = sorted(lengths)
    suffix_counts = (
        F.count_distinct(F.right(key_col, F.lit(length))).alias(f"distinct_{length}")
        for length in lengths
    )
    counts = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(key_col).alias("distinct_ids"),
        *suffix_counts,
    )
    unique_lengths = (
        F.when(F.col(f"distinct_{length}") == F.col("row_count"), length)
        for length in lengths
    )
    return counts.withColumns(
        {
            "id_is_unique": F.expr("distinct_ids = row_count"),
            "shortest_suffix": F.coalesce(*unique_lengths),
        }
    )
