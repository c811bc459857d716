"""Per-group operations implemented with aggregations instead of window functions.

A window would shuffle each entire group to one task, whereas partial aggregation reduces it before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup
from tallymill.operators.sizing import with_size_stats


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, sorted by ``order``. Null keys form a group, and nulls sort first."""
    return _one_per_key(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Null keys form a group, and nulls sort first."""
    return _one_per_key(df, keys, order, F.min_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_fn: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    salt_by: Column | str | None = None
) -> DataFrame:
    """Add group-level ``aggregates`` to every row. Rows with null keys get nulls. See `lookup` for ``salt_by``."""
    aggregated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(df, with_size_stats(aggregated), keys, salt_by=salt_by)
