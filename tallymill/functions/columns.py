"""Helpers for naming and combining columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent downstream filters from re-evaluating an expensive ``value``.

    Predicate pushdown inlines the projected expression into the filter, which doubles the cost of a parser.
    The ``explode`` acts as a barrier because Spark does not push these filters through a generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def require_columns(
    df: DataFrame,
    required: Iterable[str] = (),
    *,
    numeric: Iterable[str] = (),
    absent: Iterable[str] = (),
) -> None:
    """Fail fast with ``ValueError`` if a job's column parameters do not match the input schema."""
    column_types = {field.name: field.dataType for field in df.schema}
    numeric = list(numeric)
    if missing := [name for name in [*required, *numeric] if name not in column_types]:
        raise ValueError(f"no such columns: {missing}")
    if non_numeric := [
        name for name in numeric if not isinstance(column_types[name], NumericType)
    ]:
        raise ValueError(f"columns are not numeric: {non_numeric}")
    if conflicting := [name for name in absent if name in column_types]:
        raise ValueError(f"columns already exist: {conflicting}")
