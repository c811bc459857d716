"""Read-only validation of unique and foreign key constraints on tables and views in the Spark catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of, quoted
from tallymill.sources.catalog import read_catalog_table


@dataclass(frozen=True)
class UniqueKey:
    """Require the combination of ``columns`` to be unique in ``table``."""

    name: str
    table: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Reference:
    """Require the ``columns`` of every row in ``table`` to match the ``parent_columns`` of a row in ``parent``.

    ``where`` is a SQL predicate that restricts which parent rows can be referenced.
    """

    name: str
    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]
    where: str = "true"


def find_violations(
    spark: SparkSession, constraints: Sequence[UniqueKey | Reference]
) -> DataFrame:
    """Return one row per constraint and violating key, with the number of rows that have that key.

    ``key_text`` holds the key values separated by ``|``. Rows with a null in any key column are ignored. An
    unknown table or column raises ``ValueError`` before any data is read. Tables are reduced to their distinct
    keys before the join, so frequent values do not cause skew.
    """
    if not constraints:
        raise ValueError("give at least one rule")
    return reduce(
        DataFrame.union,
        (_find_rule_violations(spark, constraint) for constraint in constraints),
    )


def _find_rule_violations(
    spark: SparkSession, constraint: UniqueKey | Reference
) -> DataFrame:
    keys = _keys(spark, constraint.table, constraint.columns)
    key_counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    if isinstance(constraint, UniqueKey):
        violations = key_counts.where("row_count > 1")
    elif len(constraint.columns) == len(constraint.parent_columns):
        parent_keys = _keys(
            spark, constraint.parent, constraint.parent_columns, constraint.where
        ).distinct()
        violations = key_counts.join(parent_keys, keys.columns, "left_anti")
    else:
        raise ValueError(
            f"the rule {constraint.name!r} needs as many columns of the parent as of its table"
        )
    key_text = F.concat_ws("|", *(F.col(name).cast("string") for name in keys.columns))
    name_columns = F.lit(constraint.name).alias("rule_name"), F.lit(
        constraint.table
    ).alias("table_name")
    return violations.select(*name_columns, key_text.alias("key_text"), "row_count")


def _keys(
    spark: SparkSession,
    table_name: str,
    columns: Sequence[str],
    predicate: str = "true",
) -> DataFrame:
    df = read_catalog_table(spark, table_name)
    if missing_columns := [
        column for column in columns if column.lower() not in map(str.lower, df.columns)
    ]:
        raise ValueError(f"the table {table_name!r} has no columns {missing_columns}")
    keys = df.where(predicate).select(
        *(F.col(quoted(column)).alias(f"key{i}") for i, column in enumerate(columns))
    )
    return keys.where(all_of(map(F.isnotnull, keys.columns)))
