"""NOT NULL and UNIQUE constraints, stored in a schema's field metadata and enforced on insert."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallymill.functions.columns import any_of, quoted
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def is_required(field: StructField) -> bool:
    return field.metadata.get("required", not field.nullable)


def is_unique(field: StructField) -> bool:
    return field.metadata.get("unique", False)


def with_constraints(
    schema: StructType, required: Collection[str] = (), unique: Collection[str] = ()
) -> StructType:
    """Add constraints to the schema's field metadata, keeping existing ones. Parquet files preserve this metadata."""
    unknown = {*required, *unique} - set(schema.names)
    if unknown:
        raise ValueError(f"rules name unknown columns: {sorted(unknown)}")
    fields = []
    for field in schema:
        constraints = {
            "required": is_required(field) or field.name in required,
            "unique": is_unique(field) or field.name in unique,
        }
        fields.append(
            StructField(field.name, field.dataType, True, field.metadata | constraints)
        )
    return StructType(fields)


def enforce_rules(
    rows: DataFrame, schema: StructType, keys: Collection[Sequence[str]] = ()
) -> None:
    """Raise `ConstraintError` if ``rows`` violate a ``schema`` constraint or duplicate any of the composite ``keys``.

    As in SQL, keys containing nulls never count as duplicates.
    """
    violation_dfs = []
    if required := [field.name for field in schema if is_required(field)]:
        messages = F.array(
            *(
                F.when(F.isnull(quoted(name)), f"{name} must not be null")
                for name in required
            )
        )
        null_rows_df = rows.where(any_of(F.isnull(quoted(name)) for name in required))
        violation_dfs.append(null_rows_df.select(F.explode(messages).alias("rule")))
    for key in [*([field.name] for field in schema if is_unique(field)), *keys]:
        non_null_df = rows.where(~any_of(F.isnull(quoted(name)) for name in key))
        duplicates_df = (
            non_null_df.groupBy(*map(quoted, key))
            .agg(F.count("*").alias("_rows"))
            .where("_rows > 1")
        )
        violation_dfs.append(
            duplicates_df.select(
                F.lit(f"{', '.join(key)} must be unique").alias("rule")
            )
        )
    if violation_dfs and (
        violations := reduce(DataFrame.union, violation_dfs)
        .agg(F.collect_set("rule"))
        .first()[0]
    ):
        raise ConstraintError("; ".join(sorted(violations)))


class ConstrainedTable:
    """A stored table that rejects any insert that would violate its constraints."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """Open the table at ``path``, creating an empty one with ``schema`` if it does not exist."""
        self._table = StoredTable(spark, path)
        if not self._table.exists():
            self._table.replace(create_literal_df(spark, [], with_constraints(schema)))
        self.schema = spark.read.parquet(
            f"{path}/{self._table.live_versions()[0]}"
        ).schema

    def read(self) -> DataFrame:
        return self._table.read()

    def insert(self, rows: DataFrame) -> DataFrame:
        """Insert ``rows`` atomically and return the stored rows. Raises `ConstraintError` on any violation."""

        def check_constraints(staged_df: DataFrame) -> None:
            enforce_rules(self.read().unionByName(staged_df), self.schema)

        return self._table.append(rows.to(self.schema), check=check_constraints)
