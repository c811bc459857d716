"""Clone tables by name, including their schemas and constraints."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import quoted
from tallymill.session import run_concurrently
from tallymill.sources.catalog import TABLES, read_catalog_table, table_path
from tallymill.sources.constraints import (
    ConstrainedTable,
    is_required,
    is_unique,
    with_constraints,
)
from tallymill.sources.literals import create_literal_df

_COLUMN_SCHEMA = "table_name string, column_name string, position int, data_type string, required boolean, is_unique boolean"


def clone_tables(
    spark: SparkSession,
    data_dir: str | None,
    table_names: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Clone each table to ``<output_dir>/<name>copy`` and return a description of the clones' columns.

    Schemas are read from the Parquet files in ``data_dir``, or from the Spark catalog if it is not given. The
    constraints in the source schema are combined with those declared in `TABLES`. A load that violates them
    raises ``ConstraintError`` and leaves the clone unchanged.
    """

    def clone_table(name: str) -> DataFrame:
        source_df = (
            spark.read.parquet(table_path(data_dir, name))
            if data_dir
            else read_catalog_table(spark, name)
        )
        constraints = (
            (TABLES[name].required, TABLES[name].unique) if name in TABLES else ()
        )
        target_table = ConstrainedTable(
            spark,
            f"{output_dir}/{name}copy",
            with_constraints(source_df.schema, *constraints),
        )
        target_table.insert(source_df)
        return describe_columns(target_table, f"{name}copy")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(clone_table, name) for name in table_names)),
    )


def describe_columns(table: ConstrainedTable, table_name: str) -> DataFrame:
    """Return each column's position, data type and constraints, with the row count and non-null count."""
    df = table.read()
    column_metadata = [
        (
            table_name,
            field.name,
            position,
            field.dataType.simpleString(),
            is_required(field),
            is_unique(field),
        )
        for position, field in enumerate(table.schema, start=1)
    ]
    non_null_counts_sql = ", ".join(f"count({quoted(column)})" for column in df.columns)
    counts_df = df.selectExpr(
        "count(*) AS row_count",
        f"posexplode(array({non_null_counts_sql})) AS (index, non_null_count)",
    )
    metadata_df = create_literal_df(df.sparkSession, column_metadata, _COLUMN_SCHEMA)
    return metadata_df.join(counts_df, F.expr("position = index + 1")).drop("index")
