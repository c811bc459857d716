"""Generate synthetic rows for a schema, based on each column's constraints, name and type.

Field metadata controls generation: ``choices`` lists the allowed values, ``unique`` forbids duplicates, and
optional fields stay null. Output is deterministic for a given seed, regardless of partitioning.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.functions.invented import (
    FIRST_NAMES,
    LAST_NAMES,
    NAME_NOUNS,
    Draws,
    unique_phone,
)
from tallymill.functions.times import SECONDS_PER_DAY, utc_date
from tallymill.operators.changes import get_max_id
from tallymill.sources.constraints import (
    ConstrainedTable,
    is_required,
    is_unique,
    with_constraints,
)

# Each override is a literal, an expression over the row id, or a function from the column's Draws to a Column.
Overrides = Mapping[str, object | Column | Callable[[Draws], Column]]

EMPLOYEE_COLUMNS = "id bigint, name string, company string, city string, phone bigint"

_ROWS_PER_TASK = 2_000_000


def id_range(
    spark: SparkSession, count: int, name: str = "id", start: int = 1
) -> DataFrame:
    """Return ``count`` consecutive ids, partitioned to produce reasonably sized output files."""
    if count < 0:
        raise ValueError("the row count must not be negative")
    num_partitions = max(
        count // _ROWS_PER_TASK + 1,
        min(spark.sparkContext.defaultParallelism, count // 10_000),
    )
    return spark.range(start, start + count, numPartitions=num_partitions).toDF(name)


def generate_columns(
    df: DataFrame,
    schema: StructType,
    id_column: str,
    draws: Draws,
    overrides: Overrides | None = None,
    today: datetime | None = None,
) -> DataFrame:
    """Conform ``df`` to ``schema``, generating missing columns. Generated timestamps are within a day of ``today``."""
    overrides = overrides or {}
    if unknown := set(overrides) - set(schema.names):
        raise ValueError(f"overrides name unknown columns: {sorted(unknown)}")
    today = today or datetime.now(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0
    )

    def resolve_column(field: StructField) -> Column:
        if field.name in overrides:
            override = overrides[field.name]
            return (
                override(draws[field.name]) if callable(override) else F.lit(override)
            )
        if field.name in df.columns:
            return F.col(field.name)
        return _generate_column(
            field, draws[field.name], F.col(id_column), int(today.timestamp())
        )

    return df.select(
        *(
            resolve_column(field).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def populate_table(
    table: ConstrainedTable,
    count: int,
    *,
    seed: int = 0,
    overrides: Overrides | None = None,
    today: datetime | None = None,
) -> DataFrame:
    """Insert ``count`` synthetic rows into a table whose first column is its id, and return the stored rows."""
    existing_df = table.read()
    id_column = table.schema.names[0]
    ids_df = id_range(
        existing_df.sparkSession,
        count,
        id_column,
        get_max_id(existing_df, id_column) + 1,
    )
    return table.insert(
        generate_columns(
            ids_df, table.schema, id_column, Draws(seed, id_column), overrides, today
        )
    )


def populate_employees(
    spark: SparkSession, path: str, count: int, seed: int = 0
) -> DataFrame:
    """Insert synthetic employees with unique phone numbers into the table at ``path``, creating it if needed."""
    base_schema = StructType.fromDDL(EMPLOYEE_COLUMNS)
    schema = with_constraints(
        base_schema, required=base_schema.names, unique=["id", "phone"]
    )
    return populate_table(ConstrainedTable(spark, path, schema), count, seed=seed)


def _generate_column(
    field: StructField, draws: Draws, row_id: Column, today: int
) -> Column:
    if "choices" in field.metadata:
        choice = draws.choice(field.metadata["choices"])
        return F.array(choice) if isinstance(field.dataType, ArrayType) else choice
    if not is_required(field):
        return F.lit(None)
    if field.name == "phone":
        return unique_phone(row_id)
    # Times in columns named ``end*`` fall within the 24 hours after ``today``, all others within the 24 hours before.
    epoch_seconds = today + (
        draws.integer(0, SECONDS_PER_DAY)
        if field.name.startswith("end")
        else draws.integer(-SECONDS_PER_DAY, 0)
    )
    match field.dataType:
        case NumericType() if is_unique(field):
            return row_id
        case IntegralType():
            return draws.integer(0, 10)
        case DecimalType(precision=precision, scale=scale):
            decimal_places = min(scale, 6)
            max_unscaled = min(
                10 * 10**decimal_places, 10 ** (precision - scale + decimal_places) - 1
            )
            return (
                draws.integer(0, max_unscaled).cast("decimal(8,0)") / 10**decimal_places
            )
        case FractionalType():
            return draws.fraction() * 0.2
        case BooleanType():
            return draws.integer(0, 1) == 1
        case TimestampType() | TimestampNTZType():
            return F.timestamp_seconds(epoch_seconds)
        case DateType():
            return utc_date(F.timestamp_seconds(epoch_seconds))
        case ArrayType():
            return F.array()
        case MapType():
            return F.create_map()
        case StringType() | BinaryType():
            return _generate_text_column(field, draws, row_id)
    raise ValueError(
        f"cannot invent {field.name} of type {field.dataType.simpleString()}; give an override"
    )


def _generate_text_column(field: StructField, draws: Draws, row_id: Column) -> Column:
    def generate_username() -> Column:
        return F.concat(F.lower(draws.choice(FIRST_NAMES)), row_id)

    if field.metadata.get("json"):
        return F.lit("{}")
    match field.name:
        case "username":
            return generate_username()
        case "email":
            return F.concat(
                generate_username(),
                F.lit("@example."),
                draws["domain"].choice(["com", "net", "org"]),
            )
        case "url":
            return F.concat(F.lit("https://example.org/"), generate_username())
        case "first_name":
            text = draws.choice(FIRST_NAMES)
        case "last_name":
            text = draws.choice(LAST_NAMES)
        case "name" | "nickname" | "nick_name":
            text = draws.person()
        case "company":
            text = draws.company()
        case "city":
            text = draws.city()
        case "password":
            text = F.conv(draws.integer(36**9, 36**10 - 1), 10, 36)
        case name if "desc" in name:
            text = draws.sentence()
        case _:
            text = draws.choice(NAME_NOUNS)
    return F.concat_ws(" ", text, row_id) if is_unique(field) else text
