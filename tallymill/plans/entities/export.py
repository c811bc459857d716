"""Add a contiguous row index to a table and write it as evenly sized Parquet or CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import with_global_row_number, with_row_index
from tallymill.operators.sizing import estimate_input_bytes
from tallymill.sources.csv_files import write_csv
from tallymill.sources.stored_table import StoredTable

DEFAULT_ROWS_PER_FILE = 500_000


def with_validated_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_index`` and verify that it ends at the row count minus one."""
    indexed = with_global_row_number(df, order_by, "row_index")
    row_count, max_index = indexed.selectExpr(
        "count(*)", "nvl(max(row_index), -1)"
    ).first()
    if max_index != row_count - 1:
        raise RuntimeError(f"the index of {row_count} rows ends at {max_index}")
    return indexed


def compact(
    indexed: DataFrame,
    path: str,
    *,
    target_rows: int | None = None,
    target_mb: int | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Write a table that has a ``row_index`` as uncompressed Parquet files of consecutive rows.

    Specify exactly one of ``target_rows`` (row limit per file), ``target_mb`` (input megabyte limit per file)
    or ``file_count``. File row counts differ by at most one. Returns the rows read back, with their ``file_no``.
    """
    size_options = [
        size for size in (target_rows, target_mb, file_count) if size is not None
    ]
    if len(size_options) != 1 or size_options[0] < 1:
        raise ValueError(
            "give one of target_rows, target_mb and file_count, of at least 1"
        )
    row_count = indexed.count()
    if target_rows:
        file_count = row_count // target_rows + 1
    elif target_mb:
        file_count = estimate_input_bytes(indexed) // (target_mb * 2**20) + 1
    repartitioned = _repartition_by_row_index(indexed, row_count, file_count)
    stored = StoredTable(indexed.sparkSession, path).replace(
        repartitioned, options={"compression": "none"}
    )
    return stored.withColumn(
        "file_no",
        F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int"),
    )


def get_file_boundaries(compacted: DataFrame, key_col: str) -> DataFrame:
    """Return each file's row count and its minimum and maximum ``row_index`` and ``key_col``."""
    return compacted.groupBy("file_no").agg(
        F.count("*").alias("row_count"),
        F.min("row_index").alias("first_index"),
        F.max("row_index").alias("last_index"),
        F.min(key_col).alias(f"min_{key_col}"),
        F.max(key_col).alias(f"max_{key_col}"),
    )


def export_csv(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    columns: Sequence[str],
    *,
    header: bool = False,
    index: bool = True,
    decimals: int | None = 0,
) -> None:
    """Write ``columns`` to the new directory ``path`` as CSV part files ordered by the unique key ``key_cols``.

    ``index`` prepends the row index to each record; ``decimals`` sets the decimal places of floating-point columns.
    """
    row_count = df.count()
    # Split tables that would fit in a few files further, so that number formatting still uses all cores.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        row_count // DEFAULT_ROWS_PER_FILE + 1, min(num_cores, row_count // 1000)
    )
    ordered = _repartition_by_row_index(
        with_row_index(df, key_cols), row_count, num_partitions
    )
    output_cols = ["row_index", *columns] if index else columns
    write_csv(ordered.select(*output_cols), path, header=header, decimals=decimals)


def _repartition_by_row_index(
    indexed: DataFrame, row_count: int, num_partitions: int
) -> DataFrame:
    partition_id = F.expr(
        f"int(cast(row_index AS decimal(19,0)) * {num_partitions} DIV {max(row_count, 1)})"
    )
    return indexed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "row_index"
    )
