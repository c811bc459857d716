"""Row numbers, running totals and as-of joins over windows too large for a single task.

Rows are range-partitioned into *blocks* of similar size, so a skewed group spans many blocks. Each block is
aggregated, the aggregates are accumulated in order, and every row adds the result for the preceding blocks.
Only the aggregates, one per shuffle partition and group, are ever gathered in one place. The blocks are
materialized because their range boundaries are sampled and would change if recomputed after executor loss.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup, hashable_row
from tallymill.operators.sizing import with_size_stats
from tallymill.sources.scratch import materialize


def _sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort and materialize the rows, adding their partition ID as ``_block`` and a ``_seq`` consecutive within it."""
    position_cols = {
        "_block": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, in ascending order of ``order_by``."""
    blocks = _sort_into_blocks(df, order_by)
    block_stats = blocks.groupBy("_block").agg(F.min("_seq"), F.count("*")).collect()
    offsets = [0] * (max((block for block, _, _ in block_stats), default=0) + 1)
    for block, min_seq, row_count in sorted(block_stats):
        offsets[block] = start - min_seq
        start += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    return blocks.withColumn(output_col, F.expr(f"_seq + {offset_sql}")).drop(
        "_block", "_seq"
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], output_col: str = "row_index"
) -> DataFrame:
    """Prepend a zero-based index ordered by the unique ``keys``. Only the keys are sorted, which suits wide tables."""
    index_df = with_global_row_number(df.select(*keys), keys, output_col)
    return lookup(df, index_df, keys, "inner", nulls_match=True).select(
        output_col, df["*"]
    )


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Number each group's rows from 0 in ascending order of ``order_by``, and add the group size as ``total_col``."""
    blocks = _sort_into_blocks(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    block_stats = blocks.groupBy(*group_by, "_block").agg(
        F.max("_seq").alias("_last"), F.count("*").alias("_size")
    )
    offsets = block_stats.select(
        *group_by,
        "_block",
        (
            F.sum("_size").over(group_window.orderBy("_block")) - 1 - F.col("_last")
        ).alias("_shift"),
        F.sum("_size").over(group_window).alias(total_col),
    )
    joined_df = lookup(
        blocks,
        with_size_stats(offsets),
        [*group_by, "_block"],
        "inner",
        nulls_match=True,
    )
    return joined_df.withColumn(output_col, F.expr("_seq + _shift")).drop(
        "_block", "_seq", "_shift"
    )


def with_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Add each group's inclusive running sum of the non-null ``value_col``, and its total as ``total_col``."""
    blocks = _sort_into_blocks(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    block_sums = blocks.groupBy(*group_by, "_block").agg(F.sum(value_col).alias("_sum"))
    offsets = block_sums.select(
        *group_by,
        "_block",
        (F.sum("_sum").over(group_window.orderBy("_block")) - F.col("_sum")).alias(
            "_carry"
        ),
        F.sum("_sum").over(group_window).alias(total_col),
    )
    running_window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = blocks.withColumn(output_col, F.sum(value_col).over(running_window))
    joined_df = lookup(
        local_sums,
        with_size_stats(offsets),
        [*group_by, "_block"],
        "inner",
        nulls_match=True,
    )
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_carry")).drop(
        "_block", "_seq", "_carry"
    )


def as_of_join(
    df: DataFrame, history: DataFrame, time_col: str, valid_from_col: str
) -> DataFrame:
    """Left join each row to the ``history`` row with the latest ``valid_from_col`` at or before its ``time_col``.

    Ties between history rows are broken by taking the greatest in their remaining columns. Both sides are
    reduced to a single timeline of distinct times, along which the latest entry is forward-filled.
    """
    entry = F.struct(
        valid_from_col, *(name for name in history.columns if name != valid_from_col)
    )
    timeline = (
        history.select(F.col(valid_from_col).alias("_time"), entry.alias("_entry"))
        .unionByName(
            df.select(F.col(time_col).alias("_time")), allowMissingColumns=True
        )
        .where("_time IS NOT NULL")
        .groupBy("_time")
        .agg(
            F.max("_entry").alias("_entry"),
            F.bool_or(F.isnull("_entry")).alias("_asked"),
        )
    )
    blocks = _sort_into_blocks(timeline, ["_time"])
    running_window = (
        Window.partitionBy("_block")
        .orderBy("_seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = blocks.withColumn(
        "_entry", F.last("_entry", ignorenulls=True).over(running_window)
    ).where("_asked")
    with_carry_df = lookup(filled_df, _compute_block_carry(blocks), ["_block"])
    entries_by_time = with_carry_df.selectExpr(
        "_time", "coalesce(_entry, _carry) AS _entry"
    )
    joined_df = lookup(
        df, entries_by_time, {time_col: "_time"}, salt_by=hashable_row(df)
    )
    return joined_df.select(*df.columns, "_entry.*")


def _compute_block_carry(blocks: DataFrame) -> DataFrame:
    """Return each block's ``_carry``: the last entry of the nearest preceding block that has one."""
    last_entries_df = blocks.groupBy("_block").agg(F.max("_entry").alias("_carry"))
    last_entries = last_entries_df.toArrow().sort_by("_block")
    source_indices = [None]
    for index, entry in enumerate(last_entries["_carry"]):
        source_indices.append(index if entry.is_valid else source_indices[-1])
    carries = last_entries["_carry"].take(pa.array(source_indices[:-1], pa.int32()))
    return blocks.sparkSession.createDataFrame(
        last_entries.set_column(1, "_carry", carries), last_entries_df.schema
    )
