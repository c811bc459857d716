"""Merge IPv4 ranges and convert them to CIDR blocks. Ranges run from ``first_ip`` to ``last_ip``, inclusive.

Merging uses a running maximum in address order, first within each /16 and then across the /16s. The size of
the address space therefore bounds every window partition at 65,537 rows, regardless of the number of ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup
from tallymill.operators.sequences import explode_sequence
from tallymill.operators.sizing import with_size_stats


def merge_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Transitively merge overlapping or adjacent ranges within each group."""
    merged = (
        compute_merged_starts(ranges, group_cols)
        .groupBy(*group_cols, "merged_start")
        .agg(F.max("last_ip").alias("last_ip"))
    )
    return merged.withColumnRenamed("merged_start", "first_ip")


def compute_merged_starts(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the maximum ``last_ip`` and the merged range's ``merged_start`` for each group and ``first_ip``."""
    bucket_cols = [*group_cols, "_bucket"]
    deduplicated = ranges.groupBy(*group_cols, "first_ip").agg(
        F.max("last_ip").alias("last_ip")
    )
    deduplicated = deduplicated.withColumn("_bucket", F.shiftright("first_ip", 16))
    start_expr = "if(first_ip <= _open_end + 1, _open_start, first_ip) AS merged_start"
    bucket_merged = with_size_stats(
        _with_previous_merged_range(deduplicated, bucket_cols).selectExpr(
            *bucket_cols, "first_ip", "last_ip", start_expr
        )
    )
    # Only a bucket's last merged range can extend into later buckets. Merging those gives the range carried
    # over into each bucket, which absorbs any of the bucket's ranges that it overlaps or adjoins.
    last_ranges = bucket_merged.groupBy(*bucket_cols).agg(
        F.max("merged_start").alias("first_ip"), F.max("last_ip").alias("last_ip")
    )
    carryover = _with_previous_merged_range(last_ranges, group_cols).select(
        *bucket_cols, "_open_start", "_open_end"
    )
    start_expr = (
        "if(merged_start <= _open_end + 1, _open_start, merged_start) AS merged_start"
    )
    return lookup(bucket_merged, carryover, bucket_cols, nulls_match=True).selectExpr(
        *group_cols, "first_ip", "last_ip", start_expr
    )


def _with_previous_merged_range(
    ranges: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the start and end of the last merged range among the preceding rows of the window partition."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("first_ip")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_start = F.expr("if(first_ip <= _open_end + 1, NULL, first_ip)")
    with_open_end = ranges.withColumn(
        "_open_end", F.max("last_ip").over(preceding_window)
    )
    return with_open_end.withColumn(
        "_open_start", F.max(new_range_start).over(preceding_window)
    )


def ranges_to_cidr_blocks(ranges: DataFrame) -> DataFrame:
    """Convert each range to the fewest CIDR blocks that cover it exactly, as ``first_ip`` and ``prefix_length``.

    Among the aligned blocks of a given size within a range, only the first and last can lack the sibling
    needed to form a larger block, so only two candidates per size need checking.
    """
    passthrough_cols = ranges.drop("first_ip", "last_ip").columns
    return (
        ranges.selectExpr(
            "*",
            "explode(sequence(0, length(bin(last_ip - first_ip + 1)) - 1)) AS _bits",
        )
        .selectExpr(
            "*",
            "shiftright(first_ip - 1, _bits) + 1 AS _low",
            "shiftright(last_ip + 1, _bits) - 1 AS _high",
        )
        .where("_low <= _high")
        .selectExpr(
            "*",
            "explode(array(if(_low % 2 = 1, _low, NULL), if(_high % 2 = 0, _high, NULL))) AS _block",
        )
        .where("_block IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "shiftleft(_block, _bits) AS first_ip",
            "32 - _bits AS prefix_length"
        )
    )


def split_cidr_blocks(blocks: DataFrame, min_prefix_length: int) -> DataFrame:
    """Split blocks larger than ``/min_prefix_length`` into subnets with that prefix length."""
    last_ip = F.expr("first_ip + shiftleft(1L, 32 - prefix_length) - 1")
    subnets = explode_sequence(
        blocks,
        F.col("first_ip"),
        last_ip,
        "first_ip",
        step=2 ** (32 - min_prefix_length),
    )
    return subnets.withColumn(
        "prefix_length", F.greatest("prefix_length", F.lit(min_prefix_length))
    )
