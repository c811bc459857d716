"""Prune a table's partitions using a DataFrame of ranges, regardless of how many ranges there are.

Spark's dynamic partition pruning requires an equi-join on the partition column and lists every directory first. Here
the ranges are merged into at most one per partition and compared with the partitions' min/max bounds before any
listing. This also works for non-partition columns, such as the timestamps of a table partitioned by block.
"""

import heapq
from bisect import bisect_left
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallymill.functions.columns import any_of
from tallymill.operators.intervals import join_intervals
from tallymill.sources.literals import create_literal_df
from tallymill.sources.partitioned_table import PartitionedTable

_MAX_PUSHDOWN_RANGES = 32

_Range = tuple[int, int]


def prune_by_ranges(
    table: PartitionedTable, column: str, ranges: DataFrame
) -> DataFrame:
    """Return every row of ``table`` whose ``column`` lies in one of ``ranges``, and possibly some rows between them.

    Ranges run from ``first`` to ``last`` inclusive, in the units of `PartitionedTable.extents`. A partition is read
    if and only if its bounds overlap a range. Within it, Parquet skips row groups based on their statistics.
    """
    partition_bounds = table.extents(column)
    covering_ranges = _compute_covering_ranges(
        ranges, sorted({last for _, last in partition_bounds.values()})
    )

    def overlaps_any_range(first: int, last: int) -> bool:
        index = bisect_left(covering_ranges, first, key=lambda bounds: bounds[1])
        return index < len(covering_ranges) and covering_ranges[index][0] <= last

    def to_literal(value: int) -> Column:
        return (
            F.timestamp_micros(F.lit(value))
            if df.schema[column].dataType == TimestampType()
            else F.lit(value)
        )

    df = table.read(
        {
            partition
            for partition, bounds in partition_bounds.items()
            if overlaps_any_range(*bounds)
        }
    )
    return df.where(
        any_of(
            df[column].between(*map(to_literal, bounds))
            for bounds in _coarsen_ranges(covering_ranges)
        )
    )


def _compute_covering_ranges(
    ranges: DataFrame, upper_bounds: list[int]
) -> list[_Range]:
    """Return sorted, disjoint ranges that overlap the same partitions as ``ranges``, given their ``upper_bounds``.

    Of the ranges that start between two adjacent upper bounds, the one that ends last overlaps every partition that
    the others do. This avoids joining a range to all its partitions, and collects at most one row per partition.
    """
    buckets = zip([-(2**63), *(bound + 1 for bound in upper_bounds)], upper_bounds)
    buckets = create_literal_df(
        ranges.sparkSession, buckets, "cell_first bigint, cell_last bigint"
    )
    ranges = ranges.select("first", "last").where("first <= last")
    bucketed_df = join_intervals(
        ranges, buckets, F.col("first"), "cell_first", "cell_last"
    )
    merged_ranges = []
    for _, first, last in sorted(
        bucketed_df.groupBy("cell_last").agg(F.min("first"), F.max("last")).collect()
    ):
        if merged_ranges and first <= merged_ranges[-1][1]:
            merged_ranges[-1] = merged_ranges[-1][0], max(merged_ranges[-1][1], last)
        else:
            merged_ranges.append((first, last))
    return merged_ranges


def _coarsen_ranges(ranges: list[_Range]) -> list[_Range]:
    """Merge ``ranges`` across their narrowest gaps until few enough remain for predicate pushdown."""
    if not ranges:
        return []
    gaps = ((left[1], right[0]) for left, right in pairwise(ranges))
    widest_gaps = sorted(
        heapq.nlargest(_MAX_PUSHDOWN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    boundaries = [
        ranges[0][0],
        *(boundary for gap in widest_gaps for boundary in gap),
        ranges[-1][1],
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
