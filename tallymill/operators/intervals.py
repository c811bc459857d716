"""Range join of integers to the intervals that contain them, implemented as a binned equi-join.

Spark plans a ``BETWEEN`` join as a nested loop over all pairs. Here each interval is exploded into the bins it
overlaps. The bin width is the largest power of 8 that fits in the interval, so there are at most nine bins, covering
at most three times its length. Each row probes one bin per width in use, and there are at most 22 widths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_exploded

_WIDTH_BITS = 3


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    value: Column,
    start_column: str,
    end_column: str,
    on: Sequence[str] = (),
    salt_by: Column | str | None = None,
) -> DataFrame:
    """Join each row to every interval from ``start_column`` to ``end_column`` (inclusive) that contains ``value``.

    ``on`` lists additional equi-join keys. Nulls and reversed intervals never match. ``salt_by`` works as in
    `lookup` and mitigates skew in the bins of very wide intervals.
    """
    length = f"nvl(try_subtract({end_column}, {start_column}), {2**63 - 1}) + 1D"
    intervals = intervals.where(f"{start_column} <= {end_column}")
    intervals = intervals.withColumn(
        "_shift", F.expr(f"int(log2({length}) / {_WIDTH_BITS}) * {_WIDTH_BITS}")
    )
    shifts = F.lit(intervals.agg(F.collect_set("_shift")).first()[0]).cast("array<int>")
    bins = F.expr(
        f"explode(sequence(shiftright({start_column}, _shift), shiftright({end_column}, _shift)))"
    )
    probes = df.withColumn("_value", value.cast("bigint")).withColumn(
        "_shift", F.explode(shifts)
    )
    probes = probes.withColumn("_bin", F.expr("shiftright(_value, _shift)")).where(
        "_bin IS NOT NULL"
    )
    joined = lookup_exploded(
        probes,
        intervals.withColumn("_bin", bins),
        [*on, "_shift", "_bin"],
        salt_by=salt_by,
    )
    return joined.where(f"_value BETWEEN {start_column} AND {end_column}").drop(
        "_value", "_shift", "_bin"
    )
