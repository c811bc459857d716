"""Explode rows into integer sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 4096


def explode_sequence(
    df: DataFrame, start: Column, end: Column, output_col: str, step: int = 1
) -> DataFrame:
    """Repeat each row with ``output_col`` running from ``start`` to ``end``, inclusive, in increments of ``step``.

    Rows where ``end < start`` are dropped. Long sequences are split into chunks and repartitioned before
    being exploded, which avoids huge arrays and task skew.
    """
    if step < 1:
        raise ValueError("step must be at least 1")
    chunk_span = step * _CHUNK_SIZE
    spark = df.sparkSession
    # An explicit count stops AQE from coalescing partitions that are only small until they are exploded.
    num_partitions = max(spark.sparkContext.defaultParallelism, 2)
    return (
        df.withColumns({"_first": start.cast("long"), "_last": end.cast("long")})
        .withColumn(
            "_first",
            F.expr(
                f"explode(if(_first <= _last, sequence(_first, _last, {chunk_span}L), NULL))"
            ),
        )
        .repartition(num_partitions)
        .withColumn(
            output_col,
            F.expr(
                f"explode(sequence(_first, _first + least(_last - _first, {chunk_span - 1}L), {step}L))"
            ),
        )
        .drop("_first", "_last")
    )
