"""Apply a user-defined Python function to a DataFrame, in Arrow batches on the executors."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_BATCH_ROWS = 1000


def map_rows(
    df: DataFrame,
    function: Callable[[dict], Mapping],
    schema: StructType | str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``function`` to each row as a dict. It must return a dict with the columns of ``schema``."""

    def transform(batch: pa.Table, arrow_schema: pa.Schema) -> pa.Table:
        return pa.Table.from_pylist(
            [function(row) for row in batch.to_pylist()], arrow_schema
        )

    return _map_arrow_tables(df, transform, schema, batch_rows)


def map_batches(
    df: DataFrame,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Apply ``function`` to pandas DataFrames of up to ``batch_rows`` rows. Its output must match ``schema``."""

    def transform(batch: pa.Table, arrow_schema: pa.Schema) -> pa.Table:
        pdf = batch.to_pandas(integer_object_nulls=True, use_threads=False)
        return pa.Table.from_pandas(
            function(pdf), arrow_schema, preserve_index=False, nthreads=1
        )

    return _map_arrow_tables(df, transform, schema, batch_rows)


def _map_arrow_tables(
    df: DataFrame, transform: Callable, schema: StructType | str, batch_rows: int
) -> DataFrame:
    if batch_rows < 1:
        raise ValueError("batch_rows must be at least 1")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_rows):
            yield from transform(batch, arrow_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def rebatch(batches: Iterable[pa.RecordBatch], batch_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_rows`` rows; only the last may be shorter."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            head = batch[: batch_rows - buffered_rows]
            batch = batch[batch_rows - buffered_rows :]
            buffer.append(head)
            buffered_rows += head.num_rows
            if buffered_rows == batch_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
