"""Bucketed Parquet datasets, which can be joined on their bucket column without a shuffle."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.columns import quoted
from tallymill.sources.filesystem import Location

_BUCKET_BYTES = 2**27
_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: rows are hash-partitioned by ``column`` into ``count`` buckets, each sorted by that column.

    Spark stores bucketing metadata in the catalog rather than with the files. The catalog may be in-memory and
    empty in every new session, so a directory is registered as an external table only while it is written or opened.
    """

    column: str
    count: int

    @classmethod
    def for_size(cls, column: str, num_bytes: int) -> "Buckets":
        """Size each bucket for roughly one task. The count is a power of two so that Spark can coalesce buckets."""
        return cls(
            column,
            min(
                2 ** math.ceil(math.log2(num_bytes // _BUCKET_BYTES + 1)), _MAX_BUCKETS
            ),
        )

    def write(self, rows: DataFrame, path: str, options: Mapping[str, str]) -> None:
        """Write ``rows`` to a new directory, using a single task per bucket to avoid small files."""
        writer = rows.repartition(self.count, quoted(self.column)).write.options(
            **options
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer = writer.bucketBy(self.count, self.column).sortBy(self.column)
            writer.saveAsTable(
                table_name, "parquet", path=str(Location(rows.sparkSession, path))
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        column = quoted(self.column)
        escaped_path = (
            str(Location(spark, path)).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {self.count} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its files and DataFrames remain usable."""
    table_name = f"tallymill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
