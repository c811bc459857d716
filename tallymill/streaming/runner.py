"""Shared streaming utilities: a Parquet file source, a query launcher and an upsert sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymill.operators.grouping import last_per_key
from tallymill.session import LARGE_STATE_CONFIG, defaults
from tallymill.sources.catalog import TABLES
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import short_lived_scratch
from tallymill.sources.stored_table import StoredTable

# Streaming tables compact appends in groups of eight and retain superseded versions so in-flight readers can finish.
_COMPACTION_INTERVAL = 8
SUPERSEDED_VERSIONS_TO_KEEP = 100


def open_stream_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> StoredTable:
    """Open a `StoredTable` with compaction and retention enabled, to keep reads fast and overhead bounded."""
    return StoredTable(
        spark,
        path,
        initial,
        merge_every=_COMPACTION_INTERVAL,
        keep_superseded=SUPERSEDED_VERSIONS_TO_KEEP,
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_or_schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, using an explicit schema or that of a named catalog table."""
    schema = (
        TABLES[table_or_schema].schema
        if isinstance(table_or_schema, str)
        else table_or_schema
    )
    # By default, Spark ignores files that are more than a week older than the newest file.
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. ``"30 seconds"``), or if None, catches up and stops.

    An interrupted micro-batch is replayed on restart, so ``handle_batch`` must be idempotent.
    Any scratch data it writes is deleted when it returns.
    """

    def handle_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch_with_cleanup)
        .trigger(**trigger)
    )
    with defaults(stream_df.sparkSession, LARGE_STATE_CONFIG):
        return writer.option("checkpointLocation", f"{job_dir}/progress").start()


class KeyedTable:
    """A merge-on-read table for streaming upserts, whose write cost scales with batch size rather than table size.

    Rows are appended with their batch ID, and `read` returns the latest row per key. Every ``compact_after``
    batches, compaction drops superseded rows. Replaying a batch appends the same rows, so upserts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 50,
    ):
        empty_df = create_literal_df(spark, [], f"{schema}, batch_id bigint")
        self._table = StoredTable(
            spark, path, empty_df, keep_superseded=SUPERSEDED_VERSIONS_TO_KEEP
        )
        self._schema = empty_df.schema
        self._keys = keys
        self._compact_after = compact_after

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert ``changes_df``, which must have at most one row per key. Extra columns are dropped."""
        self._table.append(
            changes_df.withColumn("batch_id", F.lit(batch_id)).to(self._schema)
        )
        if len(self._table.live_versions()) > self._compact_after:
            self._table.replace(self._latest())

    def read(self) -> DataFrame:
        return self._latest().drop("batch_id")

    def _latest(self) -> DataFrame:
        return last_per_key(self._table.read(), self._keys, ["batch_id"])
