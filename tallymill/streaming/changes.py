"""Apply a change data capture (CDC) stream of inserts, updates and deletes to a partitioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.change_batches import apply_batch
from tallymill.sources.partitioned_table import PartitionedTable
from tallymill.streaming.runner import SUPERSEDED_VERSIONS_TO_KEEP, start_stream


class ChangeFeed:
    """Applies a stream of change records, in the format `apply_batch` expects, to ``table`` exactly once.

    Micro-batches are applied in arrival order, and changes within one are sequenced by ``order``. The batch ID is
    committed atomically with the data, so a batch replayed after a restart is skipped. Batch IDs are tracked per
    streaming query ID, so they never collide with those of other streams or manually applied batches.
    """

    def __init__(self, table: PartitionedTable, folder: str, order: Sequence[str] = ()):
        self.table = table
        self.folder = folder
        self.order = order

    def start(
        self, changes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(changes_df, self._apply, self.folder, interval)

    def _apply(self, changes_df: DataFrame, batch_id: int) -> None:
        query_id = changes_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(
            self.table,
            changes_df,
            batch_id,
            order=self.order,
            feed=f"stream {query_id}",
        )
        self.table.remove_own_superseded(SUPERSEDED_VERSIONS_TO_KEEP)
