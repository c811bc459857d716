"""Publish each chain's live status on every trigger from a stream of stakes."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.stakes.status import (
    GROUP_COLUMNS,
    PERIOD_COLUMNS,
    count_stakes,
    compute_status_at_ticks,
    status_messages,
)
from tallymill.streaming.runner import KeyedTable, start_stream, open_stream_table

_COUNT_SCHEMA = "chain_id int, stake_name string, class_field string, start_time bigint, end_time bigint, named bigint"


class StatusPublisher:
    """Appends one JSON message per chain and trigger to ``messages``, and stores the latest status in ``status``.

    The stream only aggregates stake counts by group and period, so triggers never rescan the stakes and a late
    stake simply increments its count. ``clock`` returns the current time in epoch seconds. Delivery is
    at-least-once: a restart may republish messages, so deduplicate on ``batch_id`` and ``chain_id``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, clock: Callable[[], float] = time.time
    ):
        self.folder = folder
        self.clock = clock
        self.counts = KeyedTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, [*GROUP_COLUMNS, *PERIOD_COLUMNS]
        )
        self.status = open_stream_table(spark, f"{folder}/status")
        self.messages = open_stream_table(spark, f"{folder}/messages")

    def start(
        self, stakes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if interval:
            # The quota grows over time even without new stakes. Heartbeat rows have a null chain_id,
            # so they trigger a micro-batch without being counted.
            rate_df = (
                stakes_df.sparkSession.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
            )
            heartbeat_df = rate_df.selectExpr("int(NULL) AS chain_id")
            stakes_df = stakes_df.unionByName(heartbeat_df, allowMissingColumns=True)
        return start_stream(count_stakes(stakes_df), self._tick, self.folder, interval)

    def _tick(self, updated_counts_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(updated_counts_df, batch_id)
        status_df = self.status.replace(
            compute_status_at_ticks(self.counts.read(), int(self.clock()))
        )
        self.messages.append(
            status_messages(status_df).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
        )
