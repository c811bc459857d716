"""An archive of raw logs, partitioned by block range, that serves batches of requests using partition pruning.

A request is a row with the columns of `REQUEST_SCHEMA`; missing columns are treated as null.

- Range bounds are inclusive, a null bound is unbounded, and a reversed range matches nothing.
- Time bounds apply only when no block bound is given, and never match a log without a timestamp.
- ``address`` is the emitting contract, and ``topic`` the first topic, which identifies the event. ``account`` is the
  sender or receiver of a transfer. These filters are case-insensitive, and null matches any value.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.intervals import join_intervals
from tallymill.operators.joins import lookup
from tallymill.operators.pruning import prune_by_ranges
from tallymill.plans.ledger.balances import explode_transfer_sides
from tallymill.plans.ledger.blocks import receipts, summarise_transactions
from tallymill.plans.ledger.events import (
    LOG_KEY,
    extract_coin_and_nft_transfers,
    filter_logs,
)
from tallymill.sources.catalog import TABLES
from tallymill.sources.partitioned_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    as_integer,
    collect_partition_ids,
)
from tallymill.sources.scratch import materialize

BLOCKS_PER_PART = 50_000

LOG_SCHEMA = TABLES["chain_logs"].schema
RANGE_SCHEMA = "request_id bigint, from_block bigint, to_block bigint, from_time timestamp, to_time timestamp"
REQUEST_SCHEMA = f"{RANGE_SCHEMA}, address string, topic string, account string"

_BLOCK, _TIME = "block_number", "block_time"
_SORT_COLUMNS = [PARTITION_COLUMN, _BLOCK, "log_index", "transaction_hash"]


class LogArchive:
    """Deduplicated raw logs in a `PartitionedTable` that tracks each partition's min and max block and time.

    ``blocks_per_part`` takes effect on the first write and is fixed after that. Each log is stored with a
    ``hash_code``, an 8-byte hash of its transaction hash that is used for lookups.
    """

    def __init__(
        self, spark: SparkSession, path: str, blocks_per_part: int = BLOCKS_PER_PART
    ):
        if blocks_per_part < 1:
            raise ValueError("blocks_per_part must be at least 1")
        self.table = PartitionedTable(spark, path)
        self._blocks_per_part = blocks_per_part

    def add(self, logs: DataFrame) -> None:
        """Atomically insert the ``logs`` that are not yet archived, rewriting only the affected partitions."""
        schema = StructType.fromDDL(LOG_SCHEMA)
        hashed_logs = _with_hash_code(logs.select(*schema.names).to(schema))
        if not self.table.exists():
            self.table.create(
                hashed_logs.schema,
                f"{_BLOCK} div {self._blocks_per_part}",
                LOG_KEY,
                ranged=[_BLOCK, _TIME],
            )
        incoming = self.table.with_part(hashed_logs)
        partition_ids = collect_partition_ids(incoming)
        # A single sort deduplicates, spreads a skewed partition over many tasks, and lets readers skip row groups.
        merged = (
            self.table.read(partition_ids)
            .unionByName(incoming)
            .repartitionByRange(*_SORT_COLUMNS)
            .dropDuplicates(_SORT_COLUMNS)
        )
        self.table.replace_parts(
            partition_ids,
            merged.sortWithinPartitions(*_SORT_COLUMNS),
            self.table.last_batch() + 1,
        )

    def between(
        self, from_block: int | None = None, to_block: int | None = None
    ) -> DataFrame:
        """Return the logs in a block range, usable as input to any job that takes raw logs."""
        partition_ids = {
            partition_id
            for partition_id, (min_block, max_block) in self.table.extents(
                _BLOCK
            ).items()
            if (from_block is None or from_block <= max_block)
            and (to_block is None or min_block <= to_block)
        }
        return filter_logs(
            self.table.read(partition_ids), from_block=from_block, to_block=to_block
        ).drop(PARTITION_COLUMN, "hash_code")

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and log matching its range, ``address`` and ``topic``. Addresses are lowercased."""

        def normalise_join_keys(logs: DataFrame) -> DataFrame:
            return logs.withColumns(
                {"address": F.lower("address"), "topic": F.lower(F.get("topics", 0))}
            )

        return self._answers(requests, ["address", "topic"], normalise_join_keys).drop(
            "topic"
        )

    def receipts(self, requests: DataFrame) -> DataFrame:
        """Group the result of `lookup` by ``request_id`` and transaction, with the matching logs in a sorted array."""
        return receipts(self.lookup(requests), by=["request_id"])

    def receipts_by_hash(self, hashes: DataFrame) -> DataFrame:
        """Return a receipt for each distinct hash in a single-column DataFrame, skipping unknown and null hashes.

        Candidate blocks are found by hash code alone, and full logs are read only from those blocks' partitions.
        """
        requested_hashes = materialize(
            _with_hash_code(hashes.toDF("transaction_hash").distinct()), "hashes"
        )
        candidates = lookup(
            self.table.read().select("hash_code", _BLOCK),
            requested_hashes,
            ["hash_code"],
            "left_semi",
        )
        block_ranges = materialize(
            candidates.selectExpr(f"{_BLOCK} AS first", f"{_BLOCK} AS last").distinct(),
            "blocks",
        )
        return receipts(
            lookup(
                prune_by_ranges(self.table, _BLOCK, block_ranges),
                requested_hashes,
                ["transaction_hash"],
                "left_semi",
            )
        )

    def transactions(self, requests: DataFrame) -> DataFrame:
        """Return, per ``request_id``, the transactions in which its ``account`` sent or received coins or NFTs.

        Only transfers matching the request's range and ``address`` are included. Rows that share an id form a
        single request, within which transfers are deduplicated.
        """
        sides = self._answers(
            requests,
            ["address", "account"],
            lambda logs: explode_transfer_sides(extract_coin_and_nft_transfers(logs)),
        )
        return summarise_transactions(sides.distinct(), by=["request_id"])

    def _answers(
        self,
        requests: DataFrame,
        filter_columns: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join each ``request_id`` to its matching rows of ``transform(logs)``, which must have the ``filter_columns``.

        Requests with the same range column and the same non-null filter columns share one scan and one join.
        """
        ranges = materialize(self._as_ranges(requests, filter_columns), "requests")

        def join_request_group(range_column: str, join_keys: list[str]) -> DataFrame:
            request_group = ranges.where(
                (ranges.column == range_column)
                & (ranges.given == F.lit(join_keys).cast("array<string>"))
            )
            intervals = request_group.select("request_id", "first", "last", *join_keys)
            candidates = transform(
                prune_by_ranges(self.table, range_column, intervals).drop(
                    PARTITION_COLUMN, "hash_code"
                )
            )
            matched = join_intervals(
                candidates,
                intervals,
                as_integer(candidates, range_column),
                "first",
                "last",
                join_keys,
                "transaction_hash",
            )
            return matched.select("request_id", *candidates.columns)

        group_keys = ranges.select("column", "given").distinct().collect() or [
            (_BLOCK, [])
        ]
        return reduce(DataFrame.union, starmap(join_request_group, group_keys))

    def _as_ranges(
        self, requests: DataFrame, filter_columns: Sequence[str]
    ) -> DataFrame:
        """Convert each request to a range on one ``column``, clamped to the archive; ``given`` names its active filters."""

        def clamp_range(column: str, lower: Column, upper: Column) -> Column:
            bounds = [
                bound
                for extent in self.table.extents(column).values()
                for bound in extent
            ] or [0]
            lower = F.greatest(lower, F.lit(min(bounds)))
            upper = F.least(upper, F.lit(max(bounds)))
            return F.struct(
                F.lit(column).alias("column"), lower.alias("first"), upper.alias("last")
            )

        is_time_range = F.expr(
            "from_block IS NULL AND to_block IS NULL AND nvl(from_time, to_time) IS NOT NULL"
        )
        time_range = clamp_range(
            _TIME, F.unix_micros("from_time"), F.unix_micros("to_time")
        )
        block_range = clamp_range(_BLOCK, F.col("from_block"), F.col("to_block"))
        active_filters = F.array_compact(
            F.array(*(F.when(F.isnotnull(name), name) for name in filter_columns))
        )
        ranges = requests.to(StructType.fromDDL(REQUEST_SCHEMA)).select(
            "request_id",
            F.inline(F.array(F.when(is_time_range, time_range).otherwise(block_range))),
            *(F.lower(name).alias(name) for name in filter_columns),
            active_filters.alias("given"),
        )
        return ranges.where("first <= last")


def _with_hash_code(df: DataFrame) -> DataFrame:
    return df.withColumn("hash_code", F.xxhash64("transaction_hash"))
