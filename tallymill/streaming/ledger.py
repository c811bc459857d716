"""Incrementally update transfers, owners and balances as files arrive.

Logs can be duplicated or arrive arbitrarily late, so these jobs use no watermark and never drop late data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.wide_integers import uint256_to_string
from tallymill.operators.changes import find_rows_to_insert
from tallymill.plans.ledger.balances import compute_net_balances
from tallymill.plans.ledger.events import (
    LOG_KEY,
    extract_coin_transfers,
    extract_nft_transfers,
)
from tallymill.plans.ledger.owners import TOKEN_KEY, TokenContract, get_current_owners
from tallymill.sources.literals import create_literal_df
from tallymill.streaming.runner import KeyedTable, start_stream, open_stream_table


class TransferIngest:
    """Writes each NFT transfer in a log stream to ``table`` exactly once.

    Batches are deduplicated against the table itself, which avoids unbounded streaming state. Duplicate logs
    have the same block number, so only existing rows within the batch's block range need to be checked.
    """

    SCHEMA = (
        "transaction_hash string, log_index int, block_number bigint, transaction_index int, address string, "
        "from_address string, to_address string, token_id string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = open_stream_table(
            spark, f"{folder}/transfers", create_literal_df(spark, [], self.SCHEMA)
        )

    def start(self, logs_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(logs_df, self.ingest, self.folder, interval)

    def ingest(self, logs_df: DataFrame, batch_id: int) -> None:
        min_block, max_block = logs_df.agg(
            F.min("block_number"), F.max("block_number")
        ).first()
        existing_df = self.table.read()
        transfers_df = extract_nft_transfers(logs_df).withColumn(
            "token_id", uint256_to_string(F.col("token_word"))
        )
        in_range_df = existing_df.where(
            F.col("block_number").between(min_block, max_block)
        )
        self.table.append(
            find_rows_to_insert(
                in_range_df, transfers_df.select(*existing_df.columns), LOG_KEY
            )
        )


class OwnerTracker:
    """Maintains each token's current owner in ``table``. The streaming state holds the latest transfer per token."""

    SCHEMA = "contract string, token_id bigint, owner_address string, block_number bigint, log_index int"

    def __init__(
        self, spark: SparkSession, folder: str, contracts: Sequence[TokenContract]
    ):
        self.folder = folder
        self.contracts = contracts
        self.table = KeyedTable(spark, f"{folder}/owners", self.SCHEMA, TOKEN_KEY)

    def start(
        self, transfers_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        owners_df = get_current_owners(transfers_df, self.contracts)
        return start_stream(owners_df, self.table.upsert, self.folder, interval)


class BalanceTracker:
    """Maintains each account's coin balances in ``table``.

    The disk-backed state store holds the log keys for deduplication and the running totals. Totals are
    upserted rather than deltas, so replaying a batch cannot double count.
    """

    SCHEMA = "address string, account string, balance string, last_block bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/balances", self.SCHEMA, ["address", "account"]
        )

    def start(self, logs_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        transfers_df = extract_coin_transfers(logs_df).dropDuplicates(LOG_KEY)
        balances_df = compute_net_balances(
            transfers_df, ["address"], F.max("block_number").alias("last_block")
        )
        return start_stream(balances_df, self.table.upsert, self.folder, interval)
