"""Incrementally load transfers from the logs into a stored table, then refresh the token registry.

Every step is atomic and idempotent, so rerunning the job after a failure at any point produces the same
tables as an uninterrupted run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.changes import (
    get_max_id,
    find_rows_to_insert,
    update_from,
    with_sequential_ids,
)
from tallymill.operators.grouping import last_per_key
from tallymill.operators.joins import lookup
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.sizing import with_size_stats
from tallymill.plans.ledger.blocks import get_chain_head
from tallymill.plans.ledger.events import (
    LOG_KEY,
    filter_logs,
    extract_nft_transfers,
    word_to_long,
)
from tallymill.plans.ledger.metadata import TRAIT_COLUMNS, with_traits
from tallymill.plans.ledger.owners import (
    CHAIN_ORDER,
    TOKEN_KEY,
    TokenContract,
    get_current_owners,
    get_latest_reports,
    get_remote_owners,
)
from tallymill.sources.catalog import TABLES
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize
from tallymill.sources.stored_table import StoredTable

TRANSFER_KEY = ["contract", *LOG_KEY]

# Seeded transfers have a ``transfer_id``. The others have ``synced_to``, the end block of the scan that added them.
TRANSFER_SCHEMA = (
    "contract string, transaction_hash string, log_index int, event_name string, transaction_index int, "
    "block_number bigint, from_address string, to_address string, token_id bigint, synced_to bigint, "
    "transfer_id bigint"
)
# ``last_block`` is the block number of the token's latest transfer processed by a refresh.
REGISTRY_SCHEMA = f"{TABLES['token_registry'].schema}, last_block bigint"
_POSITION_SCHEMA = "contract string, position bigint"

# (contract, start block, end block), with both bounds inclusive.
_Scan = tuple[TokenContract, int, int]


class Ledger:
    """Manage the stored tables ``transfers``, ``registry``, ``positions`` and ``owner_changes`` under ``folder``.

    ``transfers`` and ``registry`` seed the tables with existing data; pass the same ones on every run.
    A contract without a checkpoint in ``positions`` is scanned from the block after ``start_position``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: Sequence[TokenContract],
        *,
        transfers: DataFrame | None = None,
        registry: DataFrame | None = None,
        start_position: int = -1,
    ):
        names = {c.name for c in contracts}
        addresses = {c.address.lower() for c in contracts}
        if not 0 < len(contracts) == len(names) == len(addresses):
            raise ValueError(
                "give at least one contract, each with its own name and address"
            )

        def open_table(
            name: str, schema: str, seed_df: DataFrame | None = None
        ) -> StoredTable:
            empty_df = create_literal_df(spark, [], schema)
            initial_df = empty_df if seed_df is None else seed_df.to(empty_df.schema)
            return StoredTable(spark, f"{folder}/{name}", initial_df)

        self.spark = spark
        self.contracts = contracts
        self.start_position = start_position
        self.transfers = open_table("transfers", TRANSFER_SCHEMA, transfers)
        self.registry = open_table("registry", REGISTRY_SCHEMA, registry)
        self.positions = open_table("positions", _POSITION_SCHEMA)
        self.owner_changes = StoredTable(spark, f"{folder}/owner_changes")

    def run(self, logs: DataFrame, reports: DataFrame) -> DataFrame:
        """Sync the transfers, refresh the registry and return the result of `refresh_tokens`."""
        self.sync_transfers(logs)
        return self.refresh_tokens(reports)

    def scan_positions(self) -> dict[str, int]:
        """Return each contract's checkpoint, the last block scanned for it."""
        saved_positions = dict(self.positions.read().collect())
        return {
            contract.name: self.start_position for contract in self.contracts
        } | saved_positions

    def sync_transfers(self, logs: DataFrame) -> None:
        """Append the transfers after each contract's checkpoint, and only then advance it to the chain head."""
        positions, chain_head = self.scan_positions(), get_chain_head(logs)
        lagging_contracts = [
            c
            for c in self.contracts
            if chain_head is not None and positions[c.name] < chain_head
        ]
        if not lagging_contracts:
            return
        self._store_missing(
            logs,
            [
                (contract, positions[contract.name] + 1, chain_head)
                for contract in lagging_contracts
            ],
        )
        positions |= {contract.name: chain_head for contract in lagging_contracts}
        self.positions.replace(
            create_literal_df(self.spark, positions.items(), _POSITION_SCHEMA).coalesce(
                1
            )
        )

    def rescan(
        self,
        logs: DataFrame,
        from_block: int | None = None,
        to_block: int | None = None,
    ) -> DataFrame:
        """Append and return the transfers that earlier scans missed in the inclusive block range.

        An omitted bound leaves the range open on that side. Blocks after a contract's checkpoint are left to
        `sync_transfers`, and checkpoints are not modified.
        """
        positions = self.scan_positions()
        start_block = -(2**63) if from_block is None else from_block
        end_blocks = (
            positions
            if to_block is None
            else {name: min(block, to_block) for name, block in positions.items()}
        )
        return self._store_missing(
            logs,
            [
                (contract, start_block, end_blocks[contract.name])
                for contract in self.contracts
            ],
        )

    def backfill(
        self,
        logs: DataFrame,
        reports: DataFrame,
        from_block: int | None = None,
        to_block: int | None = None,
    ) -> DataFrame:
        """Run `rescan` over the block range and refresh the registry.

        Returns every token with its ``previous_owner``, an ``is_new`` flag and the number of ``recovered``
        transfers. Duplicate tokens are deduplicated in the result, keeping the highest ``registry_id``.
        """
        previous_owners = self.registry.read().selectExpr(
            "registry_id", "lower(owner_address) AS previous_owner"
        )
        recovered_counts = (
            self.rescan(logs, from_block, to_block)
            .groupBy(*TOKEN_KEY)
            .agg(F.count("*").alias("recovered"))
        )
        tokens = last_per_key(self.refresh_tokens(reports), TOKEN_KEY, ["registry_id"])
        return (
            tokens.join(recovered_counts, TOKEN_KEY, "left")
            .join(previous_owners, "registry_id", "left")
            .fillna({"recovered": 0})
        )

    def refresh_tokens(self, reports: DataFrame, *, full: bool = False) -> DataFrame:
        """Update each token's owner from its latest transfer, and insert new tokens with their reported traits.

        Returns the updated registry, with ``is_new`` marking the inserted tokens. The registry records the last
        write to the transfers table that it has processed. Unless ``full`` is set, the next refresh for the same
        contracts is incremental: it recomputes only the tokens affected by later writes, each from its full
        transfer history, regardless of block number.
        """
        registry = self.registry.read()
        transfers = self.transfers.read()
        previous_state = self.registry.note() or {}
        current_state = {
            "contracts": repr(list(self.contracts)),
            "write": self.transfers.last_write(),
        }
        if (
            not full
            and "write" in previous_state
            and previous_state["contracts"] == current_state["contracts"]
        ):
            if (
                new_transfers := self.transfers.appended_after(previous_state["write"])
            ) is not None:
                affected_tokens = with_size_stats(
                    new_transfers.select(*TOKEN_KEY).distinct()
                )
                transfers = lookup(
                    transfers,
                    affected_tokens,
                    TOKEN_KEY,
                    "left_semi",
                    salt_by="transaction_hash",
                )
        owners = get_current_owners(
            transfers, self.contracts, [*CHAIN_ORDER, "transfer_id"]
        )
        owner_updates = owners.selectExpr(
            *TOKEN_KEY, "owner_address", "block_number AS last_block"
        )
        owner_updates = materialize(owner_updates, "owners")

        # Metadata is large, so filter the reports to new tokens before deduplicating and decoding them.
        new_tokens = owner_updates.join(registry, TOKEN_KEY, "left_anti")
        new_token_reports = lookup(
            reports,
            new_tokens.select(*TOKEN_KEY),
            TOKEN_KEY,
            "left_semi",
            salt_by="report_id",
        )
        token_uris = get_latest_reports(new_token_reports, "token_uri")
        max_id = get_max_id(registry, "registry_id")
        numbered_tokens = with_global_row_number(
            new_tokens, TOKEN_KEY, "registry_id", start=max_id + 1
        )
        inserts = numbered_tokens.join(with_traits(token_uris), TOKEN_KEY, "left")

        existing_tokens = registry.withColumn("owner_address", F.lower("owner_address"))
        tokens = update_from(existing_tokens, owner_updates, TOKEN_KEY).unionByName(
            inserts, allowMissingColumns=True
        )
        return self.registry.replace(tokens, note=current_state).withColumn(
            "is_new", F.col("registry_id") > max_id
        )

    def repair_from_reports(self, reports: DataFrame) -> DataFrame:
        """Reconcile the registry with the remote service's reports, logging owner changes in ``owner_changes``.

        If a contract's stored and reported token counts match, it is considered complete and only its
        owners are updated. Otherwise the reported tokens are upserted along with their traits.
        Returns the updated registry with each token's ``previous_owner`` and an ``owner_changed`` flag.
        """
        registry = self.registry.read()
        remote_struct = F.struct("remote_owner", *TRAIT_COLUMNS).alias("remote")
        remote_tokens = with_traits(
            get_remote_owners(reports, self.contracts, "token_uri")
        ).select(*TOKEN_KEY, remote_struct)
        remote_tokens = materialize(remote_tokens, "remote")
        count_deltas = registry.selectExpr("contract", "1 AS tokens").union(
            remote_tokens.selectExpr("contract", "-1")
        )
        completeness = with_size_stats(
            count_deltas.groupBy("contract").agg(
                F.expr("sum(tokens) = 0 AS is_complete")
            )
        )

        upserts = lookup(remote_tokens, completeness, ["contract"]).where(
            "NOT is_complete"
        )
        inserts = with_sequential_ids(
            upserts.join(registry, TOKEN_KEY, "left_anti"),
            registry,
            "registry_id",
            TOKEN_KEY,
        )
        existing_tokens = lookup(
            lookup(registry, remote_tokens, TOKEN_KEY), completeness, ["contract"]
        )
        owner_sql = "if(is_complete OR remote IS NOT NULL, remote.remote_owner, lower(owner_address))"
        column_updates = {
            "owner_address": F.expr(owner_sql),
            **{
                name: F.expr(
                    f"if(is_complete, {name}, coalesce(remote.{name}, {name}))"
                )
                for name in TRAIT_COLUMNS
            },
            "previous_owner": F.lower("owner_address"),
            "owner_changed": F.expr(
                f"{owner_sql} IS DISTINCT FROM lower(owner_address)"
            ),
        }
        tokens = existing_tokens.unionByName(
            inserts, allowMissingColumns=True
        ).withColumns(column_updates)
        tokens = materialize(tokens.drop("remote", "is_complete"), "tokens")

        # Write the change log first: a failure between the two writes may duplicate an entry, but never loses one.
        changes = tokens.where("owner_changed").select(
            *TOKEN_KEY, "previous_owner", "owner_address"
        )
        self.owner_changes.append(changes)
        self.registry.replace(tokens.select(*registry.columns))
        return tokens

    def _store_missing(self, logs: DataFrame, scans: Sequence[_Scan]) -> DataFrame:
        return self.transfers.append(
            find_rows_to_insert(
                self.transfers.read(),
                _extract_scanned_transfers(logs, scans),
                TRANSFER_KEY,
            )
        )


def _extract_scanned_transfers(logs: DataFrame, scans: Sequence[_Scan]) -> DataFrame:
    """Extract each contract's NFT transfers in its block range, dropping token IDs that overflow a bigint."""
    contracts, start_blocks, end_blocks = zip(*scans)
    addresses = [contract.address.lower() for contract in contracts]

    def lookup_by_address(values: Sequence) -> Column:
        return F.map_from_arrays(F.lit(addresses), F.lit(list(values)))[
            F.col("address")
        ]

    transfers = extract_nft_transfers(
        filter_logs(
            logs,
            contracts=addresses,
            from_block=min(start_blocks),
            to_block=max(end_blocks),
        )
    )
    return (
        transfers.where(
            F.col("block_number").between(
                lookup_by_address(start_blocks), lookup_by_address(end_blocks)
            )
        )
        .select(
            lookup_by_address([contract.name for contract in contracts]).alias(
                "contract"
            ),
            *LOG_KEY,
            F.lit("Transfer").alias("event_name"),
            "transaction_index",
            "block_number",
            "from_address",
            "to_address",
            word_to_long(F.col("token_word")).alias("token_id"),
            lookup_by_address(end_blocks).cast("long").alias("synced_to"),
            F.lit(None).cast("long").alias("transfer_id"),
        )
        .where("token_id IS NOT NULL")
    )
