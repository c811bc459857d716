"""Predefined queries over ``chain_logs``, ``token_transfers``, ``token_registry`` and ``token_reports``."""

import json
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.json_paths import text_if_type, with_values
from tallymill.functions.wide_integers import uint256_to_string
from tallymill.operators.paging import build_page_records, paginate
from tallymill.operators.sizing import repartition_small_input
from tallymill.plans.ledger import balances, blocks, events, layouts, owners
from tallymill.plans.ledger.archive import LogArchive
from tallymill.plans.ledger.events import LOG_KEY
from tallymill.plans.ledger.metadata import TRAIT_COLUMNS, with_metadata
from tallymill.plans.ledger.owners import TOKEN_KEY, TokenContract
from tallymill.plans.ledger.sync import Ledger
from tallymill.sources.catalog import read_table
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

# The game's two NFT contracts with their marketplace, escrow and company wallet addresses.
CONTRACTS = (
    TokenContract(
        "hull",
        "0x" + "a2" * 20,
        ["0x" + byte * 20 for byte in ("b0", "b5", "b6", "a2")],
    ),
    TokenContract(
        "ship",
        "0x" + "a1" * 20,
        ["0x" + byte * 20 for byte in ("b0", "b1", "b2", "b3", "b4")],
    ),
)
SCANNED_TO_BLOCK = 4_200_000


def _open_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    with_registry: bool = True,
    position: int = SCANNED_TO_BLOCK,
) -> Ledger:
    """Create a ledger in scratch storage, seeded from the source tables without modifying them."""
    return Ledger(
        spark,
        new_scratch_path(spark, "ledger"),
        CONTRACTS,
        transfers=read_table(spark, data_dir, "token_transfers"),
        registry=(
            read_table(spark, data_dir, "token_registry") if with_registry else None
        ),
        start_position=position,
    )


def transfer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored ship and hull transfers to the chain head and flag the inserted rows."""
    ledger = _open_ledger(spark, data_dir, with_registry=False)
    ledger.sync_transfers(read_table(spark, data_dir, "chain_logs"))
    normalized_addresses = {
        "from_address": F.lower("from_address"),
        "to_address": F.lower("to_address"),
    }
    transfers = ledger.transfers.read().withColumns(
        {**normalized_addresses, "is_new": F.isnotnull("synced_to")}
    )
    return transfers.drop("synced_to", "transfer_id")


def token_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the registry from the stored transfers: update all owners and insert new tokens."""
    tokens = _open_ledger(spark, data_dir).refresh_tokens(
        read_table(spark, data_dir, "token_reports")
    )
    return tokens.select(
        *TOKEN_KEY, "owner_address", *TRAIT_COLUMNS, "status", "is_new"
    )


def token_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ledger job for hulls and ships: sync the transfers, then refresh the registry."""
    logs = read_table(spark, data_dir, "chain_logs")
    reports = read_table(spark, data_dir, "token_reports")
    tokens = _open_ledger(spark, data_dir).run(logs, reports)
    return tokens.select(
        *TOKEN_KEY, "owner_address", *TRAIT_COLUMNS, "last_block", "is_new"
    )


def token_ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing transfers into a refreshed ledger synced to block 4,250,000, then refresh it again."""
    ledger = _open_ledger(spark, data_dir, position=4_250_000)
    reports = read_table(spark, data_dir, "token_reports")
    ledger.refresh_tokens(reports)
    tokens = ledger.backfill(read_table(spark, data_dir, "chain_logs"), reports)
    return tokens.select(
        *TOKEN_KEY, "owner_address", "previous_owner", "is_new", "recovered"
    )


def token_remote_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the registry from the remote service's latest reports, logging every owner mismatch."""
    registry = read_table(spark, data_dir, "token_registry")
    ledger = Ledger(
        spark, new_scratch_path(spark, "ledger"), CONTRACTS, registry=registry
    )
    tokens = ledger.repair_from_reports(read_table(spark, data_dir, "token_reports"))
    return tokens.select(
        *TOKEN_KEY, "owner_address", *TRAIT_COLUMNS, "previous_owner", "owner_changed"
    )


def token_owner_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tokens whose owner differs between the registry and the remote service, or that are missing from one."""
    registry = read_table(spark, data_dir, "token_registry")
    reports = read_table(spark, data_dir, "token_reports")
    return owners.reconcile_owners(registry, reports, CONTRACTS)


def token_current_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each token's latest transfer and owner, attributing marketplace and escrow holdings to the depositor."""
    return owners.get_current_owners(
        read_table(spark, data_dir, "token_transfers"), CONTRACTS
    )


def holder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each holder's tokens in one row per contract; use `holder_inventory_pages` for very large holdings."""
    return (
        owners.get_held_tokens(
            read_table(spark, data_dir, "token_transfers"), CONTRACTS
        )
        .groupBy("contract", "owner_address")
        .agg(
            F.count("*").alias("balance"),
            F.sort_array(F.collect_list("token_id")).alias("token_ids"),
        )
    )


def holder_inventory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each holder's tokens in pages of 100 to keep the record size bounded."""
    holder_key = ["contract", "owner_address"]
    page_size = 100
    tokens = owners.get_held_tokens(
        read_table(spark, data_dir, "token_transfers"), CONTRACTS
    )
    return build_page_records(
        paginate(tokens, holder_key, ["token_id"], page_size),
        holder_key,
        F.col("token_id"),
        page_size,
    )


def token_supply_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count minted, burned and circulating tokens and their holders for every NFT contract in the logs."""
    return balances.compute_nft_supply(read_table(spark, data_dir, "chain_logs"))


def token_metadata_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report's metadata URI, including the text elements of the embedded image."""
    return with_metadata(
        repartition_small_input(read_table(spark, data_dir, "token_reports")).select(
            "report_id", "token_uri"
        )
    )


def token_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens whose latest reported name contains a search term (case-insensitive)."""
    terms = F.lit(["amber", "drift", "élan", "星海"])
    name = text_if_type(F.col("members.name"), "string")
    return (
        owners.get_latest_reports(
            read_table(spark, data_dir, "token_reports"), "payload"
        )
        .transform(with_values, "members", "payload", {"name": ["name"]})
        .select(*TOKEN_KEY, name.alias("token_name"))
        .select(F.explode(terms).alias("term"), *TOKEN_KEY, "token_name")
        .where("contains(lower(token_name), term)")
    )


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the logs of all contracts into named events, including arrays, strings and 256-bit integers."""
    return events.decode_logs(
        repartition_small_input(read_table(spark, data_dir, "chain_logs")),
        layouts.KNOWN_EVENTS,
    )


def log_abi_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logs using an ABI with signed, byte, tuple and hashed arguments, logging its one unsupported event."""
    abi = json.loads(
        (resources.files(__package__) / "sample.abi.json").read_text(encoding="utf-8")
    )
    return events.decode_arguments(
        repartition_small_input(read_table(spark, data_dir, "chain_logs")),
        layouts.layouts_from_abi(abi),
    )


def account_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every NFT and multi-token that each account holds, across all contracts."""
    return balances.compute_holdings(read_table(spark, data_dir, "chain_logs"))


def token_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each token's transfers in order, flagging gaps where the sender is not the previous recipient."""
    return owners.audit_transfer_history(read_table(spark, data_dir, "token_transfers"))


def contract_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each contract as a coin, NFT or multi-token based on its transfer events."""
    standards = {
        layouts.COIN_TRANSFER: "coin",
        layouts.NFT_TRANSFER: "nft",
        layouts.TRANSFER_SINGLE: "multi_token",
        layouts.TRANSFER_BATCH: "multi_token",
    }
    standard = F.coalesce(
        *(F.when(events.has_shape(layout), name) for layout, name in standards.items())
    )
    return (
        events.filter_logs_by_layout(
            read_table(spark, data_dir, "chain_logs"), *standards
        )
        .groupBy(F.lower("address").alias("address"), standard.alias("standard"))
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def fungible_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every account's exact balance of every coin from the transfer logs."""
    transfers = (
        events.extract_coin_transfers(read_table(spark, data_dir, "chain_logs"))
        .drop("block_number")
        .distinct()
    )
    count_exprs = F.expr("count_if(sign > 0) AS transfers_in"), F.expr(
        "count_if(sign < 0) AS transfers_out"
    )
    net_balances = balances.compute_net_balances(transfers, ["address"], *count_exprs)
    return net_balances.select(
        "address", "account", "balance", "transfers_in", "transfers_out"
    )


def multi_token_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten single and batch multi-token transfers into one row per transferred token."""
    return events.extract_multi_token_items(
        read_table(spark, data_dir, "chain_logs")
    ).select(
        *LOG_KEY,
        "item_index",
        "block_number",
        "address",
        "operator",
        "from_address",
        "to_address",
        uint256_to_string(F.col("token_word")).alias("token_id"),
        uint256_to_string(F.col("value_word")).alias("amount"),
    )


def multi_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's balance of every multi-token."""
    return balances.compute_multi_token_holdings(
        read_table(spark, data_dir, "chain_logs")
    )


def multi_token_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct holders per multi-token ID and per collection; collection totals have a null ID."""
    holdings = balances.compute_multi_token_holdings(
        read_table(spark, data_dir, "chain_logs")
    )
    grouped = holdings.groupingSets(
        [["address", "token_id"], ["address"]], "address", "token_id"
    )
    return grouped.agg(F.count_distinct("account").alias("holder_count"))


def address_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account's coin and NFT transactions from 25 April to 14 May 2024."""
    time_range = {
        "since": datetime(2024, 4, 25, tzinfo=UTC),
        "before": datetime(2024, 5, 15, tzinfo=UTC),
    }
    return blocks.get_account_transactions(
        read_table(spark, data_dir, "chain_logs"), **time_range
    )


def transaction_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a receipt with nested logs for every transaction in blocks 4,200,000 to 4,899,999."""
    return blocks.receipts(
        read_table(spark, data_dir, "chain_logs"),
        from_block=4_200_000,
        to_block=4_899_999,
    )


def transaction_hash_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs, then look up the receipt for each stored transfer by transaction hash."""
    archive = LogArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "chain_logs"))
    return archive.receipts_by_hash(
        read_table(spark, data_dir, "token_transfers").select("transaction_hash")
    )


def date_to_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest block as of each report's fetch time."""
    fetch_times = read_table(spark, data_dir, "token_reports").select(
        "report_id", "fetched_at"
    )
    report_blocks = blocks.with_current_block(
        fetch_times, read_table(spark, data_dir, "chain_logs"), "fetched_at"
    )
    return report_blocks.select("report_id", "fetched_at", "block_number", "block_time")


def scan_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each contract's initial scan position and plan its scan in ranges of 2,000 blocks."""
    logs = read_table(spark, data_dir, "chain_logs")
    positions = create_scratch_table(spark, "positions").replace(
        blocks.get_initial_scan_positions(logs)
    )
    return blocks.plan_scan_ranges(logs, positions)


def block_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each block, then roll up the summaries into groups of ten consecutive blocks."""
    return blocks.summarise_block_runs(
        read_table(spark, data_dir, "chain_logs"), blocks_per_run=10
    )
