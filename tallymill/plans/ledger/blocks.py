"""Aggregate logs by transaction, block and block range."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import has_hot_key, lookup
from tallymill.operators.ordering import as_of_join
from tallymill.operators.sequences import explode_sequence
from tallymill.operators.sizing import get_shuffle_partitions
from tallymill.plans.ledger.balances import explode_transfer_sides
from tallymill.plans.ledger.events import (
    LOG_KEY,
    ZERO_ADDRESS,
    extract_coin_and_nft_transfers,
    filter_logs,
)

BLOCKS_PER_SCAN = 2000


def get_chain_head(logs: DataFrame) -> int | None:
    return logs.agg(F.max("block_number")).first()[0]


def receipts(logs: DataFrame, by: Sequence[str] = (), **filters) -> DataFrame:
    """Collect logs into a sorted array per transaction and ``by`` columns. The block gas limit bounds its size."""
    log_struct = F.struct(
        "log_index", F.lower("address").alias("address"), "topics", "log_data"
    )
    return (
        filter_logs(logs, **filters)
        .groupBy(*by, "block_number", "transaction_hash")
        .agg(
            F.min("transaction_index").alias("transaction_index"),
            F.sort_array(F.collect_set(log_struct)).alias("logs"),
        )
        .selectExpr(
            *by,
            "block_number",
            "transaction_hash",
            "transaction_index",
            "bigint(size(logs)) AS log_count",
            "logs",
        )
    )


def get_account_transactions(
    logs: DataFrame, accounts: Collection[str] | None = None, **filters
) -> DataFrame:
    """Return the transactions in which each account sent or received coins or NFTs.

    ``filters`` are the block or time ranges of `filter_logs`; ``accounts`` limits the result to those accounts.
    """
    logs = filter_logs(logs, **filters)
    transfers = extract_coin_and_nft_transfers(logs)
    # A window would sort all logs of a hot transaction hash in one task, whereas aggregation distributes them.
    by_sorting = not has_hot_key(logs, ["transaction_hash"])
    if not by_sorting:
        transfers = transfers.distinct()
    elif accounts is None:
        # Shuffle each transfer once, before exploding it. The row count then doubles, so use twice the partitions.
        transfers = transfers.repartition(
            2 * get_shuffle_partitions(logs.sparkSession), "transaction_hash"
        )
    sides = explode_transfer_sides(transfers)
    if accounts is not None:
        sides = sides.where(
            F.col("account").isin([account.lower() for account in accounts])
        )
    return summarise_transactions(sides, by_sorting=by_sorting)


def summarise_transactions(
    sides: DataFrame, by: Sequence[str] = (), by_sorting: bool = False
) -> DataFrame:
    """Aggregate `explode_transfer_sides` output by ``by``, account and transaction, excluding the zero address.

    ``sides`` must be deduplicated unless ``by_sorting`` is set. That mode uses a window sort to make duplicates and
    each contract's logs adjacent, so it needs at most one shuffle. Use it when every transaction fits in one task.
    """
    group_keys = [*by, "account", "transaction_hash"]
    account_sides = sides.where(F.col("account") != ZERO_ADDRESS)
    aggregates = {
        "block_number": F.min("block_number"),
        "block_time": F.min("block_time"),
        "sent": F.expr("count_if(sign < 0)"),
        "received": F.expr("count_if(sign > 0)"),
    }
    if not by_sorting:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return account_sides.groupBy(*group_keys).agg(
            *agg_exprs, F.count_distinct("address").alias("contracts")
        )

    group_window = Window.partitionBy(*group_keys)
    ordered_window = group_window.orderBy(
        "address", "log_index", "sign", "other_party", "block_number", "block_time"
    )
    distinct_sides = (
        account_sides.withColumn(
            "other_party", F.expr("if(sign < 0, to_address, from_address)")
        )
        .select(
            "*",
            F.row_number().over(ordered_window).alias("place"),
            F.rank().over(ordered_window).alias("first_copy"),
            F.lag("address").over(ordered_window).alias("previous_address"),
        )
        .where("place = first_copy")
    )
    summaries = distinct_sides.select(
        *group_keys,
        "place",
        *(
            aggregate.over(group_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
        F.expr("count_if(address IS DISTINCT FROM previous_address)")
        .over(group_window)
        .alias("contracts"),
    )
    return summaries.where("place = 1").drop("place")


def with_current_block(rows: DataFrame, logs: DataFrame, at: str) -> DataFrame:
    """Add the ``block_time`` and ``block_number`` of the latest block at or before the timestamp in ``at``."""
    return as_of_join(rows, logs.select("block_time", "block_number"), at, "block_time")


def get_initial_scan_positions(logs: DataFrame) -> DataFrame:
    """Return each contract's initial scan position: the block before its first log."""
    return logs.groupBy(F.lower("address").alias("address")).agg(
        (F.min("block_number") - 1).alias("position")
    )


def plan_scan_ranges(
    logs: DataFrame, positions: DataFrame, step: int = BLOCKS_PER_SCAN
) -> DataFrame:
    """Split the blocks after each contract's position, up to the chain head, into ranges and count their logs."""
    chain_head = F.lit(get_chain_head(logs)).cast("long")
    scan_ranges = explode_sequence(
        positions, F.col("position") + 1, chain_head, "from_block", step
    )
    log_keys = logs.select(
        *LOG_KEY, F.lower("address").alias("address"), "block_number"
    )
    matched_logs = (
        lookup(log_keys, positions, ["address"], "inner", salt_by="transaction_hash")
        .where("block_number > position")
        .selectExpr(
            *LOG_KEY,
            "address",
            f"block_number - (block_number - position - 1) % {step} AS from_block",
        )
        .distinct()
        .selectExpr("address", "from_block", "1 AS logs")
    )
    return (
        matched_logs.unionByName(
            scan_ranges.selectExpr("address", "from_block", "0 AS logs")
        )
        .groupBy("address", "from_block")
        .agg(
            F.least(F.col("from_block") + (step - 1), chain_head).alias("to_block"),
            F.sum("logs").alias("log_count"),
        )
    )


def summarise_blocks(logs: DataFrame) -> DataFrame:
    """Count the transactions and distinct logs in each block.

    Transaction hashes are shuffled once, to find the first row of each transaction and the first occurrence of each
    log. After that only counts are shuffled. Partitioning by transaction spreads a large block across tasks.
    """
    log_keys = logs.select(*LOG_KEY, "block_number")
    transaction_key = ["block_number", "transaction_hash"]
    if has_hot_key(log_keys, transaction_key):
        # A window would sort the entire hot transaction in one task, whereas aggregation distributes it.
        counts = F.count_distinct("transaction_hash").alias("transactions"), F.count(
            "*"
        ).alias("logs")
        return log_keys.distinct().groupBy("block_number").agg(*counts)

    ordered_window = Window.partitionBy(*transaction_key).orderBy("log_index")
    return (
        # Each task holds its sorted rows and its partial counts at the same time, so use twice the partitions.
        log_keys.repartition(
            2 * get_shuffle_partitions(logs.sparkSession), *transaction_key
        )
        .withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "first_copy": F.rank().over(ordered_window),
            }
        )
        .groupBy("block_number")
        .agg(
            F.expr(
                "count_if(place = 1 AND transaction_hash IS NOT NULL) AS transactions"
            ),
            F.expr("count_if(place = first_copy) AS logs"),
        )
    )


def summarise_block_runs(logs: DataFrame, blocks_per_run: int) -> DataFrame:
    """Roll up the block summaries into ranges of ``blocks_per_run`` blocks, starting at the first block."""
    min_block = F.lit(logs.agg(F.min("block_number")).first()[0])
    first_block = (
        F.col("block_number") - (F.col("block_number") - min_block) % blocks_per_run
    )
    return (
        summarise_blocks(logs)
        .groupBy(first_block.alias("first_block"))
        .agg(
            F.count("*").alias("blocks"),
            F.sum("transactions").alias("transactions"),
            F.sum("logs").alias("logs"),
            F.expr(
                "min_by(block_number, struct(-logs, block_number)) AS busiest_block"
            ),
        )
    )
