"""Compute account balances and holdings from logs, with exact arithmetic for 256-bit amounts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.functions.wide_integers import (
    WORD_LIMBS,
    signed_limbs_to_string,
    word_to_limbs,
    uint256_to_string,
)
from tallymill.operators.grouping import with_group_aggregates
from tallymill.plans.ledger.events import (
    ZERO_ADDRESS,
    filter_logs,
    extract_multi_token_items,
    extract_nft_transfers,
)
from tallymill.plans.ledger.owners import CHAIN_ORDER
from tallymill.sources.scratch import materialize

_LIMB_COLUMNS = [f"_limb{index}" for index in range(WORD_LIMBS)]


def explode_transfer_sides(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into two rows: the receiving ``account`` with ``sign`` 1, and the sender with -1."""
    return transfers.selectExpr(
        "*", "stack(2, to_address, 1, from_address, -1) AS (account, sign)"
    )


def compute_net_balances(
    transfers: DataFrame, asset_columns: list[str], *aggregates: Column
) -> DataFrame:
    """Compute received minus sent per asset and account as a string ``balance``, plus any extra ``aggregates``.

    ``transfers`` must be deduplicated and have a ``value_word`` column. It may be a streaming DataFrame.
    """
    entries = explode_transfer_sides(
        transfers.withColumns(dict(zip(_LIMB_COLUMNS, word_to_limbs("value_word"))))
    )
    limb_sums = (F.expr(f"sum(sign * {limb}) AS {limb}") for limb in _LIMB_COLUMNS)
    totals = entries.groupBy(*asset_columns, "account").agg(*limb_sums, *aggregates)
    return with_computed(totals, "balance", signed_limbs_to_string(_LIMB_COLUMNS)).drop(
        *_LIMB_COLUMNS
    )


def compute_holdings(
    logs: DataFrame,
    accounts: Collection[str] | None = None,
    contracts: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per account and NFT or multi-token held, optionally filtered by ``accounts`` and ``contracts``.

    ``last_block`` is the block in which the account last sent or received the token, and ``account_tokens`` is the
    account's row count. Marketplaces count as holders, and the zero address is excluded.
    """
    logs = filter_logs(logs, contracts=contracts)
    token_key = ["address", "token_word"]
    last_block = F.max("block_number").alias("last_block")
    latest_receiver = F.max_by("to_address", F.struct(*CHAIN_ORDER)).alias("account")
    nfts = (
        extract_nft_transfers(logs)
        .groupBy(*token_key)
        .agg(latest_receiver, last_block, F.lit("1").alias("balance"))
    )
    multi_tokens = compute_net_balances(
        extract_multi_token_items(logs), token_key, last_block
    ).where(F.col("balance").rlike("^[1-9]"))
    holdings = nfts.withColumn("kind", F.lit("nft")).unionByName(
        multi_tokens.withColumn("kind", F.lit("multi"))
    )
    holdings = holdings.where(F.col("account") != ZERO_ADDRESS)
    if accounts is not None:
        holdings = holdings.where(
            F.col("account").isin([account.lower() for account in accounts])
        )
    token_id = uint256_to_string(F.col("token_word")).alias("token_id")
    holdings = materialize(
        holdings.select(
            "account", "address", "kind", token_id, "balance", "last_block"
        ),
        "holdings",
    )
    aggregates = {"account_tokens": F.count("*")}
    return with_group_aggregates(
        holdings, ["account"], aggregates, salt_by=F.struct("address", "token_id")
    )


def compute_multi_token_holdings(logs: DataFrame) -> DataFrame:
    """Return the positive balances per account and multi-token id."""
    balances = compute_net_balances(
        extract_multi_token_items(logs), ["address", "token_word"]
    )
    holdings = balances.where(
        (F.col("account") != ZERO_ADDRESS) & F.col("balance").rlike("^[1-9]")
    )
    return holdings.select(
        "address",
        "account",
        uint256_to_string(F.col("token_word")).alias("token_id"),
        "balance",
    )


def compute_nft_supply(logs: DataFrame) -> DataFrame:
    """Count each NFT contract's minted, burnt and circulating tokens and its holders, including marketplaces."""
    # Duplicate logs affect neither aggregate, so there is no need to deduplicate first.
    tokens = (
        extract_nft_transfers(logs)
        .groupBy("address", "token_word")
        .agg(
            F.max_by(
                "to_address", F.struct("block_number", "log_index", "transaction_hash")
            ).alias("holder"),
            F.bool_or(F.col("from_address") == ZERO_ADDRESS).alias("was_minted"),
        )
    )
    is_circulating = F.col("holder") != ZERO_ADDRESS
    return tokens.groupBy("address").agg(
        F.count("*").alias("tokens_seen"),
        F.count_if("was_minted").alias("minted"),
        F.count_if(~is_circulating).alias("burnt"),
        F.count_if(is_circulating).alias("supply"),
        F.count_distinct(F.when(is_circulating, F.col("holder"))).alias("holder_count"),
    )
