"""Resolve token ownership. A token held by a marketplace or in escrow still belongs to its depositor."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of
from tallymill.operators.grouping import last_per_key
from tallymill.operators.ordering import with_group_row_number
from tallymill.plans.ledger.events import ZERO_ADDRESS

TOKEN_KEY = ["contract", "token_id"]
CHAIN_ORDER = ["block_number", "log_index", "transaction_hash"]
REPORT_ORDER = ["fetched_at", "report_id"]


@dataclass(frozen=True)
class TokenContract:
    """An NFT contract, with the ``name`` used in tables and its ``internal`` marketplace and escrow addresses."""

    name: str
    address: str
    internal: Sequence[str] = ()


def resolve_owner(
    holder: Column, sender: Column, contracts: Sequence[TokenContract]
) -> Column:
    """Return the lowercase owner: ``sender`` for an external deposit to an internal ``holder``, else ``holder``."""
    holder, sender = F.lower(holder), F.lower(sender)

    def is_in_custody(contract: TokenContract) -> Column:
        internal_addresses = [address.lower() for address in contract.internal]
        return (
            (F.col("contract") == contract.name)
            & holder.isin(internal_addresses)
            & ~sender.isin(*internal_addresses, ZERO_ADDRESS)
        )

    return F.when(any_of(map(is_in_custody, contracts)), sender).otherwise(holder)


def get_current_owners(
    transfers: DataFrame,
    contracts: Sequence[TokenContract],
    order_by: Sequence[str] = tuple(CHAIN_ORDER),
) -> DataFrame:
    """Return each token's ``owner_address`` and latest transfer according to ``order_by``.

    ``transfers`` may be a stream and does not need to be sorted.
    """
    address_columns = ["from_address", "to_address"]
    valid_transfers = transfers.where("token_id IS NOT NULL").select(
        *TOKEN_KEY, *order_by, *address_columns
    )
    latest = valid_transfers.groupBy(*TOKEN_KEY).agg(
        F.max(F.struct(*order_by, *address_columns)).alias("last")
    )
    return latest.select(
        *TOKEN_KEY,
        resolve_owner(
            F.col("last.to_address"), F.col("last.from_address"), contracts
        ).alias("owner_address"),
        *(f"last.{name}" for name in CHAIN_ORDER),
        *(F.lower(f"last.{name}").alias(name) for name in address_columns),
    )


def get_held_tokens(
    transfers: DataFrame, contracts: Sequence[TokenContract]
) -> DataFrame:
    """Return tokens with their ``owner_address``, excluding burned tokens and those with a null owner."""
    owners = get_current_owners(transfers, contracts).select(
        *TOKEN_KEY, "owner_address"
    )
    return owners.where(F.col("owner_address") != ZERO_ADDRESS)


def audit_transfer_history(transfers: DataFrame) -> DataFrame:
    """Return each transfer with its 1-based ``position``, the previous recipient and block, and a ``link`` status.

    The link is ``broken`` if the sender is not the previous recipient (the zero address for a token's first
    transfer), ``unknown`` if either is null, and ``ok`` otherwise. Predecessors are found with a self-join on
    position, so a token with a very long history is not sorted in a single task.
    """
    address_exprs = [
        "lower(from_address) AS from_address",
        "lower(to_address) AS to_address",
    ]
    valid_transfers = transfers.where("token_id IS NOT NULL").selectExpr(
        "transfer_id", *TOKEN_KEY, *CHAIN_ORDER, *address_exprs
    )
    numbered = with_group_row_number(
        valid_transfers, TOKEN_KEY, [*CHAIN_ORDER, "transfer_id"], "place", "total"
    )
    previous = numbered.selectExpr(
        *TOKEN_KEY,
        "place + 1 AS place",
        "to_address AS previous_holder",
        "block_number AS previous_block",
    )
    link_expr = f"""CASE from_address = if(place = 0, '{ZERO_ADDRESS}', previous_holder)
               WHEN true THEN 'ok' WHEN false THEN 'broken' ELSE 'unknown' END AS link"""
    output_columns = [
        "block_number",
        "from_address",
        "to_address",
        "previous_holder",
        "previous_block",
    ]
    joined = numbered.join(previous, [*TOKEN_KEY, "place"], "left")
    return joined.selectExpr(
        "transfer_id", *TOKEN_KEY, "place + 1 AS position", *output_columns, link_expr
    )


def get_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the remote service's latest report for each token."""
    latest = last_per_key(
        reports.select(*TOKEN_KEY, *REPORT_ORDER, *columns), TOKEN_KEY, REPORT_ORDER
    )
    return latest.select(*TOKEN_KEY, *columns)


def get_remote_owners(
    reports: DataFrame, contracts: Sequence[TokenContract], *columns: str
) -> DataFrame:
    """Return each reported token's ``remote_owner`` and any additional ``columns`` from its latest report."""
    owner = resolve_owner(F.col("owner_of"), F.col("last_sender"), contracts)
    latest = get_latest_reports(reports, "owner_of", "last_sender", *columns)
    return latest.select(*TOKEN_KEY, owner.alias("remote_owner"), *columns)


def reconcile_owners(
    registry: DataFrame, reports: DataFrame, contracts: Sequence[TokenContract]
) -> DataFrame:
    """Return tokens that differ between the registry and the remote service, with the mismatch type in ``finding``."""
    registry_owners = registry.selectExpr(
        *TOKEN_KEY, "lower(owner_address) AS registry_owner", "true AS is_stored"
    )
    remote_owners = get_remote_owners(reports, contracts).withColumn(
        "is_reported", F.lit(True)
    )
    finding_expr = """
        CASE WHEN is_reported IS NULL THEN 'only_registry' WHEN is_stored IS NULL THEN 'only_remote'
             WHEN registry_owner IS DISTINCT FROM remote_owner THEN 'differs' END AS finding"""
    compared = registry_owners.join(remote_owners, TOKEN_KEY, "full").selectExpr(
        *TOKEN_KEY, finding_expr, "registry_owner", "remote_owner"
    )
    return compared.where("finding IS NOT NULL")
