"""Generate consistent transfer histories: one mint per token, with each later transfer sent by the previous owner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.invented import Draws
from tallymill.operators.grouping import with_group_aggregates
from tallymill.operators.ordering import with_global_row_number
from tallymill.plans.ledger.events import ZERO_ADDRESS
from tallymill.plans.ledger.owners import TOKEN_KEY
from tallymill.plans.synthetic.related import with_random_parents

# A token's transfers are assigned to non-overlapping block ranges of this size.
_BLOCKS_PER_STEP = 100_000


def generate_new_tokens(registry: DataFrame) -> DataFrame:
    """Generate one token per ``registry`` row, with the same contract and an id above that contract's maximum."""
    numbered = with_global_row_number(registry.select(*TOKEN_KEY), TOKEN_KEY, "number")
    aggregates = {"first": F.min("number"), "greatest": F.max("token_id")}
    numbered = with_group_aggregates(
        numbered, ["contract"], aggregates, salt_by="number"
    )
    return numbered.selectExpr(
        "contract", "greatest + (number - first + 1) AS token_id"
    )


def generate_transfer_histories(
    tokens: DataFrame,
    wallets: DataFrame,
    *,
    per_token: int,
    seed: int,
    first_id: int = 1,
    first_block: int = 1,
) -> DataFrame:
    """Generate ``per_token`` transfers per token, to random addresses from the single-column ``wallets``.

    ``tokens`` must be distinct. Ids are consecutive from ``first_id``, and ``previous_id`` references the
    token's preceding transfer. If ``tokens`` has an ``owner_address`` column, the last transfer goes to that
    address. The output is deterministic for a given ``seed``.
    """
    if per_token < 1:
        raise ValueError("a token needs at least one transfer")
    steps = with_global_row_number(tokens, TOKEN_KEY, "number").selectExpr(
        "*", f"explode(sequence(0, {per_token - 1})) AS step"
    )
    steps = steps.withColumn(
        "transfer_id", steps.number * per_token + steps.step + first_id
    )
    rng = Draws(seed, "transfer_id")
    transfers = with_random_parents(
        steps, wallets.toDF("to_address").distinct(), rng["receiver"]
    )
    if "owner_address" in tokens.columns:
        transfers = transfers.withColumn(
            "to_address",
            F.expr(f"if(step = {per_token - 1}, owner_address, to_address)"),
        )

    def lag_by_token(column: str, default: object = None) -> Column:
        return F.lag(column, default=default).over(
            Window.partitionBy("number").orderBy("step")
        )

    block_number = (
        first_block
        + F.col("step").cast("long") * _BLOCKS_PER_STEP
        + rng.integer(0, _BLOCKS_PER_STEP - 1)
    )
    return transfers.select(
        "transfer_id",
        *TOKEN_KEY,
        block_number.alias("block_number"),
        lag_by_token("to_address", ZERO_ADDRESS).alias("from_address"),
        "to_address",
        lag_by_token("transfer_id").alias("previous_id"),
    )
