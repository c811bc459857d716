"""Lookup, search, ranking and JSON serialization for the ships in the token registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.json_columns import (
    to_json_amount,
    to_json_object,
    to_json_value,
)
from tallymill.operators.grouping import last_per_key
from tallymill.operators.word_index import WordIndex
from tallymill.plans.ledger.metadata import SHIP_CONTRACT

SEARCH_COLUMNS = ("owner_address", "ship_name", "token_id")

# ORDER BY with LIMIT keeps only the top N rows per task, so only the requested rows are sorted and ranked.
RANKING_SQL = """
WITH candidates AS (
    SELECT * FROM {registry}
    WHERE contract = 'ship' AND array_contains(:statuses, status) AND total_reward IS NOT NULL
), best AS (
    SELECT cast(total_reward * :factor AS decimal(38,4)) AS new_total, token_id, ship_name, owner_address
    FROM candidates
    ORDER BY new_total DESC, token_id DESC
    LIMIT :limit
), placed AS (
    SELECT posexplode(sort_array(collect_list(struct(*)), false)) AS (index, ship) FROM best
)
SELECT index + 1 AS place, ship.token_id, ship.ship_name, ship.owner_address AS address, ship.new_total,
       (SELECT sum(cast(total_reward AS decimal(38,4))) FROM candidates) AS all_rewards
FROM placed
"""


def filter_ships(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("contract") == SHIP_CONTRACT)


def build_ship_lookup(registry: DataFrame) -> DataFrame:
    """Return ship names and owners, deduplicated by ``ship_id`` to prevent join fan-out.

    If a ship is registered more than once, the row with the highest ``registry_id`` is kept.
    """
    ships = filter_ships(registry).selectExpr(
        "token_id AS ship_id", "ship_name", "owner_address", "registry_id"
    )
    return last_per_key(ships, ["ship_id"], ["registry_id"]).drop("registry_id")


def search_ships(
    registry: DataFrame, searches: DataFrame, columns: Sequence[str] = SEARCH_COLUMNS
) -> DataFrame:
    """For each query in ``searches``, return the ships whose ``columns`` contain all terms. See `WordIndex.search`."""
    output_columns = ["registry_id", "token_id", "ship_name"]
    index = WordIndex.of(
        filter_ships(registry).select(*dict.fromkeys([*output_columns, *columns])),
        columns,
    )
    return index.search(searches).select("search_text", *output_columns, "total")


def rank_ships(
    registry: DataFrame, statuses: Sequence[str], factor: int, limit: int
) -> DataFrame:
    """Return the top ``limit`` ships in ``statuses`` by reward multiplied by ``factor``, using `RANKING_SQL`."""
    sql_params = {"statuses": list(statuses), "factor": factor, "limit": limit}
    return registry.sparkSession.sql(RANKING_SQL, args=sql_params, registry=registry)


def ship_records(registry: DataFrame) -> DataFrame:
    """Serialize each ship as a JSON API response in the ``record`` column."""
    data = {
        "token_id": F.col("token_id").cast("string"),
        "name": to_json_value(F.col("ship_name")),
        "address": to_json_value(F.col("owner_address")),
        "total_reward": to_json_amount(F.col("total_reward")),
    }
    response = {
        "code": F.lit("0"),
        "data": to_json_object(data),
        "message": F.lit('"success"'),
    }
    return filter_ships(registry).select(
        "token_id", to_json_object(response).alias("record")
    )
