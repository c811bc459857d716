"""Predefined queries over ``stakes`` and the ships in ``token_registry``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    local_text,
    parse_local_time,
    null_if_out_of_range,
    to_local_timestamp,
)
from tallymill.operators.change_batches import (
    delete_from_partitions,
    create_partitioned_table,
    update_partitions,
)
from tallymill.operators.changes import delete_keys, delete_where, update_where
from tallymill.operators.joins import lookup
from tallymill.operators.paging import build_page_records, paginate
from tallymill.plans.registry.queries import MOST_ACTIVE_WALLET
from tallymill.plans.registry.ships import build_ship_lookup, filter_ships
from tallymill.plans.stakes import listings
from tallymill.plans.stakes.listings import LOCAL_UTC_OFFSET
from tallymill.plans.stakes.status import (
    count_stakes,
    compute_status_at_ticks,
    status_messages,
)
from tallymill.sources.catalog import read_table
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize, new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

_STAKE_ITEM_COLUMNS = ["stake_id", "round_no", "total_earning"]


def stake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's status at 30-minute intervals on 22 February 2024, and write it as JSON lines."""
    midnight = int(datetime(2024, 2, 22, tzinfo=UTC).timestamp())
    counts = count_stakes(read_table(spark, data_dir, "stakes"))
    status = materialize(
        compute_status_at_ticks(
            counts, range(midnight, midnight + SECONDS_PER_DAY, SECONDS_PER_HOUR // 2)
        ),
        "status",
    )
    status_messages(status).select("message").write.text(
        new_scratch_path(spark, "status_messages")
    )
    return status.drop("position")


def stake_round_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the stakes of each published round, 10 per page, with ship names and formatted times."""
    return listings.paginate_rounds(
        read_table(spark, data_dir, "stakes"),
        read_table(spark, data_dir, "token_registry"),
    )


def stake_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per page of each published round, with page, size, total and data columns."""
    item = F.struct("stake_id", "ship", "start_text", "end_text")
    return build_page_records(stake_round_pages(spark, data_dir), ["round_no"], item)


def stake_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stakes by full-text search on their ship's owner, name and id."""
    stakes = read_table(spark, data_dir, "stakes")
    registry = read_table(spark, data_dir, "token_registry")
    searches = create_literal_df(
        spark, [("Amber drift",), ("ÉLAN",), ("heron 7",)], "search_text string"
    )
    matches = listings.search_stakes(stakes, registry, searches)
    return matches.select("search_text", "stake_id", "round_no", "ship_id", "ship_name")


def owner_round_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stakes in the rounds that the most active wallet entered on chain 1."""
    stakes = read_table(spark, data_dir, "stakes")
    registry = read_table(spark, data_dir, "token_registry")
    round_stakes = listings.get_stakes_in_owner_rounds(
        stakes, registry, MOST_ACTIVE_WALLET, chain_id=1
    )
    return round_stakes.select(
        "stake_id", "round_no", "chain_id", "ship_id", "total_earning"
    )


def owner_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the many-to-many relationship between owners and rounds through their ships' stakes."""
    stakes = read_table(spark, data_dir, "stakes")
    registry = read_table(spark, data_dir, "token_registry")
    return listings.build_owner_round_links(stakes, registry)


def owner_round_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `owner_rounds` with each link's ships in pages of 100 to keep the record size bounded."""
    stakes = read_table(spark, data_dir, "stakes")
    registry = read_table(spark, data_dir, "token_registry")
    return listings.paginate_owner_round_links(stakes, registry, size=100)


def ships_with_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship with its stakes as a nested array; use `ship_stake_pages` for ships with millions of stakes."""
    stake_list = F.sort_array(F.collect_list(F.struct(*_STAKE_ITEM_COLUMNS))).alias(
        "stake_list"
    )
    stakes_by_ship = (
        read_table(spark, data_dir, "stakes").groupBy("ship_id").agg(stake_list)
    )
    return lookup(
        filter_ships(read_table(spark, data_dir, "token_registry")),
        stakes_by_ship,
        {"token_id": "ship_id"},
    ).selectExpr(
        "token_id",
        "struct(ship_name, owner_address) AS attr",
        "bigint(nvl(array_size(stake_list), 0)) AS stake_count",
        "nvl(stake_list, array()) AS stake_list",
    )


def ship_stake_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship with its stakes in pages of 100; a ship without stakes gets one empty page."""
    size = 100
    stakes = (
        read_table(spark, data_dir, "stakes")
        .where("ship_id IS NOT NULL")
        .select("ship_id", *_STAKE_ITEM_COLUMNS)
    )
    pages = build_page_records(
        paginate(stakes, ["ship_id"], ["stake_id"], size),
        ["ship_id"],
        F.struct(*_STAKE_ITEM_COLUMNS),
        size,
    )
    ships = filter_ships(read_table(spark, data_dir, "token_registry"))
    ships = ships.selectExpr(
        "token_id AS ship_id", "struct(ship_name, owner_address) AS attr"
    )
    # Use an anti join and a union, since an outer join would shuffle all pages of a ship to a single task.
    unstaked_ships = lookup(
        ships, stakes.select("ship_id").distinct(), ["ship_id"], "left_anti"
    )
    all_pages = lookup(pages, ships, ["ship_id"], "inner").unionByName(
        unstaked_ships, allowMissingColumns=True
    )
    page_exprs = [
        "nvl(page, 1) AS page",
        f"{size} AS size",
        "nvl(total, 0) AS total",
        "nvl(data, array()) AS data",
    ]
    return all_pages.selectExpr("ship_id AS token_id", "attr", *page_exprs)


def stakes_with_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stake with its ship as a nested struct, which is null if the ship is unknown."""
    ship_lookup = build_ship_lookup(read_table(spark, data_dir, "token_registry"))
    ship_structs = ship_lookup.selectExpr(
        "ship_id", "struct(ship_id AS token_id, ship_name, owner_address) AS ship"
    )
    return listings.join_ships(
        read_table(spark, data_dir, "stakes"), ship_structs
    ).select(*_STAKE_ITEM_COLUMNS, "ship")


def round_class_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stake counts and earnings for every round and class combination, including those with no stakes."""
    return listings.build_round_class_grid(read_table(spark, data_dir, "stakes"))


def stake_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stake's start time from epoch seconds to a timestamp and a UTC+08:00 string, and parse it back."""
    start_time = F.col("start_time")
    start_text = local_text(start_time, LOCAL_UTC_OFFSET)
    return read_table(spark, data_dir, "stakes").select(
        "stake_id",
        F.timestamp_seconds(null_if_out_of_range(start_time, LOCAL_UTC_OFFSET)).alias(
            "start_at"
        ),
        start_text.alias("local_text"),
        F.concat(start_text, F.lit(f" {LOCAL_UTC_OFFSET}")).alias("zoned_text"),
        to_local_timestamp(start_time, LOCAL_UTC_OFFSET)
        .cast("date")
        .alias("local_date"),
        parse_local_time(start_text, LOCAL_UTC_OFFSET).alias("parsed_epoch"),
    )


def stake_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored stakes: set null chain ids to 0, then overwrite the earnings of rounds 159 to 191."""
    table = create_scratch_table(spark, "stakes", read_table(spark, data_dir, "stakes"))
    round_no = F.col("round_no")
    new_earning = F.when(round_no == 191, 550).otherwise(round_no)
    stakes = update_where(
        table.read(), F.isnull("chain_id"), {"chain_id": 0}, touched="touched"
    )
    stakes = update_where(
        stakes,
        round_no.between(159, 191),
        {"total_earning": new_earning},
        touched="touched",
    )
    table.replace(stakes.drop("touched"))
    return stakes.select("stake_id", "round_no", "chain_id", "total_earning", "touched")


def stake_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored stakes that have zero earnings or belong to retired ships."""
    table = create_scratch_table(spark, "stakes", read_table(spark, data_dir, "stakes"))
    retired_ships = filter_ships(read_table(spark, data_dir, "token_registry")).where(
        "status = 'retired'"
    )
    nonzero_stakes = delete_where(table.read(), F.col("total_earning") == 0)
    remaining = table.replace(
        delete_keys(
            nonzero_stakes, retired_ships.selectExpr("token_id AS ship_id"), "stake_id"
        )
    )
    return remaining.select("stake_id", "ship_id", "round_no", "total_earning")


def stake_part_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditionally update, move and delete stakes in a table partitioned by round, and report rewritten partitions."""
    stakes = read_table(spark, data_dir, "stakes")
    round_no = F.col("round_no")
    earning = F.col("total_earning")
    table = create_partitioned_table(
        stakes, new_scratch_path(spark, "stakes"), "floor(round_no / 10)", ["stake_id"]
    )
    new_earning = F.when(round_no == 191, 550).otherwise(0)
    update_partitions(
        table, round_no.between(189, 191), {"total_earning": new_earning}, batch=1
    )
    update_partitions(
        table,
        (round_no == 159) & F.isnull("chain_id"),
        {"round_no": round_no + 1, "chain_id": 0},
        batch=2,
    )
    delete_from_partitions(table, (round_no >= 190) & (earning == 0), batch=3)
    stored = lookup(table.read(), table.parts(), ["part_no"], nulls_match=True)
    return stored.selectExpr(
        "stake_id",
        "round_no",
        "chain_id",
        "total_earning",
        "part_no",
        "batch AS last_batch",
    )
