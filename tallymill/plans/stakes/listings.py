"""Pagination, search and aggregation of stakes joined with their ships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import local_text
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.paging import (
    DEFAULT_PAGE_SIZE,
    get_page,
    build_page_records,
    paginate,
)
from tallymill.operators.sequences import explode_sequence
from tallymill.operators.sizing import with_size_stats
from tallymill.operators.word_index import WordIndex
from tallymill.plans.registry.ships import build_ship_lookup
from tallymill.sources.scratch import materialize

FIRST_PUBLISHED_ROUND = 20
LOCAL_UTC_OFFSET = "+08:00"

_LISTING_COLUMNS = ["stake_id", "round_no", "ship_id", "start_time", "end_time"]
_LINK_KEY = ["owner_address", "round_no"]


def join_ships(stakes: DataFrame, ships: DataFrame, how: str = "left") -> DataFrame:
    """Join ship data to stakes, salting by ``stake_id`` because ``ship_id`` can be heavily skewed."""
    return lookup(stakes, ships, ["ship_id"], how, salt_by="stake_id")


def paginate_rounds(
    stakes: DataFrame,
    registry: DataFrame,
    first_round: int = FIRST_PUBLISHED_ROUND,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate stakes by round from ``first_round`` onward, adding the page, position and round's total count."""
    _require_published_round(first_round)
    published = stakes.where(F.col("round_no") >= first_round).select(*_LISTING_COLUMNS)
    return _format_for_display(
        paginate(published, ["round_no"], ["stake_id"], size), registry
    )


def get_round_page(
    stakes: DataFrame,
    registry: DataFrame,
    round_no: int,
    page: int = 1,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a round's stakes as a record with ``page``, ``size``, ``total`` and ``data``."""
    _require_published_round(round_no)
    round_stakes = _format_for_display(
        stakes.where(F.col("round_no") == round_no).select(*_LISTING_COLUMNS), registry
    )
    return get_page(round_stakes, ["stake_id"], page, size)


def _require_published_round(round_no: int) -> None:
    if round_no < FIRST_PUBLISHED_ROUND:
        raise ValueError(
            f"the round must be at least {FIRST_PUBLISHED_ROUND}, not {round_no}"
        )


def _format_for_display(stakes: DataFrame, registry: DataFrame) -> DataFrame:
    ship_names = build_ship_lookup(registry).selectExpr("ship_id", "ship_name AS ship")
    time_columns = {
        f"{bound}_text": local_text(F.col(f"{bound}_time"), LOCAL_UTC_OFFSET)
        for bound in ("start", "end")
    }
    return (
        join_ships(stakes, ship_names)
        .withColumns(time_columns)
        .drop("ship_id", "start_time", "end_time")
    )


def search_stakes(
    stakes: DataFrame, registry: DataFrame, searches: DataFrame
) -> DataFrame:
    """For each query in ``searches``, return the stakes whose ship matches all terms on owner, name or id.

    Matching is whole-word and case-insensitive, without stemming. Ships are searched before the join to stakes.
    """
    index = WordIndex.of(
        build_ship_lookup(registry), ["owner_address", "ship_name", "ship_id"]
    )
    matched_ships = (
        index.search(searches)
        .where("total > 0")
        .select("ship_id", "search_text", "ship_name")
    )
    return join_ships(stakes, materialize(matched_ships, "found"), "inner")


def get_stakes_in_owner_rounds(
    stakes: DataFrame, registry: DataFrame, owner: str, chain_id: int
) -> DataFrame:
    """Return all stakes in the rounds that ``owner`` entered on chain ``chain_id``."""
    owned_ships = (
        build_ship_lookup(registry)
        .where(F.lower("owner_address") == owner.lower())
        .select("ship_id")
    )
    owner_stakes = join_ships(
        stakes.where(F.col("chain_id") == chain_id),
        with_size_stats(owned_ships),
        "left_semi",
    )
    rounds = with_size_stats(owner_stakes.select("round_no").distinct())
    return lookup(stakes, rounds, ["round_no"], "left_semi", salt_by="stake_id")


def build_owner_round_links(stakes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per owner and round entered, with the owner's round count and the round's owner count."""
    ship_ids = F.sort_array(F.collect_set("ship_id")).alias("ship_ids")
    return _aggregate_links(_get_round_entries(stakes, registry), ship_ids)


def paginate_owner_round_links(
    stakes: DataFrame, registry: DataFrame, size: int
) -> DataFrame:
    """Like `build_owner_round_links`, but return one row per page of ship ids instead of a single array per link."""
    entries = materialize(_get_round_entries(stakes, registry), "entries")
    paged_ships = paginate(
        entries.select(*_LINK_KEY, "ship_id").distinct(), _LINK_KEY, ["ship_id"], size
    )
    return lookup(
        build_page_records(paged_ships, _LINK_KEY, F.col("ship_id"), size),
        _aggregate_links(entries),
        _LINK_KEY,
        "inner",
    )


def _get_round_entries(stakes: DataFrame, registry: DataFrame) -> DataFrame:
    owners = build_ship_lookup(registry).selectExpr(
        "ship_id", "lower(owner_address) AS owner_address"
    )
    entries = join_ships(stakes.where("round_no IS NOT NULL"), owners.dropna(), "inner")
    return entries.select(*_LINK_KEY, "ship_id", "total_earning")


def _aggregate_links(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    earning = F.sum(F.col("total_earning").cast("decimal(38,4)")).alias("earning")
    links = entries.groupBy(*_LINK_KEY).agg(
        F.count("*").alias("stake_count"), *extra_aggs, earning
    )
    links = materialize(links, "links")
    rounds_per_owner = links.groupBy("owner_address").agg(
        F.count("*").alias("owner_round_count")
    )
    owners_per_round = links.groupBy("round_no").agg(
        F.count("*").alias("round_owner_count")
    )
    return lookup(
        lookup(links, rounds_per_owner, ["owner_address"]),
        with_size_stats(owners_per_round),
        ["round_no"],
    )


def build_round_class_grid(stakes: DataFrame) -> DataFrame:
    """Return the stake count and earnings for every round and class combination, filling missing ones with zeros.

    Stakes are aggregated once. Classes are then numbered so that each round can be exploded into a sequence
    of class numbers, which produces the cross product without broadcasting either side.
    """
    group_keys = ["round_no", "class_field"]
    earning = F.sum(F.col("total_earning").cast("decimal(38,4)")).alias("earning")
    totals = materialize(
        stakes.groupBy(*group_keys).agg(F.count("*").alias("stake_count"), earning),
        "cells",
    )
    classes = with_global_row_number(
        totals.select("class_field").dropna().distinct(), ["class_field"], "class_no"
    )
    rounds = totals.select("round_no").dropna().distinct()
    round_class_pairs = explode_sequence(
        rounds, F.lit(0), F.lit(classes.count() - 1), "class_no"
    )
    grid = lookup_exploded(round_class_pairs, classes, ["class_no"]).drop("class_no")
    return grid.join(totals, group_keys, "left").fillna(0, ["stake_count", "earning"])
