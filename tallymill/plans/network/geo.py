"""Geolocation: map IP addresses and ranges to their networks and countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.ip import address_bits
from tallymill.operators.grouping import first_per_key
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.operators.prefixes import (
    PREFIX_COLUMNS,
    join_containing_networks,
    explode_enclosing_prefixes,
    collect_prefix_lengths,
    with_address_prefix,
    with_network_prefix,
)
from tallymill.operators.ranges import ranges_to_cidr_blocks, merge_ranges
from tallymill.sources.scratch import materialize


def _parse_valid_networks(networks: DataFrame) -> DataFrame:
    return with_network_prefix(
        networks.select("network", "geoname_id"), "network"
    ).where("family IS NOT NULL")


def _deduplicate_networks(networks: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per valid prefix with its country, keeping the lexicographically smallest ``network``."""
    countries = locations.selectExpr(
        "geoname_id", "country_iso_code AS country_code", "country_name"
    )
    distinct_networks = first_per_key(
        _parse_valid_networks(networks), PREFIX_COLUMNS, ["network"]
    )
    return materialize(lookup(distinct_networks, countries, ["geoname_id"]), "networks")


def with_country(
    df: DataFrame,
    address_column: str,
    networks: DataFrame,
    locations: DataFrame,
    row_key: str | None = None,
) -> DataFrame:
    """Add the ``network`` and country of the address in ``address_column``, using longest prefix match.

    ``strict_network`` is the longest match excluding single-address networks. Each distinct address is looked
    up only once. Pass ``row_key`` to salt the join when the addresses are skewed.
    """
    addresses = with_address_prefix(
        df.select(address_column).distinct(), address_column
    )
    is_multi_address = F.col("prefix_length") < address_bits(F.col("family"))
    longest_matches = (
        join_containing_networks(addresses, _deduplicate_networks(networks, locations))
        .groupBy(address_column)
        .agg(
            F.max_by(
                F.struct("network", "country_code", "country_name"), "prefix_length"
            ).alias("best"),
            F.max_by("network", F.when(is_multi_address, F.col("prefix_length"))).alias(
                "strict_network"
            ),
        )
    )
    return lookup(
        df,
        longest_matches.select(address_column, "best.*", "strict_network"),
        [address_column],
        salt_by=row_key,
    )


def count_locations_by_group(
    df: DataFrame, group_column: str, address_column: str, networks: DataFrame
) -> DataFrame:
    """Count each group's distinct valid addresses, all networks containing any of them, and their locations."""
    prefixes = materialize(
        _parse_valid_networks(networks).groupBy(*PREFIX_COLUMNS, "geoname_id").count(),
        "networks",
    )
    # Invalid addresses collapse into one row of nulls, so a group with no valid address is still reported.
    raw_addresses = df.select(group_column, address_column).distinct()
    peers = materialize(
        with_address_prefix(raw_addresses, address_column)
        .drop(address_column)
        .distinct(),
        "peers",
    )
    enclosing_prefixes = explode_enclosing_prefixes(
        peers, collect_prefix_lengths(prefixes)
    ).distinct()
    location_counts = (
        lookup_exploded(
            enclosing_prefixes, prefixes, PREFIX_COLUMNS, salt_by=group_column
        )
        .groupBy(group_column)
        .agg(
            F.sum("count").alias("network_count"),
            F.count_distinct(F.struct("geoname_id")).alias("location_count"),
        )
    )
    peer_counts = peers.groupBy(group_column).agg(F.count("family").alias("peer_count"))
    return lookup(
        peer_counts, location_counts, [group_column], nulls_match=True
    ).fillna(0, ["network_count", "location_count"])


def compute_country_coverage(
    ranges: DataFrame, networks: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the distinct addresses in the IPv4 ranges per ``file_name`` and country.

    The ranges are converted to CIDR blocks, and each block is first attributed in full to its most specific
    enclosing network. Every network nested in the block then subtracts its size from its parent's country and
    adds it to its own. These adjustments are pre-aggregated by prefix, so a block joins to one row per country
    rather than one per network.
    """
    ipv4_networks = networks.where("NOT contains(network, ':')")
    network_countries = _deduplicate_networks(ipv4_networks, locations).select(
        *PREFIX_COLUMNS, "country_code"
    )
    prefix_exprs = [
        "4 AS family",
        "prefix_length",
        "shiftleft(first_ip, 32) AS high",
        "0L AS low",
    ]
    cidr_blocks = ranges_to_cidr_blocks(merge_ranges(ranges, ["file_name"]))
    blocks = materialize(cidr_blocks.selectExpr("file_name", *prefix_exprs), "blocks")

    size_sql = "shiftleft(1L, 32 - prefix_length)"
    base_counts = _with_enclosing_country(
        blocks, network_countries, strictly=False
    ).withColumn("addresses", F.expr(size_sql))
    parent_countries = _with_enclosing_country(
        network_countries.withColumnRenamed("country_code", "own"),
        network_countries,
        strictly=True,
    )
    adjustment_sql = f"stack(2, own, {size_sql}, country_code, -{size_sql}) AS (country_code, addresses)"
    adjustments = explode_enclosing_prefixes(
        parent_countries.selectExpr(*PREFIX_COLUMNS, adjustment_sql),
        collect_prefix_lengths(blocks),
        strictly=True,
    )
    prefix_adjustments = materialize(
        adjustments.groupBy(*PREFIX_COLUMNS, "country_code").agg(
            F.sum("addresses").alias("addresses")
        ),
        "moves",
    )
    block_adjustments = lookup(blocks, prefix_adjustments, PREFIX_COLUMNS, "inner")

    grouped_counts = base_counts.unionByName(block_adjustments).groupBy(
        "file_name", "country_code"
    )
    return grouped_counts.agg(F.sum("addresses").alias("address_count")).where(
        "address_count > 0"
    )


def _with_enclosing_country(
    blocks: DataFrame, networks: DataFrame, *, strictly: bool
) -> DataFrame:
    """Add the ``country_code`` of each block's most specific enclosing network. ``blocks`` must be distinct."""
    block_structs = blocks.select(*PREFIX_COLUMNS, F.struct("*").alias("block"))
    enclosing_networks = join_containing_networks(
        block_structs, networks, strictly=strictly
    )
    # Add a candidate with a null prefix length to retain blocks that have no enclosing network.
    candidates = enclosing_networks.unionByName(
        block_structs.select("block"), allowMissingColumns=True
    )
    country = F.max_by("country_code", "prefix_length").alias("country_code")
    return candidates.groupBy("block").agg(country).select("block.*", "country_code")


def count_location_pairs(networks: DataFrame, locations: DataFrame) -> DataFrame:
    """Count networks by location and registered country, with the lexicographically smallest as an example."""
    country_columns = {
        "geoname_id": "located_country",
        "registered_country_geoname_id": "registered_country",
    }
    pairs = networks.groupBy(*country_columns).agg(
        F.count("*").alias("network_count"),
        F.min("network").alias("first_network"),
        F.min_by("is_anonymous_proxy", "network").alias("first_is_proxy"),
    )
    for join_key, name_column in country_columns.items():
        country_names = locations.selectExpr(
            "geoname_id", f"country_name AS {name_column}"
        )
        pairs = lookup(pairs, country_names, {join_key: "geoname_id"})
    return pairs.select(
        *country_columns,
        *country_columns.values(),
        "network_count",
        "first_network",
        "first_is_proxy",
    )
