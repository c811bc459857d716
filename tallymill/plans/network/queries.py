"""Predefined queries over ``list_lines``, ``peer_fetches``, ``geo_networks`` and ``geo_locations``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import utc_hour_start
from tallymill.plans.network import geo
from tallymill.plans.network.ip_lists import (
    parse_valid_ranges,
    merge_ip_lists,
    parse_ip_lines,
)
from tallymill.plans.network.selectors import filter_selectors, parse_selectors
from tallymill.sources.catalog import read_list_lines, read_table


def _read_geo_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "geo_networks"), read_table(
        spark, data_dir, "geo_locations"
    )


def ip_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every hand-written IP line to a numeric range, or flag it as an error."""
    return parse_ip_lines(
        read_list_lines(spark, data_dir, "ip").drop("file_name")
    ).where("form IS NOT NULL")


def ip_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all IP lists into one set of maximal ranges."""
    return merge_ip_lists(read_list_lines(spark, data_dir, "ip"))


def ip_list_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in each IP list by country."""
    return geo.compute_country_coverage(
        parse_valid_ranges(read_list_lines(spark, data_dir, "ip")),
        *_read_geo_tables(spark, data_dir)
    )


def ip_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country of every peer address by longest prefix match."""
    fetches = read_table(spark, data_dir, "peer_fetches").select("fetch_id", "peer_ip")
    return geo.with_country(
        fetches, "peer_ip", *_read_geo_tables(spark, data_dir), row_key="fetch_id"
    )


def ip_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct peers, networks and locations seen in each hour."""
    fetches = read_table(spark, data_dir, "peer_fetches").withColumn(
        "hour_start", utc_hour_start("fetched_at")
    )
    return geo.count_locations_by_group(
        fetches, "hour_start", "peer_ip", read_table(spark, data_dir, "geo_networks")
    )


def network_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count networks by location and registered country, with one example network per pair."""
    return geo.count_location_pairs(*_read_geo_tables(spark, data_dir))


def selector_group_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each selector to relay and edge nodes, excluding trial and expired ones, with preferred nodes first."""
    selectors = parse_selectors(read_list_lines(spark, data_dir, "group"))
    return filter_selectors(
        selectors, include="relay, edge", exclude="trial expired", preferred="港"
    )
