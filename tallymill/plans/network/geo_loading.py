"""Load the CSV files of a geolocation database into validated lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.ip import address_to_hex, prefix_masks
from tallymill.operators.joins import lookup
from tallymill.operators.prefixes import with_network_prefix
from tallymill.session import run_concurrently
from tallymill.sources.catalog import TABLES, TableDefinition
from tallymill.sources.constraints import enforce_rules, with_constraints
from tallymill.sources.csv_files import read_csv
from tallymill.sources.scratch import materialize
from tallymill.sources.stored_table import StoredTable

_LOCATIONS = TABLES["geo_locations"]
_NETWORKS = TABLES["geo_networks"]


def import_geo(
    spark: SparkSession,
    location_path: str,
    network_paths: Sequence[str],
    output_dir: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Load CSV files with headers into the stored tables ``locations`` and ``networks`` under ``output_dir``.

    Returns every network row with its ``status``. Rows that are not ``loaded`` go to the ``quarantine`` table
    instead, as ``bad_record``, ``bad_network`` or ``unknown_location``. A write with duplicate keys is rejected
    and leaves that table unchanged. ``multiline`` allows line breaks within fields of the network files.
    """

    def write_table(name: str, df: DataFrame, definition: TableDefinition) -> DataFrame:
        constrained_schema = with_constraints(
            df.schema, definition.required, definition.unique
        )
        return StoredTable(spark, f"{output_dir}/{name}").replace(
            df, check=lambda new_df: enforce_rules(new_df, constrained_schema)
        )

    raw_locations = read_csv(
        spark, [location_path], _LOCATIONS.schema, header=True, multiline=True
    )
    locations = write_table("locations", raw_locations, _LOCATIONS)

    schema = f"{_NETWORKS.schema}, malformed_line string"
    networks = read_csv(spark, network_paths, schema, header=True, multiline=multiline)
    networks_with_status = materialize(_with_status(networks, locations), "networks")
    valid_networks = networks_with_status.where("status = 'loaded'").drop(
        "status", "malformed_line", "country_name"
    )
    run_concurrently(
        spark,
        lambda: write_table("networks", valid_networks, _NETWORKS),
        lambda: StoredTable(spark, f"{output_dir}/quarantine").replace(
            networks_with_status.where("status <> 'loaded'")
        ),
    )
    return networks_with_status


def _with_status(networks: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each network's ``status`` and country, plus its family, prefix length and address range if it is valid."""
    location_lookup = locations.selectExpr(
        "geoname_id", "country_name", "true AS _located"
    )
    registration_lookup = locations.selectExpr("geoname_id", "true AS _registered")
    joined_df = lookup(
        with_network_prefix(networks, "network"), location_lookup, ["geoname_id"]
    )
    joined_df = lookup(
        joined_df, registration_lookup, {"registered_country_geoname_id": "geoname_id"}
    )

    status = F.expr("""
        CASE WHEN malformed_line IS NOT NULL THEN 'bad_record'
             WHEN is_anonymous_proxy IS NULL OR is_satellite_provider IS NULL THEN 'bad_record'
             WHEN family IS NULL THEN 'bad_network'
             WHEN geoname_id IS NOT NULL AND _located IS NULL THEN 'unknown_location'
             WHEN registered_country_geoname_id IS NOT NULL AND _registered IS NULL THEN 'unknown_location'
             ELSE 'loaded' END""")
    family = F.col("family")
    high = F.col("high")
    low = F.col("low")
    high_host_mask, low_host_mask = map(
        F.bitwise_not, prefix_masks(F.col("prefix_length"))
    )
    derived_columns = {
        "status": status,
        "first_hex": address_to_hex(family, high, low),
        "last_hex": address_to_hex(
            family, high.bitwiseOR(high_host_mask), low.bitwiseOR(low_host_mask)
        ),
    }
    return joined_df.withColumns(derived_columns).drop(
        "_located", "_registered", "high", "low"
    )
