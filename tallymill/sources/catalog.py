"""Schemas and constraints of the tables read by the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Measure columns of a company record, in file order.
MEASURES = tuple("""
    f11 f12 f13 f14 f21a f21b f22a f22b f23a f23b f24a f24b f25a f25b f26a f26b
    d11 d12 d21a d21b d21c d22a d22b d31
    m11 m12 m21a m21b m22a m22b m31a m31b m31c m32 m43 m51 m52 m53a m53b m53c m53d
    c11 c12 c13 s21 s22 s31 r11 r12 r13
    """.split())
DOUBLE_MEASURES = ("d22a", "d22b")

COMPANY_FIELDS = {
    "id1": "string",
    "id2": "string",
    "t1": "smallint",
    "ind": "string",
    "pro": "int",
    **{name: "double" if name in DOUBLE_MEASURES else "float" for name in MEASURES},
}
COMPANY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COMPANY_FIELDS.items()
)


@dataclass(frozen=True)
class TableDefinition:
    schema: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()


TABLES = {
    "entity_years": TableDefinition(
        f"row_id bigint, source_file string, {COMPANY_SCHEMA}",
        required=("row_id", "source_file", "t1", "pro"),
        unique=("row_id",),
    ),
    "entity_exits": TableDefinition(
        "id1 string, exit_date string, list_name string", required=("list_name",)
    ),
    "chain_logs": TableDefinition(
        "transaction_hash string, log_index int, block_number bigint, block_time timestamp, "
        "transaction_index int, address string, topics array<string>, log_data string",
        required=(
            "transaction_hash",
            "log_index",
            "block_number",
            "transaction_index",
            "address",
            "topics",
            "log_data",
        ),
    ),
    "token_transfers": TableDefinition(
        "transfer_id bigint, contract string, transaction_hash string, log_index int, event_name string, "
        "transaction_index int, block_number bigint, from_address string, to_address string, token_id bigint",
        required=(
            "transfer_id",
            "contract",
            "transaction_hash",
            "log_index",
            "event_name",
            "transaction_index",
            "block_number",
        ),
        unique=("transfer_id",),
    ),
    "token_registry": TableDefinition(
        "registry_id bigint, contract string, token_id bigint, owner_address string, ship_class string, "
        "ship_name string, hull_type string, status string, total_reward decimal(18,4), books array<int>, "
        "attrs string",
        required=("registry_id", "contract", "token_id"),
        unique=("registry_id",),
    ),
    "token_reports": TableDefinition(
        "report_id bigint, contract string, token_id bigint, fetched_at timestamp, owner_of string, "
        "last_sender string, token_uri string, payload string",
        required=("report_id", "contract", "token_id", "fetched_at"),
        unique=("report_id",),
    ),
    "stakes": TableDefinition(
        "stake_id bigint, ship_id bigint, round_no int, chain_id int, stake_name string, class_field string, "
        "start_time bigint, end_time bigint, total_earning decimal(18,4)",
        required=("stake_id",),
        unique=("stake_id",),
    ),
    "geo_networks": TableDefinition(
        "network string, geoname_id bigint, registered_country_geoname_id bigint, "
        "represented_country_geoname_id bigint, is_anonymous_proxy boolean, is_satellite_provider boolean",
        required=("network", "is_anonymous_proxy", "is_satellite_provider"),
        unique=("network",),
    ),
    "geo_locations": TableDefinition(
        "geoname_id bigint, locale_code string, continent_code string, continent_name string, "
        "country_iso_code string, country_name string, is_in_european_union boolean",
        required=("geoname_id", "locale_code", "is_in_european_union"),
        unique=("geoname_id",),
    ),
    "list_lines": TableDefinition(
        "line_id bigint, list_kind string, file_name string, line_text string",
        required=("line_id", "list_kind", "file_name", "line_text"),
        unique=("line_id",),
    ),
    "peer_fetches": TableDefinition(
        "fetch_id bigint, fetched_at timestamp, peer_ip string, is_html boolean, body binary",
        required=("fetch_id", "fetched_at", "is_html"),
        unique=("fetch_id",),
    ),
    "unmarked_bodies": TableDefinition(
        "body_id bigint, body binary", required=("body_id",), unique=("body_id",)
    ),
    "documents": TableDefinition(
        "doc_id bigint, text string", required=("doc_id",), unique=("doc_id",)
    ),
    "events": TableDefinition(
        "event_id bigint, ts timestamp, user_id bigint", required=("event_id",)
    ),
    "customer": TableDefinition(
        "c_custkey bigint", required=("c_custkey",), unique=("c_custkey",)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the table or view ``name`` from the Spark catalog, using the schema registered there."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"the catalog has no table {name!r}")
    return spark.table(name)


def read_list_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the lines of all manually maintained lists of one ``kind``: ip, rule, keyword or group."""
    lines_df = read_table(spark, data_dir, "list_lines")
    return lines_df.where(lines_df.list_kind == kind).drop("list_kind")
