"""Predefined queries over the JSON in ``token_reports.payload`` and ``token_registry.attrs``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.json_paths import (
    string_elements,
    text_if_type,
    with_json_keys,
    with_values,
)
from tallymill.operators.sizing import repartition_small_input
from tallymill.plans.documents.editing import DeletePath, SetValue, apply_json_edits
from tallymill.plans.documents.merging import deep_merge
from tallymill.plans.documents.normalising import normalise_responses
from tallymill.plans.ledger.owners import REPORT_ORDER, TOKEN_KEY
from tallymill.sources.catalog import read_table
from tallymill.sources.stored_table import create_scratch_table

# Top-level API response keys used by downstream jobs.
EXTRACTED_KEYS = [
    "token_address",
    "token_id",
    "amount",
    "block_number",
    "name",
    "created_at",
    "updated_at",
    "last_transfer",
]


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "token_reports")).select(
        "report_id", "payload"
    )


def api_record_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store API responses with normalised timestamps, integers and addresses, and return every converted field."""
    stored = normalise_responses(
        _read_payloads(spark, data_dir),
        "payload",
        create_scratch_table(spark, "answers"),
    )
    return stored.select("report_id", F.inline("members"))


def payload_deep_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep-merge each token's partial responses into one record, with later values overwriting earlier ones."""
    return deep_merge(
        read_table(spark, data_dir, "token_reports"), TOKEN_KEY, REPORT_ORDER, "payload"
    )


def payload_lenient_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nested values from irregular responses, using an empty string for missing or non-scalar values."""
    paths = {
        "token_name": ["name"],
        "sender": ["last_transfer", "from_address"],
        "hp_now": ["stats", "hp", "now"],
        "first_earning": ["history", 0, "earning"],
    }
    extracted = with_values(
        _read_payloads(spark, data_dir),
        "found",
        "payload",
        {**paths, "tags": ["tags", ...]},
    )
    scalars = (
        text_if_type(extracted.found[name], "string", "number", "boolean")
        for name in paths
    )
    tags = F.array_remove(string_elements(extracted.found.tags), "")
    return extracted.select(
        "report_id",
        *(
            F.coalesce(text, F.lit("")).alias(name)
            for name, text in zip(paths, scalars)
        ),
        tags.alias("tags"),
    )


def payload_unread_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each response's top-level keys that no downstream job uses, to detect new or overlooked fields."""
    return (
        with_json_keys(_read_payloads(spark, data_dir), "keys", "payload")
        .withColumn(
            "unread_keys", F.sort_array(F.array_except("keys", F.lit(EXTRACTED_KEYS)))
        )
        .selectExpr(
            "report_id", "unread_keys", "array_size(unread_keys) AS unread_count"
        )
        .where("unread_count > 0")
    )


def attrs_typed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed columns from ``attrs`` that have a ``max`` key, and flag non-deleted rows where ``max`` is 4."""
    paths = {name: [name] for name in ("max", "rate", "desc", "is_deleted")} | {
        "first_aa": ["min", 0, "aa"]
    }
    registry = repartition_small_input(read_table(spark, data_dir, "token_registry"))
    extracted = with_values(registry, "found", "attrs", paths)

    def extract_integer(name: str) -> Column:
        text = text_if_type(extracted.found[name], "number", "string")
        return F.when(text.rlike(r"^-?(0|[1-9][0-9]*)\z"), text.try_cast("int"))

    deleted_flag = text_if_type(extracted.found["is_deleted"], "boolean", "string")
    return (
        extracted.where("found.max IS NOT NULL")
        .select(
            "registry_id",
            extract_integer("max").alias("max_value"),
            extract_integer("first_aa").alias("first_aa"),
            text_if_type(extracted.found["rate"], "number")
            .cast("double")
            .alias("rate"),
            text_if_type(extracted.found["desc"], "string").alias("desc_text"),
            F.when(deleted_flag.isin("true", "false"), deleted_flag == "true").alias(
                "is_deleted"
            ),
        )
        .withColumn("is_match", F.expr("(max_value = 4 AND NOT is_deleted) IS TRUE"))
    )


def attrs_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored ``attrs``: set ``ccc``, set or append ``min[1]``, then delete ``min[0]``."""
    edits = [SetValue(["ccc"], 50), SetValue(["min", 1], 50), DeletePath(["min", 0])]
    registry = create_scratch_table(
        spark, "registry", read_table(spark, data_dir, "token_registry")
    )
    updated = registry.replace(
        apply_json_edits(repartition_small_input(registry.read()), "attrs", edits)
    )
    return updated.selectExpr("registry_id", "attrs AS new_attrs")
