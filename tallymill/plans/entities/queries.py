"""Predefined queries over ``entity_years`` (one row per company and year) and ``entity_exits``."""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import (
    nan_to_null,
    format_decimal,
    round_half_up,
    rounded_product,
)
from tallymill.operators import profiling
from tallymill.operators.grouping import with_group_aggregates
from tallymill.operators.mapping import map_batches
from tallymill.operators.ordering import with_row_index
from tallymill.operators.scoring import (
    ScoreProfile,
    ScoreRule,
    approximate_rank_scores,
    quantile_scores,
    rank_scores,
)
from tallymill.plans.entities import exits, export
from tallymill.plans.entities.indicators import Stage, save_stage
from tallymill.session import run_concurrently
from tallymill.sources.catalog import COMPANY_FIELDS, MEASURES, read_table
from tallymill.sources.csv_files import read_raw_records
from tallymill.sources.scratch import materialize, new_scratch_path
from tallymill.sources.stored_table import create_scratch_table

logger = logging.getLogger(__name__)


def entity_rank_score_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score f11 within each year using quantile sketches, with a relative rank error of at most 0.001."""
    profile = ScoreProfile("t1", [ScoreRule("f11", "f11_score")])
    scored = approximate_rank_scores(
        read_table(spark, data_dir, "entity_years"), profile, rank_error=0.001
    )
    return scored.select("row_id", "t1", "f11_score")


def entity_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score f11 within each industry, and count rows and distinct companies per year and score."""
    profile = ScoreProfile("ind", [ScoreRule("f11", "f11_score")])
    scored = rank_scores(
        read_table(spark, data_dir, "entity_years").dropna(subset=["ind", "f11"]),
        profile,
    )
    return scored.groupBy("t1", "f11_score").agg(
        F.count("*").alias("row_count"), F.count_distinct("id1").alias("companies")
    )


def entity_exclusion_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows excluded by the exit lists, under both the basic rule and the one that also drops duplicates."""
    companies = read_table(spark, data_dir, "entity_years").select(
        "row_id", "source_file", "id1", "t1"
    )
    exits_df = read_table(spark, data_dir, "entity_exits")
    flagged = exits.flag_exits_and_duplicates(
        companies, exits_df, "source_file", "row_id"
    )
    exclusion_flags = materialize(flagged.drop("t1"), "marks")
    create_scratch_table(spark, "file_report").replace(
        exits.build_exclusion_report(exclusion_flags, "source_file")
    )
    return exclusion_flags


def entity_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sum and maximum of m11 per company for 2020 to 2022."""
    m11 = nan_to_null("m11").cast("double")
    return (
        read_table(spark, data_dir, "entity_years")
        .where("t1 IN (2020, 2021, 2022) AND id1 IS NOT NULL")
        .groupBy("id1")
        .agg(
            F.count("*").alias("row_count"),
            F.count(m11).alias("m11_count"),
            F.avg(m11).alias("m11_mean"),
            F.coalesce(F.sum(m11), F.lit(0.0)).alias("m11_sum"),
            F.max(m11).alias("m11_max"),
        )
    )


def entity_group_mean_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the industry-level count and mean of m11 to every company row."""
    companies = read_table(spark, data_dir, "entity_years").withColumn(
        "m11", nan_to_null("m11")
    )
    aggregates = {"group_count": F.count("m11"), "group_mean": F.avg("m11")}
    return with_group_aggregates(
        companies.select("row_id", "ind", "m11"), ["ind"], aggregates, salt_by="row_id"
    )


def entity_first_value_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and m11 of each company's first loaded row to all of its rows as a baseline."""
    baseline_aggregates = {
        "first_t1": F.min_by("t1", "row_id"),
        "first_m11": F.min_by(nan_to_null("m11"), "row_id"),
        "first_row": F.min("row_id"),
    }
    companies = read_table(spark, data_dir, "entity_years")
    enriched = with_group_aggregates(
        companies, ["id1"], baseline_aggregates, salt_by="row_id"
    )
    return enriched.selectExpr(
        "row_id",
        "id1",
        "t1",
        "first_t1",
        "first_m11",
        "row_id <=> first_row AS is_first",
    )


def entity_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a contiguous row index in file and load order, and flag the rows from index 5000 to 5050."""
    companies = read_table(spark, data_dir, "entity_years").select(
        "row_id", "source_file"
    )
    indexed = export.with_validated_row_index(companies, ["source_file", "row_id"])
    return indexed.withColumn("in_slice", F.col("row_index").between(5000, 5050))


def entity_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company rows with missing required values, and list the affected columns."""
    companies = read_table(spark, data_dir, "entity_years")
    return profiling.find_incomplete_rows(
        companies, ["id1", "ind", "f11", "d11", "m11", "s21"]
    ).select(
        "row_id",
        "missing_columns",
        F.expr("nvl(ind, '') AS ind_filled"),
        nan_to_null("f11").alias("f11"),
    )


def entity_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round d22a and its product with d22b half up as decimals, treating input magnitudes >= 10**15 as null."""
    d22a, d22b = (F.when(F.abs(name) < 1e15, F.col(name)) for name in ("d22a", "d22b"))
    amount = round_half_up(d22a, places=2, precision=20)
    return read_table(spark, data_dir, "entity_years").select(
        "row_id",
        amount.alias("amount"),
        rounded_product(d22a, d22b).alias("product"),
        format_decimal(amount).alias("amount_text"),
    )


def entity_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as headerless CSV with a row index and no decimal places, and read the records back."""
    export_dir = new_scratch_path(spark, "csv_export")
    companies = read_table(spark, data_dir, "entity_years")
    export.export_csv(
        companies,
        export_dir,
        ["row_id"],
        list(COMPANY_FIELDS),
        header=False,
        index=True,
        decimals=0,
    )
    records = read_raw_records(spark, export_dir)
    return records.selectExpr(
        "bigint(substring_index(record, ',', 1)) AS row_index", "record AS csv_line"
    )


def entity_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table into evenly sized Parquet files, by target row count and as 200 files, and report each file."""
    indexed = materialize(
        with_row_index(read_table(spark, data_dir, "entity_years"), ["row_id"]),
        "indexed",
    )

    def compact_and_report(name: str, **size_options: int) -> DataFrame:
        boundaries = export.get_file_boundaries(
            export.compact(indexed, new_scratch_path(spark, name), **size_options),
            "row_id",
        )
        return boundaries.select(F.lit(name).alias("layout"), "*")

    by_rows, by_count = run_concurrently(
        spark,
        lambda: compact_and_report("by_rows", target_rows=500_000),
        lambda: compact_and_report("by_count", file_count=200),
    )
    return by_rows.unionByName(by_count)


def entity_key_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the company id is unique within each file, and find its shortest unique suffix."""
    return profiling.find_unique_key_suffixes(
        read_table(spark, data_dir, "entity_years"), "id1", "source_file"
    )


def entity_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns have missing values and which are empty, constant or binary."""
    return profiling.column_profile(
        read_table(spark, data_dir, "entity_years").selectExpr(*COMPANY_FIELDS)
    )


def entity_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and approximate quartiles of every indicator."""
    companies = read_table(spark, data_dir, "entity_years")
    logger.info("entity_years: %s", profiling.get_table_info(companies))
    return profiling.describe(companies.selectExpr(*MEASURES))


def entity_type_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast each numeric column to the smallest type that fits, store the table, and report the types."""
    downcast_df, report = profiling.downcast_numeric_columns(
        read_table(spark, data_dir, "entity_years")
    )
    create_scratch_table(spark, "narrowed").replace(downcast_df)
    return report


def entity_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a pandas function that counts each row's non-missing indicators and names the largest."""
    schema = "row_id bigint, filled_measures int, top_measure string, id2_length int"
    return map_batches(
        read_table(spark, data_dir, "entity_years"), _summarise_rows, schema
    )


def _summarise_rows(rows: pd.DataFrame) -> pd.DataFrame:
    values = rows[list(MEASURES)].to_numpy("float64")
    non_null_counts = (~np.isnan(values)).sum(axis=1)
    is_row_max = values == np.fmax.reduce(values, axis=1, keepdims=True)
    return pd.DataFrame(
        {
            "row_id": rows["row_id"],
            "filled_measures": non_null_counts,
            "top_measure": np.where(
                non_null_counts > 0,
                np.array(MEASURES, object)[is_row_max.argmax(axis=1)],
                None,
            ),
            "id2_length": rows["id2"].astype("string").str.len(),
        }
    )


def entity_row_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each company row as a JSON object, with null for missing and NaN values."""
    fields = (
        f"nanvl({name}, NULL) AS {name}" if name in MEASURES else name
        for name in COMPANY_FIELDS
    )
    record = F.to_json(
        F.expr(f"struct({', '.join(fields)})"), {"ignoreNullFields": "false"}
    )
    return read_table(spark, data_dir, "entity_years").select(
        "row_id", record.alias("record")
    )
