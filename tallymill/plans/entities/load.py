"""Ingest delivered company CSV files into typed Parquet datasets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.grouping import with_group_aggregates
from tallymill.operators.joins import lookup
from tallymill.operators.ordering import with_row_index, with_running_sum
from tallymill.operators.sizing import estimate_input_bytes, with_size_stats
from tallymill.plans.entities.exits import flag_exits, read_exit_lists
from tallymill.session import run_concurrently
from tallymill.sources.buckets import Buckets
from tallymill.sources.catalog import COMPANY_FIELDS, COMPANY_SCHEMA
from tallymill.sources.csv_files import read_records
from tallymill.sources.filesystem import Location
from tallymill.sources.lines import is_hidden, is_part_of_split_file
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

# Capping the rows per file also caps the rows per row group.
PARQUET_OPTIONS = {"maxRecordsPerFile": "500000"}

_LINE_KEY = ["file_name", "line_id"]
_IS_RECORD = "line_kind = 'record'"


def read_company_files(
    spark: SparkSession, paths: Sequence[str], records_first: bool = False
) -> DataFrame:
    """Parse every line of the files and classify it as header, record, empty or rejected."""
    read_options = {
        "header_mark": "ID1",
        "required": ("t1", "pro"),
        "records_first": records_first,
    }
    return read_records(spark, paths, COMPANY_SCHEMA, **read_options)


def load_companies(
    spark: SparkSession, paths: Sequence[str], exit_paths: Sequence[str], output: str
) -> DataFrame:
    """Load company files into one dataset, excluding companies deregistered before each file's year.

    Overwrites three stored tables under ``output``: ``rejected`` holds the invalid lines, ``file_report``
    each file's row counts before and after exclusion, and ``companies``, which is returned, the remaining
    records with a ``row_index`` in file and line order. ``companies`` is committed last.
    """
    lines = read_company_files(spark, paths)
    records = lines.where(_IS_RECORD)

    # Compute exclusions on a narrow projection, giving a bitmap of the retained lines in each 64-line run. Only the
    # runs are sorted, and there are so few that the wide records can often be indexed without a shuffle.
    run_id = F.expr("shiftright(line_id, 6) AS run")
    line_mask = "shiftleft(1L, int(line_id & 63))"
    exits = read_exit_lists(spark, exit_paths)
    flagged = flag_exits(
        records.select(*_LINE_KEY, "id1", "t1"), exits, "file_name", "line_id"
    )
    bitmaps = flagged.groupBy("file_name", run_id).agg(
        F.count("*").alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
        F.expr(f"bit_or(if(kept, {line_mask}, 0)) AS kept_lines"),
    )
    bitmaps = with_running_sum(
        bitmaps, [], ["file_name", "run"], "rows_after", "next_index", "total"
    )
    report = bitmaps.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    )
    index_lookup, *_ = run_concurrently(
        spark,
        lambda: with_size_stats(
            bitmaps.select("file_name", "run", "kept_lines", "next_index")
        ),
        lambda: StoredTable(spark, f"{output}/file_report").replace(report),
        lambda: _quarantine_rejected_lines(lines, output),
    )
    retained = lookup(
        records.select("*", run_id), index_lookup, ["file_name", "run"], "inner"
    ).where(f"kept_lines & {line_mask} <> 0")
    row_index_expr = "next_index - bit_count(shiftrightunsigned(kept_lines, int(line_id & 63))) AS row_index"
    companies = retained.selectExpr(row_index_expr, "file_name", *COMPANY_FIELDS)
    return StoredTable(spark, f"{output}/companies").replace(
        companies, options=PARQUET_OPTIONS
    )


def load_deliveries(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Load each subdirectory of ``landing_dir`` as a delivery, unless only some of its files have a header.

    Mixed headers suggest files from different sources, so the whole delivery is rejected. The stored table
    ``deliveries`` gets one partition per accepted delivery. Returns the stored report, with one row per file.

    An empty file counts as headerless. Spark cannot read files or directories whose names start with ``_`` or ``.``.
    Such CSV files are logged as errors and reported as not accepted, with a null ``has_header``.
    """
    delivery = F.substring_index("file_name", "/", 1)
    lines = read_company_files(spark, [landing_dir]).withColumn("delivery", delivery)
    placeholders = _build_file_placeholders(spark, landing_dir).withColumn(
        "delivery", delivery
    )
    file_stats = (
        lines.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("file_name", "delivery")
        .agg(
            F.expr("bool_or(line_kind = 'header') AS has_header"),
            F.expr(f"count_if({_IS_RECORD}) AS records"),
            F.expr("count_if(line_kind = 'rejected') AS rejected"),
            F.expr(f"max(t1) FILTER (WHERE {_IS_RECORD}) AS max_year"),
        )
    )
    validated = with_group_aggregates(
        file_stats,
        ["delivery"],
        {"accepted": F.min("has_header") == F.max("has_header")},
    )
    report = StoredTable(spark, f"{output}/file_report").replace(
        validated.withColumn(
            "accepted", F.expr("accepted AND has_header IS NOT NULL")
        ).selectExpr(
            "file_name",
            "delivery",
            "has_header",
            "accepted",
            "if(accepted, records, 0) AS loaded_rows",
            "if(accepted, rejected, 0) AS rejected_lines",
            "if(accepted, max_year, NULL) AS max_year",
        )
    )
    rejected_files = report.where("NOT accepted AND has_header IS NOT NULL")
    rejected_count, example = rejected_files.agg(
        F.count_distinct("delivery"), F.min("delivery")
    ).first()
    if rejected_count:
        logger.error(
            "refused %d deliveries with mixed headers, such as %s",
            rejected_count,
            example,
        )

    accepted_lines = lookup(
        lines, report.where("accepted").select("file_name"), ["file_name"], "left_semi"
    )
    records = accepted_lines.where(_IS_RECORD).selectExpr(
        "file_name", *COMPANY_FIELDS, "delivery"
    )
    deliveries = StoredTable(spark, f"{output}/deliveries")
    run_concurrently(
        spark,
        lambda: deliveries.replace(
            records, partition_by=["delivery"], options=PARQUET_OPTIONS
        ),
        lambda: _quarantine_rejected_lines(accepted_lines, output),
    )
    return report


def split_companies(
    spark: SparkSession, paths: Sequence[str], output: str, buckets: int | None = None
) -> DataFrame:
    """Split the records into a ``wide`` table without the large relation list and a ``narrow`` table of ids.

    Both tables share the same ``row_index`` and are bucketed by it. By default, the number of ``buckets`` is
    derived from the input size. Returns the two tables joined by `join_split_companies`.
    """
    records = read_company_files(spark, paths, records_first=True).where(_IS_RECORD)
    indexed = with_row_index(records, _LINE_KEY).selectExpr(
        "row_index", *COMPANY_FIELDS
    )
    bucket_spec = (
        Buckets("row_index", buckets)
        if buckets
        else Buckets.for_size("row_index", estimate_input_bytes(records))
    )

    def write_table(name: str, df: DataFrame) -> None:
        StoredTable(spark, f"{output}/{name}").replace(
            df, buckets=bucket_spec, options=PARQUET_OPTIONS
        )

    run_concurrently(
        spark,
        lambda: write_table("wide", indexed.drop("id2")),
        lambda: write_table("narrow", indexed.select("row_index", "id1", "id2")),
    )
    return join_split_companies(spark, output)


def join_split_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join the two tables written by `split_companies`, using a bucketed join to avoid a shuffle."""
    wide, narrow = (
        StoredTable(spark, f"{base_dir}/{name}").read() for name in ("wide", "narrow")
    )
    return wide.join(narrow.drop("id1"), "row_index")


def _build_file_placeholders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a placeholder line per file for the report: of kind empty if visible, or null for a hidden CSV file."""
    file_names = [
        name
        for name in Location(spark, landing_dir).file_names()
        if not is_part_of_split_file(name)
    ]
    if hidden_csvs := [
        name for name in file_names if is_hidden(name) and name.lower().endswith(".csv")
    ]:
        logger.error(
            "%d files cannot be read until they are renamed, such as %s",
            len(hidden_csvs),
            hidden_csvs[0],
        )
    lines = [
        *((name, "empty") for name in file_names if not is_hidden(name)),
        *((name, None) for name in hidden_csvs),
    ]
    return create_literal_df(spark, lines, "file_name string, line_kind string")


def _quarantine_rejected_lines(lines: DataFrame, output: str) -> None:
    rejected = lines.where("line_kind = 'rejected'").select(*_LINE_KEY, "line_text")
    StoredTable(lines.sparkSession, f"{output}/rejected").replace(rejected)
