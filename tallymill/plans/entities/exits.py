"""Use exit lists of deregistered companies to exclude those that exited before a file's reporting year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup
from tallymill.operators.sizing import with_size_stats
from tallymill.sources.csv_files import read_csv
from tallymill.sources.literals import create_literal_df

EXIT_SCHEMA = "id1 string, exit_date string"

# An exit with a missing or invalid date is treated as predating every file.
EARLIEST_YEAR = 1900


def read_exit_lists(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read headerless CSV files of company ID and exit date. Returns an empty DataFrame if ``paths`` is empty."""
    return (
        read_csv(spark, paths, EXIT_SCHEMA, header=False)
        if paths
        else create_literal_df(spark, [], EXIT_SCHEMA)
    )


def exit_year(exit_date: Column) -> Column:
    year = F.regexp_extract(exit_date, r"^([0-9]{1,9})(?:-|\z)", 1).try_cast("int")
    return F.greatest(year, F.lit(EARLIEST_YEAR))


def flag_exits(
    companies: DataFrame, exits: DataFrame, file_col: str, row_key: str
) -> DataFrame:
    """Add the latest year in the row's file, the company's earliest exit year, and the ``kept`` flag.

    ``row_key`` uniquely identifies a row within its file.
    """
    return _with_kept_flag(
        companies, _get_file_years(companies, file_col), exits, salt_by=row_key
    )


def flag_exits_and_duplicates(
    companies: DataFrame, exits: DataFrame, file_col: str, row_key: str
) -> DataFrame:
    """Like `flag_exits`, but add the stricter ``kept_if_sole``, which is also false for IDs duplicated within a file."""
    join_keys = [file_col, "id1"]
    id_counts = companies.groupBy(*join_keys).agg(F.count("*").alias("copies"))
    flagged_ids = _with_kept_flag(
        id_counts, _get_file_years(companies, file_col), exits
    )
    flags = flagged_ids.withColumn("kept_if_sole", F.expr("kept AND copies = 1")).drop(
        "copies"
    )
    return lookup(companies, flags, join_keys, nulls_match=True, salt_by=row_key)


def _get_file_years(companies: DataFrame, file_col: str) -> DataFrame:
    return with_size_stats(
        companies.groupBy(file_col).agg(F.max("t1").cast("int").alias("file_year"))
    )


def _with_kept_flag(
    df: DataFrame, file_years: DataFrame, exits: DataFrame, salt_by: str | None = None
) -> DataFrame:
    earliest_exits = exits.groupBy("id1").agg(
        F.min(exit_year(F.col("exit_date"))).alias("exit_year")
    )
    joined = lookup(
        lookup(df, earliest_exits, ["id1"], salt_by=salt_by),
        file_years,
        file_years.columns[:1],
    )
    kept_flag = F.expr("(exit_year < file_year) IS NOT TRUE AS kept")
    return joined.select(*df.columns, "file_year", "exit_year", kept_flag)


def build_exclusion_report(flagged: DataFrame, file_col: str) -> DataFrame:
    return flagged.groupBy(file_col).agg(
        F.count("*").alias("rows_before"), F.count_if("kept").alias("rows_after")
    )
