"""Normalise hand-written lists of IPv4 addresses, networks and ranges into lists of CIDR blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.functions.ip import IPV4_PATTERN, OCTET_PATTERN, ipv4_to_int, int_to_ipv4
from tallymill.functions.text import strip
from tallymill.operators.joins import lookup
from tallymill.operators.ranges import (
    ranges_to_cidr_blocks,
    merge_ranges,
    compute_merged_starts,
    split_cidr_blocks,
)
from tallymill.session import run_concurrently
from tallymill.sources.lines import read_lines, write_lines
from tallymill.sources.scratch import materialize
from tallymill.sources.stored_table import StoredTable

MIN_PREFIX_LENGTH = 24

# Regex for the text after the first address in each format. A slash before 33-99 is treated as a mistyped dash.
_LINE_FORMAT_PATTERNS = {
    "single": "",
    "cidr": "/(?:[0-2]?[0-9]|3[0-2])",
    "short_range": f"(?:-{OCTET_PATTERN}|/[0-9]{{2}})",
    "full_range": f"-{IPV4_PATTERN}",
}


def parse_ip_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``form``, ``first_ip`` and ``last_ip``, or ``error_text`` if it is malformed.

    Blank lines have a null ``form``. Hand-written ranges usually list only usable hosts, so a range that starts
    at .1 or ends at .254 is extended to include .0 or .255.
    """
    normalized_text = F.replace(
        F.replace("line_text", F.lit(" "), F.lit("")), F.lit("--"), F.lit("-")
    )
    text, form = F.col("_text"), F.col("form")
    form_cases = [
        F.when(text.rlike(rf"^{IPV4_PATTERN}{suffix_pattern}\z"), name)
        for name, suffix_pattern in _LINE_FORMAT_PATTERNS.items()
    ]
    dash_separated = F.translate(text, "/", "-")
    head = F.substring_index(dash_separated, "-", 1)
    tail = F.substring_index(dash_separated, "-", -1)
    tail_number = F.when(form == "full_range", ipv4_to_int(tail)).when(
        form != "single", tail.cast("long")
    )
    numeric_parts = F.struct(
        F.when(form.isNotNull(), ipv4_to_int(head)).alias("head"),
        tail_number.alias("tail"),
    )
    bounds_sql = """
        CASE form WHEN 'single' THEN array(_n.head, _n.head)
                  WHEN 'cidr' THEN array(_n.head & shiftleft(-1L, 32 - _n.tail),
                                         _n.head | ~shiftleft(-1L, 32 - _n.tail))
                  WHEN 'short_range' THEN array(_n.head, _n.head - _n.head % 256 + _n.tail)
                  WHEN 'full_range' THEN array(_n.head, _n.tail) END"""
    parsed_lines = (
        with_computed(lines, "_text", strip(normalized_text))
        .transform(with_computed, "form", F.coalesce(*form_cases))
        .transform(with_computed, "_n", numeric_parts)
        .transform(with_computed, "_span", F.expr(bounds_sql))
    )
    is_valid = "_span[0] <= _span[1]"
    is_range = "endswith(form, 'range')"
    return parsed_lines.selectExpr(
        *lines.drop("line_text").columns,
        f"CASE WHEN {is_valid} THEN form WHEN _text <> '' THEN 'error' END AS form",
        f"if({is_valid}, _span[0] - int({is_range} AND _span[0] % 256 = 1), NULL) AS first_ip",
        f"if({is_valid}, _span[1] + int({is_range} AND _span[1] % 256 = 254), NULL) AS last_ip",
        "line_text AS error_text",
    ).withColumn("error_text", F.when(form == "error", strip(F.col("error_text"))))


def parse_valid_ranges(lines: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``first_ip`` and ``last_ip`` of every valid line."""
    return (
        parse_ip_lines(lines)
        .where("first_ip IS NOT NULL")
        .select("file_name", "first_ip", "last_ip")
    )


def resolve_ip_lists(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Convert each list to CIDR blocks no larger than /24, and return them with their address counts.

    Writes three outputs to the new directory ``output_dir``: ``networks``, a text file per list sorted by address;
    ``errors``, a text file for each list with malformed lines; and the stored table ``address_counts``.
    """
    lines = read_lines(spark, paths, parse_ip_lines)
    merged_ranges = merge_ranges(lines.where("first_ip IS NOT NULL"), ["file_name"])
    output_columns = {
        "network": F.concat_ws("/", int_to_ipv4(F.col("first_ip")), "prefix_length"),
        "address_count": F.expr("shiftleft(1L, 32 - prefix_length)"),
    }
    blocks = materialize(
        split_cidr_blocks(ranges_to_cidr_blocks(merged_ranges), MIN_PREFIX_LENGTH),
        "blocks",
    ).withColumns(output_columns)

    networks = blocks.withColumnRenamed("network", "line_text")
    errors = lines.where("form = 'error'").withColumnRenamed("error_text", "line_text")
    # Add a zero-count row per list so that lists with no valid lines still get a count.
    zero_counts = lines.where("line_id = 1").selectExpr(
        "file_name", "0 AS address_count"
    )
    block_sizes = blocks.select("file_name", "address_count").unionByName(zero_counts)
    address_counts = block_sizes.groupBy("file_name").agg(
        F.sum("address_count").alias("address_count")
    )
    run_concurrently(
        spark,
        lambda: write_lines(networks, f"{output_dir}/networks", order="first_ip"),
        lambda: write_lines(errors, f"{output_dir}/errors"),
        lambda: StoredTable(spark, f"{output_dir}/address_counts").replace(
            address_counts
        ),
    )
    return blocks.select("file_name", "network", "address_count")


def merge_ip_lists(lines: DataFrame) -> DataFrame:
    """Merge all lists into maximal ranges, with the number of source lines and files for each range."""
    ranges_by_start = parse_valid_ranges(lines).groupBy("first_ip", "file_name")
    ranges_by_start = ranges_by_start.agg(
        F.max("last_ip").alias("last_ip"), F.count("*").alias("lines")
    )
    ranges_by_start = materialize(
        ranges_by_start.withColumn("all_lists", F.lit(True)), "ranges"
    )
    merged_starts = compute_merged_starts(ranges_by_start, ["all_lists"]).select(
        "first_ip", "merged_start"
    )
    return (
        lookup(ranges_by_start, merged_starts, ["first_ip"], "inner")
        .groupBy("merged_start")
        .agg(
            F.max("last_ip").alias("last_ip"),
            F.expr("max(last_ip) - merged_start + 1 AS address_count"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
        .withColumnRenamed("merged_start", "first_ip")
    )
