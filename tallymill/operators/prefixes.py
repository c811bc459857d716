"""Match IP addresses to the networks that contain them.

A range join would compare every address with every network. Instead, each address is masked to every prefix
length that the networks use (at most 129), and the resulting prefixes are matched with an equi-join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.functions.ip import address_bits, parse_address, prefix_masks
from tallymill.operators.joins import lookup_exploded, hashable_row

# The columns that identify a network. A single address is a network with a full-length prefix.
PREFIX_COLUMNS = ["family", "prefix_length", "high", "low"]


def with_address_prefix(df: DataFrame, column: str) -> DataFrame:
    """Add the `PREFIX_COLUMNS` for the IP address in ``column``; null if it is invalid."""
    parsed_df = with_computed(df, "_ip", parse_address(F.col(column)))
    length = F.when(F.isnotnull("_ip"), address_bits(F.col("_ip.family")))
    return parsed_df.select(
        df["*"], "_ip.family", length.alias("prefix_length"), "_ip.high", "_ip.low"
    )


def with_network_prefix(df: DataFrame, column: str) -> DataFrame:
    """Add the `PREFIX_COLUMNS` for the CIDR block in ``column``, with host bits cleared; null if it is invalid."""
    parsed_df = with_computed(
        df, "_ip", parse_address(F.substring_index(column, "/", 1))
    )
    length = F.regexp_extract(column, r"^[^/]*/([0-9]+)\z", 1).try_cast("int")
    parsed_df = with_computed(parsed_df, "_length", length)
    ip, length = F.col("_ip"), F.col("_length")
    high_mask, low_mask = prefix_masks(length)
    values = [
        ip.family,
        length,
        ip.high.bitwiseAND(high_mask),
        ip.low.bitwiseAND(low_mask),
    ]
    is_valid = ip.isNotNull() & (length <= address_bits(ip.family))
    return parsed_df.select(
        df["*"],
        *(
            F.when(is_valid, value).alias(name)
            for name, value in zip(PREFIX_COLUMNS, values)
        ),
    )


def collect_prefix_lengths(networks: DataFrame) -> dict[int, list[int]]:
    """Collect the distinct prefix lengths per address family: at most 33 for IPv4 and 129 for IPv6."""
    rows = (
        networks.where("family IS NOT NULL")
        .select("family", "prefix_length")
        .distinct()
        .collect()
    )
    return {
        family: sorted(length for row_family, length in rows if row_family == family)
        for family in (4, 6)
    }


def explode_enclosing_prefixes(
    df: DataFrame, lengths: Mapping[int, Sequence[int]], *, strictly: bool = False
) -> DataFrame:
    """Mask each row's prefix to each of its family's ``lengths`` up to its own, which ``strictly`` excludes."""
    ipv4, ipv6 = (
        f"cast(array({', '.join(map(str, lengths[family]))}) AS array<int>)"
        for family in (4, 6)
    )
    exploded_df = df.withColumn(
        "_length",
        F.expr(f"explode(CASE family WHEN 4 THEN {ipv4} WHEN 6 THEN {ipv6} END)"),
    )
    exploded_df = exploded_df.where(
        "_length < prefix_length" if strictly else "_length <= prefix_length"
    )
    high_mask, low_mask = prefix_masks(F.col("_length"))
    masked_cols = {
        "high": F.col("high").bitwiseAND(high_mask),
        "low": F.col("low").bitwiseAND(low_mask),
    }
    return exploded_df.withColumns(
        {**masked_cols, "prefix_length": F.col("_length")}
    ).drop("_length")


def join_containing_networks(
    df: DataFrame, networks: DataFrame, *, strictly: bool = False
) -> DataFrame:
    """Join each row to every network that contains it, excluding an equal network if ``strictly`` is set.

    The `PREFIX_COLUMNS` in the result are those of the matched network.
    """
    prefixes_df = explode_enclosing_prefixes(
        df, collect_prefix_lengths(networks), strictly=strictly
    )
    return lookup_exploded(
        prefixes_df, networks, PREFIX_COLUMNS, salt_by=hashable_row(prefixes_df)
    )
