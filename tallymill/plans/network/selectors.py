"""Parse the selector groups of a proxy profile, and filter and sort their member nodes."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of
from tallymill.functions.json_paths import string_elements, text_if_type, with_values
from tallymill.operators.joins import lookup
from tallymill.operators.sizing import with_size_stats

_LINE_KEY = ["line_id", "file_name"]


def parse_selectors(lines: DataFrame) -> DataFrame:
    """Parse JSON lines and return the named groups of type Selector with their ``members``."""
    json_paths = {"name": ["name"], "type": ["type"], "members": ["all", ...]}
    return with_size_stats(
        with_values(lines, "group", "line_text", json_paths)
        .where(text_if_type(F.col("group.type"), "string") == "Selector")
        .select(
            *_LINE_KEY,
            text_if_type(F.col("group.name"), "string").alias("group_name"),
            string_elements(F.col("group.members")).alias("members"),
        )
        .where("group_name IS NOT NULL")
    )


def filter_selectors(
    selectors: DataFrame, include: str, exclude: str, preferred: str
) -> DataFrame:
    """Keep the members that match an ``include`` and no ``exclude`` pattern, sorted with ``preferred`` ones first.

    Patterns are regular expressions separated by commas or spaces; an empty pattern list disables that filter.
    Only base groups are filtered. A group that references a selector in the same file is left unchanged.
    """
    include_patterns, exclude_patterns = (
        re.findall(r"[^\s,]+", patterns) for patterns in (include, exclude)
    )

    def matches_filters(member: Column) -> Column:
        return any_of(map(member.rlike, include_patterns or [""])) & ~any_of(
            map(member.rlike, exclude_patterns)
        )

    def sort_key(member: Column) -> Column:
        return F.struct(~member.contains(preferred), member.alias("member"))

    exploded_members = selectors.select(
        *_LINE_KEY, F.explode("members").alias("group_name")
    )
    group_names = selectors.select("file_name", "group_name").distinct()
    nested_groups = lookup(
        exploded_members,
        group_names,
        group_names.columns,
        "left_semi",
        salt_by="line_id",
    )
    nested_groups = nested_groups.selectExpr(*_LINE_KEY, "true AS is_nested").distinct()
    filtered_members = F.sort_array(
        F.transform(F.filter("members", matches_filters), sort_key)
    )["member"]
    is_base = F.isnull("is_nested")
    return selectors.join(nested_groups, _LINE_KEY, "left").select(
        *_LINE_KEY,
        "group_name",
        is_base.alias("is_base"),
        F.when(is_base, filtered_members).otherwise(F.col("members")).alias("members"),
    )
