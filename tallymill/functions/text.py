"""Trimming, splitting and word matching."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The highest Unicode whitespace code point is U+3000 (ideographic space).
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def split_literal(text: Column, delimiter: str) -> Column:
    return F.split(text, re.escape(delimiter))


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def contains_all(values: Column, required: Column) -> Column:
    """Check whether the array ``values`` contains every element of the array ``required``."""
    return F.array_size(F.array_except(required, values)) == 0
