"""Writing JSON inside the JVM."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_value(value: Column) -> Column:
    """The JSON text of any value, ``null`` included."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]\z", 1)


def to_json_amount(amount: Column) -> Column:
    """A decimal of up to six places as the nearest double, without an exponent: ``550.0``, ``0.0005``."""
    digits = amount.cast("double").cast("decimal(38,6)").cast("string")
    return F.coalesce(F.regexp_replace(digits, r"(\.[0-9]+?)0+$", "$1"), F.lit("null"))


def to_json_object(members: Mapping[str, Column]) -> Column:
    """A JSON object from members that already are JSON text."""
    pairs = (
        F.concat(F.lit(json.dumps(name, ensure_ascii=False) + ":"), text)
        for name, text in members.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))
