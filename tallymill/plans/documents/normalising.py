"""Convert API response fields to their proper types. The API returns nearly everything as strings."""

import logging
import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from decimal import ROUND_DOWN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.functions.json_text import JsonNumber, parse, serialize_json, storable
from tallymill.operators.reports import observed
from tallymill.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

# JSON keys whose values are converted to integers and addresses, respectively.
INTEGER_KEYS = frozenset("""
    block_number number log_index transaction_index gas gas_price gas_limit gas_used
    receipt_cumulative_gas_used receipt_gas_used receipt_status difficulty total_difficulty transaction_count
    base_fee_per_gas balance token_id amount block_number_minted id decimals tokenId earning
    """.split())
ADDRESS_KEYS = frozenset(
    "token_address owner_of from_address to_address address sender".split()
)

_ISO_TIME_PATTERN = re.compile(r"[0-9W-]{7,10}([T ].+)?")
_NUMBER_PATTERN = re.compile(
    r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?"
)
_INTEGER_PATTERN = re.compile("-?[0-9]+")
_HEX_PATTERN = re.compile("0x[0-9a-fA-F]+")
_ADDRESS_PATTERN = re.compile("0x[0-9a-fA-F]{40}")

# Explicit digits are unlimited, but cap the exponent so an 11-character literal cannot expand to a gigabyte of zeros.
_MAX_IMPLIED_ZEROS = 2**24

_RESULT_SCHEMA = "is_json boolean, record string, members array<struct<path: string, value: string>>, oversized int"


def normalise_responses(
    responses: DataFrame, column: str, table: StoredTable
) -> DataFrame:
    """Normalise the JSON in ``column``, overwrite ``table`` with the result, and log counts of unparseable values.

    Timestamps become epoch seconds, integer fields become numbers and addresses are lowercased. Fields that
    fail conversion become null, as do numbers whose exponent implies more than 2^24 zeros. Returns the stored
    rows, which also include ``is_json``, the converted ``members`` as a JSON Pointer ``path`` and a string
    ``value``, and the count of ``oversized`` numbers.
    """
    results = responses.withColumn(
        "_result", map_rows_with_udf(_normalise, _RESULT_SCHEMA, column)
    )
    result = F.col("_result")
    output_cols = {column: result.record} | {
        name: result[name] for name in ("is_json", "members", "oversized")
    }
    metrics = {"broken": F.count_if(~F.col("is_json")), "oversized": F.sum("oversized")}
    observed_df, get_metrics = observed(
        results.withColumns(output_cols).drop("_result"), metrics
    )
    stored = table.replace(observed_df, note=get_metrics)
    if malformed_count := get_metrics()["broken"]:
        logger.warning(
            "%d answers are not JSON; they are marked in %s",
            malformed_count,
            table.path,
        )
    if oversized_count := get_metrics()["oversized"]:
        logger.warning(
            "%d numbers are too long to write out and became null; see %s",
            oversized_count,
            table.path,
        )
    return stored


def _normalise(text: str | None) -> tuple:
    try:
        document = parse(text or "")
    except ValueError:
        return False, text, [], 0
    if not isinstance(document, dict):
        return True, text, [], 0
    members, oversized_count = [], 0
    for path, parent, key in _iter_convertible_members(document):
        try:
            parent[key] = (
                _get_converter(key)(parent[key])
                if isinstance(parent[key], str)
                else None
            )
        except OverflowError:
            parent[key], oversized_count = None, oversized_count + 1
        members.append((path, parent[key]))
    return True, serialize_json(document, sort_keys=False), members, oversized_count


def _iter_convertible_members(document: dict) -> Iterator[tuple[str, dict, str]]:
    """Yield ``(path, parent, key)`` per convertible field, traversing objects and objects directly inside arrays."""
    stack = [("", document, iter(document.items()))]
    while stack:
        _, parent, members = stack[-1]
        for key, value in members:
            if isinstance(value, dict):
                stack.append((key, value, iter(value.items())))
                break
            if isinstance(value, list):
                objects = (
                    (str(index), item)
                    for index, item in enumerate(value)
                    if isinstance(item, dict)
                )
                stack.append((key, value, objects))
                break
            if value and _get_converter(key) and not _is_zero(value):
                segments = [*(segment for segment, _, _ in stack), key]
                yield storable(
                    "/".join(
                        segment.replace("~", "~0").replace("/", "~1")
                        for segment in segments
                    )
                ), parent, key
        else:
            stack.pop()


def _is_zero(value: object) -> bool:
    return isinstance(value, JsonNumber) and not value.lower().partition("e")[0].strip(
        "-0."
    )


def _get_converter(key: str) -> Callable[[str], str | None] | None:
    if key in INTEGER_KEYS:
        return _parse_integer
    if key in ADDRESS_KEYS:
        return _normalise_address
    if "timestamp" in key:
        return _parse_epoch_seconds
    return {
        "created_at": _parse_epoch_seconds,
        "updated_at": _truncate_to_integer,
        "nonce": _parse_nonce,
    }.get(key)


def _truncate_to_integer(text: str) -> JsonNumber | None:
    if not (number_match := _NUMBER_PATTERN.fullmatch(text)):
        return None
    mantissa = number_match[1]
    exponent = Decimal(number_match[2] or 0)
    if not Decimal(mantissa) or exponent < -len(mantissa):
        return JsonNumber("0")
    if exponent > len(mantissa) + _MAX_IMPLIED_ZEROS:
        raise OverflowError(text)
    truncated = Decimal(f"{mantissa}e{exponent}").to_integral_value(ROUND_DOWN)
    return JsonNumber(f"{truncated:f}" if truncated else "0")


def _parse_integer(text: str) -> JsonNumber | None:
    return (
        _truncate_to_integer(text)
        if isinstance(text, JsonNumber) or _INTEGER_PATTERN.fullmatch(text)
        else None
    )


def _parse_nonce(text: str) -> JsonNumber | None:
    return (
        JsonNumber(Decimal(int(text, 16)))
        if _HEX_PATTERN.fullmatch(text)
        else _parse_integer(text)
    )


def _normalise_address(text: str) -> str | None:
    return text.lower() if _ADDRESS_PATTERN.fullmatch(text) else None


def _parse_epoch_seconds(text: str) -> JsonNumber | None:
    if isinstance(text, JsonNumber):
        return _truncate_to_integer(text)
    try:
        timestamp = datetime.fromisoformat(
            text if _ISO_TIME_PATTERN.fullmatch(text) else ""
        )
    except ValueError:
        return None
    return JsonNumber(
        int(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp())
    )
