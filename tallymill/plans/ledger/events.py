"""Decode raw logs with Spark expressions.

A log *matches* a layout if it has the same first topic and topic count, its topics and data are valid hex
bytes, every argument is within the bounds of the data, integers are in range for their type, and strings are
valid UTF-8. Other logs are skipped. A log may be delivered more than once; duplicates are identical in all columns.
"""

from collections.abc import Collection, Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of, any_of, let, with_computed
from tallymill.functions.wide_integers import (
    negative_int256_to_string,
    small_uint_to_string,
    uint256_to_string,
)
from tallymill.plans.ledger.layouts import (
    COIN_TRANSFER,
    KNOWN_EVENTS,
    NFT_TRANSFER,
    TRANSFER_BATCH,
    TRANSFER_SINGLE,
    Argument,
    EventLayout,
)
from tallymill.sources.literals import create_literal_df

LOG_KEY = ["transaction_hash", "log_index"]
ZERO_ADDRESS = "0x" + "00" * 20

_WORD_BYTES = 32
_MAX_PLAIN_WORDS = 5
_LAYOUT_SCHEMA = (
    "layout int, topic string, topic_count int, event_name string, words int, plain_kinds array<string>, arguments "
    "array<struct<name: string, kind: string, size: int, dynamic: boolean, words: int, slot: int, position: int>>"
)


def filter_logs(
    logs: DataFrame,
    *,
    contracts: Collection[str] | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Filter logs by contract, block range (inclusive) or time. Range filters are pushed down to the file scan."""
    if contracts is not None:
        logs = logs.where(
            F.lower("address").isin([address.lower() for address in contracts])
        )
    if from_block is not None:
        logs = logs.where(F.col("block_number") >= from_block)
    if to_block is not None:
        logs = logs.where(F.col("block_number") <= to_block)
    if since is not None:
        logs = logs.where(F.col("block_time") >= since)
    if before is not None:
        logs = logs.where(F.col("block_time") < before)
    return logs


def has_shape(layout: EventLayout) -> Column:
    """Return whether a log has the layout's first topic and topic count."""
    return F.expr(
        f"array_size(topics) = {layout.topic_count} AND lower(get(topics, 0)) = '{layout.topic}'"
    )


def _with_payload_bytes(logs: DataFrame, max_topic_count: int) -> DataFrame:
    """Concatenate the topics after the first and the data into ``_bytes``, dropping logs with malformed hex.

    Decoding validates the hex digits faster than a regex would, and binary values can be sliced without a scan.
    """

    def hex_digits_sql(hex_expr: str, length_condition: str) -> str:
        is_valid = f"left({hex_expr}, 2) IN ('0x', '0X') AND octet_length({hex_expr}) {length_condition}"
        return f"if({is_valid}, substr({hex_expr}, 3), NULL)"

    topics = [
        (index, hex_digits_sql(f"get(topics, {index})", "= 66"))
        for index in range(1, max_topic_count)
    ]
    topic_exprs = [
        f"if(array_size(topics) > {index}, {topic}, '')" for index, topic in topics
    ]
    payload_hex = (
        f"concat({', '.join([*topic_exprs, hex_digits_sql('log_data', '% 2 = 0')])})"
    )
    return with_computed(
        logs, "_bytes", F.expr(f"try_to_binary({payload_hex}, 'hex')")
    ).where("_bytes IS NOT NULL")


def filter_logs_by_layout(logs: DataFrame, *layouts: EventLayout) -> DataFrame:
    """Return the logs that match any of the layouts."""

    def is_decodable(argument: Argument) -> Column:
        content = _extract_argument_bytes(argument)
        return F.isnotnull(
            _try_decode_utf8(content) if argument.kind == "string" else content
        )

    def matches_layout(layout: EventLayout) -> Column:
        dynamic_checks = [
            is_decodable(argument) for argument in layout.arguments if argument.dynamic
        ]
        return all_of(
            [
                has_shape(layout),
                F.length("_bytes") >= _WORD_BYTES * layout.words,
                *dynamic_checks,
            ]
        )

    candidate_logs = logs.where(any_of(map(has_shape, layouts)))
    max_topic_count = max(layout.topic_count for layout in layouts)
    return _with_payload_bytes(candidate_logs, max_topic_count).where(
        any_of(map(matches_layout, layouts))
    )


def _extract_argument_bytes(argument: Argument) -> Column:
    """Return the argument's bytes, or null if a dynamic argument is out of bounds."""
    if argument.dynamic:
        return _read_dynamic_bytes(
            F.lit(argument.slot), F.lit(1 if argument.kind == "string" else _WORD_BYTES)
        )
    return F.substring(
        "_bytes", _WORD_BYTES * argument.slot + 1, _WORD_BYTES * argument.words
    )


def _read_dynamic_bytes(slot: Column, item_size: Column) -> Column:
    """Read the length-prefixed content at the offset stored in ``slot``."""

    def safe_slice(start: Column, size: Column) -> Column:
        chunk = F.substr("_bytes", (start + 1).cast("int"), size.cast("int"))
        return F.when(start + size <= F.length("_bytes"), chunk)

    def decode_uint32(word: Column) -> Column:
        return F.when(
            F.substring(word, 1, 28) == bytes(28),
            F.conv(F.hex(word), 16, 10).cast("long"),
        )

    def read_uint32(start: Column) -> Column:
        return let(safe_slice(start, F.lit(_WORD_BYTES)), decode_uint32)

    def read_items(start: Column) -> Column:
        return let(
            read_uint32(start),
            lambda length: safe_slice(start + _WORD_BYTES, length * item_size),
        )

    data_start = (F.array_size("topics") - 1) * _WORD_BYTES
    return let(data_start + read_uint32(slot * _WORD_BYTES), read_items)


def _try_decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def _split_hex_words(content: Column) -> Column:
    return F.regexp_extract_all(F.hex(content), F.lit(".{64}"), 0)


def _format_hex(digits: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(digits))


def _word_to_address(word: Column) -> Column:
    return _format_hex(F.substring(word, 25, 40))


def word_to_long(word: Column) -> Column:
    """Convert a 64-digit hex word to a bigint, or null if the value is 2**63 or greater."""
    return F.when(
        word < "0" * 48 + "8", F.conv(F.substring(word, 49, 16), 16, 10).cast("long")
    )


def decode_logs(
    logs: DataFrame,
    layouts: Sequence[EventLayout] = KNOWN_EVENTS,
    *,
    event: str | None = None,
    **filters,
) -> DataFrame:
    """Decode and deduplicate matching logs into ``event_name``, ``arg_names`` and string ``arg_values``.

    Integers keep full precision, and arrays are comma-separated. ``event`` selects one event by name, and
    ``filters`` are passed to `filter_logs`. The layouts are joined as a lookup table, so the expressions do
    not grow with the number of layouts.
    """
    decoded = _decode_matching_logs(logs, layouts, event, filters).withColumn(
        "arg_names", F.col("arguments.name")
    )
    return decoded.select(
        *LOG_KEY, "block_number", "address", "event_name", "arg_names", "arg_values"
    )


def decode_arguments(
    logs: DataFrame,
    layouts: Sequence[EventLayout],
    *,
    event: str | None = None,
    **filters,
) -> DataFrame:
    """Decode logs like `decode_logs`, but return one row per argument.

    Each row has the argument's zero-based declared ``position``, ``arg_name`` and ``arg_value``.
    """
    explode_expr = "inline(arrays_zip(arguments, arg_values)) AS (argument, arg_value)"
    arguments = _decode_matching_logs(logs, layouts, event, filters).selectExpr(
        *LOG_KEY, "event_name", explode_expr
    )
    return arguments.selectExpr(
        *LOG_KEY,
        "argument.position",
        "event_name",
        "argument.name AS arg_name",
        "arg_value",
    )


def _decode_matching_logs(
    logs: DataFrame, layouts: Sequence[EventLayout], event: str | None, filters: dict
) -> DataFrame:
    layouts_by_key = {(layout.topic, layout.topic_count): layout for layout in layouts}
    if len(layouts_by_key) < len(set(layouts)):
        raise ValueError(
            "two different layouts have the same first topic and number of topics"
        )
    selected_layouts = {
        key: layout
        for key, layout in layouts_by_key.items()
        if event in (None, layout.name)
    }
    if not selected_layouts:
        raise ValueError(f"no layout for the event {event!r}")
    rows = [
        (
            layout_id,
            *key,
            layout.name,
            layout.words,
            layout.plain_kinds,
            list(map(astuple, layout.arguments)),
        )
        for layout_id, (key, layout) in enumerate(selected_layouts.items())
    ]
    layout_lookup = create_literal_df(logs.sparkSession, rows, _LAYOUT_SCHEMA)
    candidate_logs = (
        filter_logs(logs, **filters)
        .withColumns(
            {
                "topic": F.lower(F.get("topics", 0)),
                "topic_count": F.array_size("topics"),
            }
        )
        .join(layout_lookup, ["topic", "topic_count"])
    )
    # Most logs contain only a few single-word arguments, which take the codegen fast path. Higher-order
    # functions are interpreted, so they are only the fallback for arrays, strings and very large integers.
    fast_values = F.slice(
        F.array(*map(_format_plain_argument, range(_MAX_PLAIN_WORDS))),
        1,
        F.array_size("arguments"),
    )
    arg_values = F.zip_with(
        "quick",
        "arguments",
        lambda value, arg: F.coalesce(value, _format_argument(arg)),
    )
    return (
        _with_payload_bytes(
            candidate_logs, max(topic_count for _, topic_count in selected_layouts)
        )
        .where(f"length(_bytes) >= {_WORD_BYTES} * words")
        .withColumn("quick", fast_values)
        .transform(with_computed, "arg_values", arg_values)
        .where("forall(arg_values, value -> value IS NOT NULL)")
        .selectExpr(
            *LOG_KEY,
            "block_number",
            "lower(address) AS address",
            "layout",
            "arg_values",
        )
        # Carry only the layout ID through the deduplication shuffle, then rejoin the layout details.
        .distinct()
        .join(layout_lookup.select("layout", "event_name", "arguments"), "layout")
    )


def _format_word(kind: Column, word: Column, integer_text: Column) -> Column:
    bool_text = (word != "0" * 64).cast("string")
    return (
        F.when(kind == "address", _word_to_address(word))
        .when(kind == "bool", bool_text)
        .otherwise(integer_text)
    )


def _format_plain_argument(slot: int) -> Column:
    kind = F.get("plain_kinds", slot)
    word = F.hex(F.substring("_bytes", _WORD_BYTES * slot + 1, _WORD_BYTES))
    return _format_word(kind, word, F.when(kind == "uint", small_uint_to_string(word)))


def _format_sized_word(kind: Column, size: Column, word: Column) -> Column:
    """Format a fixed-size byte string or integer of ``size`` bytes. Out-of-range integers become null."""
    padding = F.substr(word, F.lit(1), 64 - 2 * size)
    is_negative = (kind == "int") & (F.substr(word, 65 - 2 * size, F.lit(1)) >= "8")
    return (
        F.when(kind == "fixed", _format_hex(F.substr(word, F.lit(1), 2 * size)))
        .when(
            is_negative,
            F.when(F.ltrim(padding, F.lit("F")) == "", negative_int256_to_string(word)),
        )
        .when(F.ltrim(padding, F.lit("0")) == "", uint256_to_string(word))
    )


def _format_argument(argument: Column) -> Column:
    """Format the argument described by a layout's argument struct as a string, or null if it cannot be decoded."""
    kind, slot = argument["kind"], argument["slot"]

    def format_item(word: Column) -> Column:
        return _format_word(
            kind, word, _format_sized_word(kind, argument["size"], word)
        )

    def join_items(items: Column) -> Column:
        return F.when(F.forall(items, F.isnotnull), F.array_join(items, ","))

    def format_content(content: Column) -> Column:
        return (
            F.when(kind == "string", _try_decode_utf8(content))
            .when(kind == "bytes", _format_hex(F.hex(content)))
            .otherwise(
                let(F.transform(_split_hex_words(content), format_item), join_items)
            )
        )

    static_bytes = F.substr(
        "_bytes", slot * _WORD_BYTES + 1, argument["words"] * _WORD_BYTES
    )
    dynamic_bytes = _read_dynamic_bytes(
        slot, F.when(kind.isin("string", "bytes"), 1).otherwise(_WORD_BYTES)
    )
    return let(
        F.when(argument["dynamic"], dynamic_bytes).otherwise(static_bytes),
        format_content,
    )


def _extract_transfers(
    logs: DataFrame, layout: EventLayout, *columns: Column | str
) -> DataFrame:
    """Select the columns common to all transfer types, with lowercase addresses, plus ``columns``."""
    return logs.select(
        *LOG_KEY,
        "block_number",
        F.lower("address").alias("address"),
        _word_to_address(F.hex(_extract_argument_bytes(layout["from"]))).alias(
            "from_address"
        ),
        _word_to_address(F.hex(_extract_argument_bytes(layout["to"]))).alias(
            "to_address"
        ),
        *columns,
    )


def extract_nft_transfers(logs: DataFrame) -> DataFrame:
    """Extract NFT transfers with the ID as a hex ``token_word``. Does not deduplicate; ``logs`` may be a stream."""
    token_word = F.hex(_extract_argument_bytes(NFT_TRANSFER["tokenId"])).alias(
        "token_word"
    )
    return _extract_transfers(
        filter_logs_by_layout(logs, NFT_TRANSFER),
        NFT_TRANSFER,
        "transaction_index",
        token_word,
    )


def extract_coin_transfers(logs: DataFrame) -> DataFrame:
    """Extract coin transfers with the value as a hex ``value_word``. Does not deduplicate; ``logs`` may be a stream."""
    value_word = F.hex(_extract_argument_bytes(COIN_TRANSFER["value"])).alias(
        "value_word"
    )
    return _extract_transfers(
        filter_logs_by_layout(logs, COIN_TRANSFER), COIN_TRANSFER, value_word
    )


def extract_coin_and_nft_transfers(logs: DataFrame) -> DataFrame:
    """Extract coin and NFT transfers, which use the same topics for sender and recipient. Does not deduplicate."""
    return _extract_transfers(
        filter_logs_by_layout(logs, COIN_TRANSFER, NFT_TRANSFER),
        COIN_TRANSFER,
        "block_time",
    )


def extract_multi_token_items(logs: DataFrame) -> DataFrame:
    """Deduplicate single and batch transfers and explode them into one row per item.

    Each row has a ``token_word`` and a ``value_word``. Batches whose ID and value arrays differ in length
    produce no rows.
    """

    def extract_items(single_arg: str, batch_arg: str) -> Column:
        single = _extract_argument_bytes(TRANSFER_SINGLE[single_arg])
        batch = _extract_argument_bytes(TRANSFER_BATCH[batch_arg])
        return (
            F.when(has_shape(TRANSFER_BATCH), batch).otherwise(single).alias(batch_arg)
        )

    operator = _word_to_address(
        F.hex(_extract_argument_bytes(TRANSFER_SINGLE["operator"]))
    ).alias("operator")
    matching_logs = filter_logs_by_layout(logs, TRANSFER_SINGLE, TRANSFER_BATCH)
    transfers = _extract_transfers(
        matching_logs,
        TRANSFER_SINGLE,
        operator,
        extract_items("id", "ids"),
        extract_items("value", "values"),
    )
    ids, values = F.col("ids"), F.col("values")
    pairs = F.arrays_zip(
        _split_hex_words(ids).alias("token_word"),
        _split_hex_words(values).alias("value_word"),
    )
    item = F.posexplode(F.when(F.length(ids) == F.length(values), pairs)).alias(
        "item_index", "item"
    )
    return (
        transfers.distinct()
        .select("*", item)
        .select("*", "item.*")
        .drop("ids", "values", "item")
    )
