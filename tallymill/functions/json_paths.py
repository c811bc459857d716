"""Extract values and keys from JSON objects, in the JVM where that is lossless and with a Python UDF otherwise."""

from collections.abc import Callable, Mapping, Sequence
from types import EllipsisType, NoneType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.functions.columns import let, with_computed
from tallymill.functions.json_text import (
    JsonNumber,
    parse_json_object,
    serialize_json,
    storable,
)

Path = Sequence[str | int | EllipsisType]

_JSON_TYPES = {
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    NoneType: "null",
    list: "array",
    dict: "object",
}
_JSON_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}

# Literals that Spark does not round-trip: negative zero, trailing zeros, exponents, long numbers and surrogates.
_LOSSY_LITERAL_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++\.\d*0|-?[\d.]++[eE][-+]?\d++|-?[\d.]{19,}+)\s*+[,\]}]|\\u[dD]"


def with_values(
    df: DataFrame, name: str, text: Column | str, paths: Mapping[str, Path]
) -> DataFrame:
    """Add a struct with the ``kind`` and ``text`` of the value at each named path; null unless ``text`` is an object.

    A path consists of object keys (strings) and zero-based array indexes (integers), and yields null if it does
    not exist. A path ending in ``...`` yields the list of an array's elements. ``kind`` is one of string, number,
    boolean, null, array or object. The ``text`` field is the unquoted value for strings, the JSON literal for other
    scalars, and null for arrays and objects.
    """

    def extract_from_variant(root: Column) -> Column:
        return F.struct(
            *(
                _extract_variant_path(root, path).alias(field)
                for field, path in paths.items()
            )
        )

    def extract_from_dict(root: dict) -> tuple:
        return tuple([_extract_python_path(root, path) for path in paths.values()])

    return with_parsed_json(df, name, text, extract_from_variant, extract_from_dict)


def with_json_keys(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Add the distinct top-level keys of a JSON object, in no particular order; null if ``text`` is not an object."""

    def extract_variant_keys(root: Column) -> Column:
        return F.map_keys(root.cast("map<string, variant>"))

    return with_parsed_json(
        df, name, text, extract_variant_keys, lambda root: list(map(storable, root))
    )


def text_if_type(value: Column, *json_types: str) -> Column:
    """Return the text of a `with_values` result if its kind is one of ``json_types``, otherwise null."""
    return F.when(value.kind.isin(*json_types), value.text)


def string_elements(values: Column) -> Column:
    """Return the string elements of an array extracted by `with_values`, or an empty array for null."""
    return F.coalesce(
        F.filter(values, lambda value: value.kind == "string").text, F.array()
    )


def may_have_lossy_literals(text: Column) -> Column:
    """Check whether a JSON string may contain a number or escape sequence that Spark does not round-trip."""
    return text.rlike(_LOSSY_LITERAL_PATTERN)


def with_parsed_json(
    df: DataFrame,
    name: str,
    text: Column | str,
    jvm_extractor: Callable[[Column], Column],
    python_extractor: Callable,
) -> DataFrame:
    """Parse ``text`` as a variant and add the result of ``jvm_extractor``; null if ``text`` is not a JSON object.

    The Python fallback only handles objects that Spark rejects or does not round-trip, or for which
    ``jvm_extractor`` returns null. These are passed to ``python_extractor`` as dicts.
    """

    def extract_lossless(document: str | None) -> object:
        root = document and parse_json_object(document)
        return None if root is None else python_extractor(root)

    trimmed = F.col("_json")
    may_be_object = trimmed.startswith("{") & trimmed.endswith("}")
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the text in an array with a
    # sentinel and check that it parses as the second element. The input can't spoof this by containing its own hash.
    sentinel = F.xxhash64(trimmed)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), trimmed, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap_and_extract(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel
        return F.when(
            is_single_value,
            let(F.try_variant_get(wrapped, "$[0]", "variant"), jvm_extractor),
        )

    jvm_result = F.when(
        may_be_object & ~may_have_lossy_literals(trimmed),
        let(wrapped, unwrap_and_extract),
    )
    df = with_computed(
        df.withColumn("_json", F.btrim(text, F.lit(" \t\n\r"))), name, jvm_result
    )
    fallback_input = F.when(may_be_object & F.isnull(name), F.make_valid_utf8(trimmed))
    fallback_result = map_rows_with_udf(
        extract_lossless, df.schema[name].dataType.simpleString(), fallback_input
    )
    return with_computed(df, name, F.coalesce(name, fallback_result)).drop("_json")


def _extract_variant_path(root: Column, path: Path) -> Column:
    json_path = "".join(
        f"[{step}]" if isinstance(step, int) else f'["{step}"]'
        for step in path
        if step is not ...
    )
    if path[-1] is ...:
        elements = F.try_variant_get(root, f"${json_path}", "array<variant>")
        return F.coalesce(F.transform(elements, _describe_variant), F.array())
    return let(F.try_variant_get(root, f"${json_path}", "variant"), _describe_variant)


def _describe_variant(variant: Column) -> Column:
    def build_value_struct(serialized: Column) -> Column:
        first_char = F.substring(serialized, 1, 1)
        type_map = F.map_from_arrays(
            F.lit(list(_JSON_TYPES_BY_FIRST_CHAR)),
            F.lit(list(_JSON_TYPES_BY_FIRST_CHAR.values())),
        )
        text = F.when(first_char == '"', variant.cast("string")).when(
            ~first_char.isin("[", "{"), serialized
        )
        value_struct = F.struct(
            F.coalesce(type_map[first_char], F.lit("number")).alias("kind"),
            text.alias("text"),
        )
        return F.when(serialized.isNotNull(), value_struct)

    return let(F.to_json(variant), build_value_struct)


def _extract_python_path(value: object, path: Path) -> tuple | list | None:
    for step in path:
        has_key = isinstance(value, dict) and step in value
        has_index = (
            isinstance(value, list) and isinstance(step, int) and 0 <= step < len(value)
        )
        if has_key or has_index:
            value = value[step]
        elif step is ... and isinstance(value, list):
            return [_json_type_and_text(element) for element in value]
        else:
            return [] if path[-1] is ... else None
    return _json_type_and_text(value)


def _json_type_and_text(value: object) -> tuple[str, str | None]:
    if isinstance(value, (dict, list)):
        return _JSON_TYPES[type(value)], None
    return _JSON_TYPES[type(value)], (
        storable(value) if isinstance(value, str) else serialize_json(value)
    )
