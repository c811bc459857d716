"""Set and delete values by path in stored JSON objects.

Each path segment is an object key or an array index; negative indexes count from the end. An edit whose path
does not resolve is a no-op. Objects are edited in the JVM as variants, with a Python fallback only for those
that would not round-trip through a variant unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import let
from tallymill.functions.json_paths import (
    Path,
    may_have_lossy_literals,
    with_parsed_json,
)
from tallymill.functions.json_text import parse, serialize_json

_ARRAY_INDEX_PATTERN = re.compile("-?[0-9]+")
# Well below Spark's variant size limit, and larger than any valid array index in a document of this size.
_MAX_VARIANT_BYTES = 2**20


@dataclass(frozen=True)
class SetValue:
    """Set ``value`` at ``path``. A missing final key is created; an out-of-range index appends (prepends if negative)."""

    path: Path
    value: object


@dataclass(frozen=True)
class DeletePath:
    path: Path


def apply_json_edits(
    df: DataFrame, column: str, edits: Sequence[SetValue | DeletePath]
) -> DataFrame:
    """Apply ``edits`` to ``column`` in order, producing compact JSON with sorted keys. Non-objects are unchanged."""
    if any(isinstance(edit.path, str) or not edit.path for edit in edits):
        raise ValueError("a path must be a non-empty list of keys and indexes")
    operations = [
        (
            [str(segment) for segment in edit.path],
            serialize_json(edit.value) if isinstance(edit, SetValue) else None,
        )
        for edit in edits
    ]
    added_json = F.lit(
        serialize_json(
            [[path[-1], parse(new_json)] for path, new_json in operations if new_json]
        )
    )

    def edit_in_jvm(root: Column) -> Column:
        for path, new_json in operations:
            root = let(root, lambda parent: _apply_variant_edit(parent, path, new_json))
        additions_are_lossless = (
            ~may_have_lossy_literals(added_json)
            & F.try_parse_json(added_json).isNotNull()
        )
        return F.when(
            additions_are_lossless & _is_variant_safe(F.concat(column, added_json)),
            F.to_json(root),
        )

    def edit_in_python(root: dict) -> str:
        for path, new_json in operations:
            _apply(root, path, new_json)
        return serialize_json(root)

    edited = with_parsed_json(df, "_edited", column, edit_in_jvm, edit_in_python)
    return edited.withColumn(column, F.coalesce("_edited", column)).drop("_edited")


def _is_variant_safe(text: Column) -> Column:
    """Check that ``text`` is safe to edit as a variant.

    Spark escapes control characters in uppercase hex, and sorts keys by UTF-16 code unit instead of code point.
    """
    key_order_may_differ = text.rlike(r"[\x{10000}-\x{10FFFF}]") & text.rlike(
        r"[\uE000-\uFFFF]|\\u[eEfF]"
    )
    is_small_valid_utf8 = (F.octet_length(text) < _MAX_VARIANT_BYTES) & F.is_valid_utf8(
        text
    )
    return is_small_valid_utf8 & ~text.rlike(r"\\u00[01]") & ~key_order_may_differ


def _apply_variant_edit(
    parent: Column, path: Sequence[str], new_json: str | None
) -> Column:
    """Apply one edit to a variant column, with the same semantics as `_apply`."""
    segment, *rest = path
    new_value = F.try_parse_json(F.lit(new_json or "null"))

    def edit_child(child: Column) -> Column:
        return _apply_variant_edit(child, rest, new_json) if rest else new_value

    def edit_object(members: Column) -> Column:
        if rest:
            return F.transform_values(
                members,
                lambda key, child: F.when(key == segment, edit_child(child)).otherwise(
                    child
                ),
            )
        other_members = F.map_filter(members, lambda key, _: key != segment)
        return (
            other_members
            if new_json is None
            else F.map_concat(other_members, F.create_map(F.lit(segment), new_value))
        )

    def edit_array(elements: Column) -> Column:
        index = max(min(int(segment), _MAX_VARIANT_BYTES), -_MAX_VARIANT_BYTES)
        target_index = F.array_size(elements) + index if index < 0 else F.lit(index)
        if not rest and new_json is None:
            return F.filter(elements, lambda _, i: i != target_index)
        replaced = F.transform(
            elements,
            lambda child, i: F.when(i == target_index, edit_child(child)).otherwise(
                child
            ),
        )
        if rest:
            return replaced
        extended = (
            F.concat(F.array(new_value), elements)
            if index < 0
            else F.concat(elements, F.array(new_value))
        )
        return F.when(
            target_index.between(0, F.array_size(elements) - 1), replaced
        ).otherwise(extended)

    editors_by_type = {"map<string, variant>": edit_object} | (
        {"array<variant>": edit_array}
        if _ARRAY_INDEX_PATTERN.fullmatch(segment)
        else {}
    )
    candidates = (
        F.to_variant_object(let(F.try_variant_get(parent, "$", data_type), editor))
        for data_type, editor in editors_by_type.items()
    )
    return F.coalesce(*candidates, parent)


def _apply(parent: object, path: Sequence[str], new_json: str | None) -> None:
    segment, *rest = path
    if isinstance(parent, dict):
        exists = segment in parent
    elif isinstance(parent, list) and _ARRAY_INDEX_PATTERN.fullmatch(segment):
        segment = int(segment)
        exists = -len(parent) <= segment < len(parent)
    else:
        return

    if rest:
        if exists:
            _apply(parent[segment], rest, new_json)
    elif new_json is None:
        if exists:
            del parent[segment]
    elif exists or isinstance(parent, dict):
        parent[segment] = parse(new_json)
    else:
        parent.insert(0 if segment < 0 else len(parent), parse(new_json))
