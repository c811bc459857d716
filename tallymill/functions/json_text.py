"""Lossless JSON parsing and serialization at any nesting depth, for jobs that traverse or rewrite documents.

Spark's parser rejects duplicate keys, deep nesting and long numbers, and normalizes numbers (``1.50`` to ``1.5``,
long integers to doubles). These helpers preserve number literals and keep the last value of a duplicate key.
`parse_json_object` defines what counts as a valid JSON object throughout the library.
"""

import json
import re
from collections.abc import Iterator
from json.encoder import encode_basestring


class JsonNumber(str):
    """A JSON number stored as its original literal."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_LOSSLESS_DECODER_OPTIONS = {
    "parse_int": JsonNumber,
    "parse_float": JsonNumber,
    "parse_constant": _reject_constant,
}
_NEXT_TOKEN_PATTERN = re.compile(r"[ \t\n\r]*(.?)", re.DOTALL)


def parse(text: str) -> object:
    """Parse ``text`` as JSON, raising ``ValueError`` if it is invalid."""
    try:
        return json.loads(text, **_LOSSLESS_DECODER_OPTIONS)
    except RecursionError:
        return parse_with_stack(text)


def parse_json_object(text: str | None) -> dict | None:
    """Parse ``text`` as a JSON object, returning None for any other input."""
    try:
        value = parse(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_with_stack(text: str) -> object:
    """Parse JSON of any depth iteratively, using the standard decoder for scalars and a stack for open containers."""
    decode_scalar, position = (
        json.JSONDecoder(**_LOSSLESS_DECODER_OPTIONS).raw_decode,
        0,
    )

    def try_consume(token: str) -> bool:
        nonlocal position
        match = _NEXT_TOKEN_PATTERN.match(text, position)
        position = match.end() if match[1] == token else match.start(1)
        return match[1] == token

    def parse_value() -> object:
        nonlocal position
        for token, container_type in (("{", dict), ("[", list)):
            if try_consume(token):
                stack.append(container_type())
                return stack[-1]
        scalar, position = decode_scalar(text, position)
        return scalar

    stack = []
    root = parse_value()
    while stack:
        parent = stack[-1]
        if try_consume("]" if isinstance(parent, list) else "}"):
            stack.pop()
        elif parent and not try_consume(","):
            raise ValueError(f"expected a comma at {position}")
        elif isinstance(parent, list):
            parent.append(parse_value())
        elif type(key := parse_value()) is str and try_consume(":"):
            parent[key] = parse_value()
        else:
            raise ValueError(f"expected a key and a colon at {position}")
    if not try_consume(""):
        raise ValueError(f"extra text at {position}")
    return root


def serialize_json(value: object, sort_keys: bool = True) -> str:
    """Serialize ``value`` as compact JSON with minimal escaping."""
    chunks, stack = [], [(iter([("", value)]), "")]
    while stack:
        for prefix, item in stack[-1][0]:
            if isinstance(item, str):
                chunks += prefix, (
                    item if isinstance(item, JsonNumber) else encode_basestring(item)
                )
            elif isinstance(item, (dict, list)):
                opening, closing = "{}" if isinstance(item, dict) else "[]"
                chunks += prefix, opening
                stack.append((_iter_children(item, sort_keys), closing))
                break
            else:
                chunks += prefix, json.dumps(item)
        else:
            chunks.append(stack.pop()[1])
    return storable("".join(chunks))


def _iter_children(
    container: dict | list, sort_keys: bool
) -> Iterator[tuple[str, object]]:
    """Yield ``(prefix, value)`` for each child, where the prefix holds any preceding comma and key."""
    if isinstance(container, list):
        return (("," * bool(i), item) for i, item in enumerate(container))
    keys = sorted(container) if sort_keys else container
    return (
        ("," * bool(i) + encode_basestring(key) + ":", container[key])
        for i, key in enumerate(keys)
    )


def storable(text: str) -> str:
    """Re-escape unpaired surrogates in ``text``, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()
