"""Decode bytes using the first candidate encoding that succeeds without errors.

Plain UTF-8 is handled in the JVM. Everything else goes through a Python UDF, because Spark supports neither
GB18030 nor HTML character references.
"""

import codecs
import html
import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.functions.columns import is_true

# Byte-order marks and their codecs. The UTF-8 BOM is stripped; UTF-16 BOMs are preserved as U+FEFF.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF16_LE: "utf-16-le",
}

_META_TAG = re.compile(rb"<\s*meta\b[^>]*", re.IGNORECASE)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([^\s"'/;]*)""", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def decode_body_column(
    body: Column | str, is_html: Column | str | bool = False
) -> Column:
    """Decode ``body`` into a struct of ``decided_by`` (the strategy used) and ``text``; null for a null body.

    Strategies are tried in order: ``bom`` (byte-order mark), ``meta`` (charset declared by an HTML page),
    ``utf-8``, ``gb18030`` and ``none`` (Latin-1 fallback). For HTML, character references and then percent
    escapes are each unescaped once.
    """
    body, is_html = (
        F.col(value) if isinstance(value, str) else F.lit(value)
        for value in (body, is_html)
    )
    text = body.cast("string")
    needs_udf = text.startswith("\ufeff") | (
        is_true(is_html) & text.rlike("(?i)[&%]|charset")
    )
    is_plain_utf8 = F.is_valid_utf8(text) & ~needs_udf
    udf_result = map_rows_with_udf(
        _decode_body,
        "decided_by string, text string",
        F.when(~is_plain_utf8, body),
        is_html,
    )
    return F.when(
        is_plain_utf8, F.struct(F.lit("utf-8").alias("decided_by"), text.alias("text"))
    ).otherwise(udf_result)


def _decode_body(body: bytes | None, is_html: bool | None) -> tuple[str, str] | None:
    if body is None:
        return None
    encodings = {
        "bom": next(
            (codec for bom, codec in _BOM_ENCODINGS.items() if body.startswith(bom)),
            None,
        ),
        "meta": _find_declared_charset(body) if is_html else None,
        "utf-8": "utf-8",
        "gb18030": "gb18030",
        "none": "latin-1",
    }
    attempts = (
        (strategy, try_decode(body, codec))
        for strategy, codec in encodings.items()
        if codec
    )
    strategy, text = next(attempt for attempt in attempts if attempt[1] is not None)
    if is_html:
        # Truncate numeric references to eight digits. That is already outside the Unicode range, and Python
        # rejects integer strings with thousands of digits.
        text = unquote(html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)))
    return strategy, text


def _find_declared_charset(body: bytes) -> str | None:
    matches = (_CHARSET.search(tag[0]) for tag in _META_TAG.finditer(body))
    return next((match[1].decode("latin-1") for match in matches if match), None)


def try_decode(body: bytes, codec: str, errors: str = "strict") -> str | None:
    """Decode ``body``, returning None if the codec is unknown, fails, or yields surrogates that UTF-8 cannot encode."""
    try:
        text = body.decode(codec, errors)
        text.encode()
    except (LookupError, ValueError):
        return None
    return text
