"""Parse IP addresses and networks into numeric form using native Spark expressions.

An address is stored as its ``family`` (4 or 6) and its bits, left-aligned in the bigints ``high`` and ``low``.
Applying a prefix mask then takes the same two bitwise ANDs for both families.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import let

OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}"

_HEXTET_PATTERN = "[0-9a-fA-F]{1,4}"
_HEXTETS_PATTERN = f"(?:{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,6}})?"


def ipv4_to_int(text: Column) -> Column:
    """Convert a string matching `IPV4_PATTERN` to its unsigned 32-bit integer value."""
    octets = (
        F.split_part(text, F.lit("."), F.lit(position)).cast("long")
        for position in range(1, 5)
    )
    return sum(octet * weight for octet, weight in zip(octets, (2**24, 2**16, 2**8, 1)))


def int_to_ipv4(value: Column) -> Column:
    octets = (
        F.shiftright(value, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return F.concat_ws(".", *octets)


def parse_address(text: Column) -> Column:
    """Parse ``text`` into a (``family``, ``high``, ``low``) struct; null unless it is a single IPv4 or IPv6 address."""
    ipv4 = _address_struct(4, F.shiftleft(ipv4_to_int(text), 32), F.lit(0).cast("long"))
    ipv6 = let(let(_ipv4_suffix_to_hex(text), _expand_ipv6), _ipv6_from_hex)
    return F.when(text.rlike(rf"^{IPV4_PATTERN}\z"), ipv4).when(
        text.contains(":"), ipv6
    )


def _address_struct(family: int, high: Column, low: Column) -> Column:
    return F.struct(F.lit(family).alias("family"), high.alias("high"), low.alias("low"))


def _ipv4_suffix_to_hex(text: Column) -> Column:
    """Convert an embedded IPv4 suffix to hextets, e.g. ``::ffff:1.2.3.4`` to ``::ffff:0102:0304``."""
    digits = F.lpad(F.hex(ipv4_to_int(F.substring_index(text, ":", -1))), 8, "0")
    normalized = F.concat(
        F.regexp_replace(text, r"[0-9.]+\z", ""),
        F.regexp_replace(digits, "^....", "$0:"),
    )
    return F.when(text.rlike(rf":{IPV4_PATTERN}\z"), normalized).otherwise(text)


def _expand_ipv6(text: Column) -> Column:
    padded = F.regexp_replace(
        F.regexp_replace(text, _HEXTET_PATTERN, "000$0"),
        "0*([0-9a-fA-F]{4})(?=:|$)",
        "$1",
    )
    num_omitted = 8 - F.regexp_count(text, F.lit(_HEXTET_PATTERN))
    is_full_form = text.rlike(rf"^{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{7}}\z")
    is_compressed = text.rlike(rf"^{_HEXTETS_PATTERN}::{_HEXTETS_PATTERN}\z") & (
        num_omitted > 0
    )
    expanded = F.replace(padded, F.lit("::"), F.repeat(F.lit("0000"), num_omitted))
    return F.when(
        is_full_form | is_compressed, F.replace(expanded, F.lit(":"), F.lit(""))
    )


def _ipv6_from_hex(digits: Column) -> Column:
    high, low = (
        F.conv(F.substring(digits, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    return F.when(digits.isNotNull(), _address_struct(6, high, low))


def address_bits(family: Column) -> Column:
    return F.when(family == 4, 32).otherwise(128)


def prefix_masks(prefix_length: Column) -> tuple[Column, Column]:
    """Return the bitmasks for ``high`` and ``low`` that keep the first ``prefix_length`` bits."""

    def leading_ones_mask(num_bits: Column) -> Column:
        all_ones = F.lit(-1).cast("long")
        return F.when(num_bits <= 0, 0).otherwise(
            F.call_function("shiftleft", all_ones, 64 - F.least(num_bits, F.lit(64)))
        )

    return leading_ones_mask(prefix_length), leading_ones_mask(prefix_length - 64)


def address_to_hex(family: Column, high: Column, low: Column) -> Column:
    """Format an address as 8 (IPv4) or 32 (IPv6) lowercase hex digits."""
    digits = F.lower(
        F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0"))
    )
    return F.when(family == 4, F.substring(digits, 1, 8)).otherwise(digits)
