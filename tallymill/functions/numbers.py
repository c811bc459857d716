"""NaN handling, decimal rounding and fixed-point formatting for floating-point columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.wide_integers import LIMB_BITS, unsigned_limbs_to_string

_DOUBLE_LIMBS = math.ceil(1024 / LIMB_BITS)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating NaN."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(value), value)


def round_half_up(value: Column, places: int, precision: int = 38) -> Column:
    """Round a double half up by its decimal representation: 2.675 gives 2.68, although its binary value is lower."""
    return value.try_cast(f"decimal({precision},{places})")


def rounded_product(left: Column, right: Column) -> Column:
    """Multiply the decimal representations of two doubles exactly and round half up to an integer.

    No fixed scale fits both 1e-20 and 1e14, so digits and exponents are combined separately.
    """
    left_digits, left_exponent = _digits_and_exponent(left)
    right_digits, right_exponent = _digits_and_exponent(right)
    digits = left_digits * right_digits
    exponent = left_exponent + right_exponent
    return F.concat(
        digits.cast("string"), F.lit("E"), exponent.cast("string")
    ).try_cast("decimal(38,0)")


def _digits_and_exponent(value: Column) -> tuple[Column, Column]:
    text = value.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.when(
        text.contains("E"), F.substring_index(text, "E", -1).cast("int")
    ).otherwise(0)
    digits = F.replace(mantissa, F.lit("."), F.lit("")).try_cast("decimal(18,0)")
    return digits, exponent - F.length(F.substring_index(mantissa, ".", -1))


def format_decimal(amount: Column) -> Column:
    """Format a decimal of up to six places without trailing zeros or a trailing point: ``3``, ``3.5``, ``-0.25``."""
    return F.regexp_replace(amount.cast("string"), r"\.0*$|(\.[0-9]*?)0+$", "$1")


def format_whole_number(value: Column) -> Column:
    """Round a double half to even and format its exact digits, like C's ``%.0f``; null for NaN and infinity."""
    magnitude = F.abs(value)

    def extract_limb(index: Column) -> Column:
        return F.floor(magnitude / F.pow(2.0, index * LIMB_BITS) % 2.0**LIMB_BITS)

    digits = unsigned_limbs_to_string(
        F.transform(F.sequence(F.lit(0), F.lit(_DOUBLE_LIMBS - 1)), extract_limb),
        _DOUBLE_LIMBS,
    )
    # -0.0 and 0.0 compare equal, but their reciprocals differ in sign.
    signed_zero = F.when(F.pow(value, -1.0) < 0, "-0").otherwise("0")
    return (
        F.when(magnitude <= 0.5, signed_zero)
        .when(magnitude < 2.0**63, F.rint(value).cast("long").cast("string"))
        .when(
            magnitude < math.inf, F.concat(F.when(value < 0, "-").otherwise(""), digits)
        )
    )
