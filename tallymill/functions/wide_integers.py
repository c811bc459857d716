"""Exact integer arithmetic beyond the 38-digit decimal limit, computed entirely in the JVM.

A wide integer is a list of bigint *limbs*, least significant first, representing ``sum(limb[i] * 2**(20 * i))``.
Limbs may be negative or exceed 20 bits, so adding up to 8 * 10**12 wide integers is an ordinary ``sum`` per
limb with map-side aggregation. Carries are propagated only once, when the total is converted to a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import let

LIMB_BITS = 20
WORD_LIMBS = 13

# Extra limbs needed to hold the carry from a sum's most significant limb.
_CARRY_LIMBS = 3
# Decimal digits per group, small enough that a sum of 80 limb-by-group products still fits in a bigint.
_GROUP_DIGITS = 11
_GROUP_BASE = 10**_GROUP_DIGITS


def word_to_limbs(column: str) -> list[Column]:
    """Split a column of 256-bit words (64 hex digits) into limbs. Leading zero limbs skip the base conversion."""
    limbs = []
    for end in range(64, 0, -5):
        hex_digits = f"substr({column}, {max(end - 4, 1)}, {min(end, 5)})"
        limbs.append(
            F.expr(
                f"if(startswith({column}, '{'0' * end}'), 0, bigint(conv({hex_digits}, 16, 10)))"
            )
        )
    return limbs


def uint256_to_string(word: Column) -> Column:
    """Convert an unsigned 256-bit word (64 hex digits) to a decimal string."""
    return F.coalesce(
        small_uint_to_string(word),
        unsigned_limbs_to_string(_limb_array(word), WORD_LIMBS),
    )


def negative_int256_to_string(word: Column) -> Column:
    """Convert a negative two's complement word (64 uppercase hex digits) to a decimal string."""
    inverted = _limb_array(F.translate(word, "0123456789ABCDEF", "FEDCBA9876543210"))
    magnitude = F.transform(
        inverted, lambda limb, index: limb + (index == 0).cast("int")
    )
    return F.concat(F.lit("-"), unsigned_limbs_to_string(magnitude, WORD_LIMBS))


def _limb_array(word: Column) -> Column:
    chunks = F.reverse(
        F.regexp_extract_all(F.concat(F.lit("0"), word), F.lit(".{5}"), 0)
    )
    return F.transform(chunks, lambda chunk: F.conv(chunk, 16, 10).cast("long"))


def small_uint_to_string(word: Column) -> Column:
    """Fast path of `uint256_to_string` for values of up to 120 bits, which fit in a decimal; null for larger ones."""
    high, low = (F.conv(F.substring(word, start, 15), 16, 10) for start in (35, 50))
    combined = high.cast("long").cast("decimal(19,0)") * 2**60 + low.cast("long")
    return F.when(word.startswith("0" * 49), low).when(
        word.startswith("0" * 34), combined.cast("string")
    )


def signed_limbs_to_string(limbs: list[str]) -> Column:
    """Convert columns of summed limbs to a decimal string, with a minus sign if the total is negative."""
    fits_decimal = F.expr(
        " AND ".join(
            [f"abs({limbs[4]}) < 1e13", *(f"{limb} = 0" for limb in limbs[5:])]
        )
    )
    as_decimal = F.expr(
        " + ".join(
            f"{limb} * {2 ** (LIMB_BITS * index)}BD"
            for index, limb in enumerate(limbs[:5])
        )
    )
    padded_limbs = F.expr(f"array({', '.join([*limbs, *['0L'] * _CARRY_LIMBS])})")

    def format_wide_integer(sign: Column) -> Column:
        magnitude = _propagate_carries(
            F.transform(padded_limbs, lambda limb: limb * sign)
        )
        return F.concat(
            F.when(sign < 0, "-").otherwise(""),
            unsigned_limbs_to_string(magnitude, len(limbs) + _CARRY_LIMBS),
        )

    last_carry = F.aggregate(
        padded_limbs,
        F.expr("0L"),
        lambda carry, limb: F.shiftright(carry + limb, LIMB_BITS),
    )
    return F.when(fits_decimal, as_decimal.cast("string")).otherwise(
        let(F.when(last_carry < 0, -1).otherwise(1), format_wide_integer)
    )


def _propagate_carries(limbs: Column) -> Column:
    """Propagate carries through the limbs of a non-negative total. The last element is the remaining carry."""

    def add_limb(acc: Column, limb: Column) -> Column:
        total = F.element_at(acc, -1) + limb
        limb_and_carry = F.array(
            total.bitwiseAND(2**LIMB_BITS - 1), F.shiftright(total, LIMB_BITS)
        )
        return F.concat(F.slice(acc, 1, F.array_size(acc) - 1), limb_and_carry)

    return F.aggregate(limbs, F.expr("cast(array(0) AS array<bigint>)"), add_limb)


def unsigned_limbs_to_string(limbs: Column, n_limbs: int) -> Column:
    """Convert the first ``n_limbs`` limbs of an array, each between 0 and 2**20, to a decimal string.

    Uses long multiplication of the limbs by their weights, one digit group at a time.
    """

    def make_state(limbs: Column, carry: Column, digits: Column) -> Column:
        return F.struct(
            limbs.alias("limbs"), carry.alias("carry"), digits.alias("digits")
        )

    def add_digit_group(state: Column, weights: Column) -> Column:
        def update_state(total: Column) -> Column:
            group = F.lpad((total % _GROUP_BASE).cast("string"), _GROUP_DIGITS, "0")
            return make_state(
                state.limbs,
                F.call_function("div", total, F.lit(_GROUP_BASE)),
                F.concat(group, state.digits),
            )

        products = F.zip_with(state.limbs, weights, lambda limb, weight: limb * weight)
        return F.aggregate(
            products, state.carry, lambda acc, product: acc + product, update_state
        )

    def format_result(state: Column) -> Column:
        return F.regexp_replace(
            F.concat(state.carry.cast("string"), state.digits), "^0+(?=.)", ""
        )

    initial_state = make_state(F.slice(limbs, 1, n_limbs), F.expr("0L"), F.lit(""))
    return F.aggregate(
        _limb_weight_groups(n_limbs), initial_state, add_digit_group, format_result
    )


def _limb_weight_groups(n_limbs: int) -> Column:
    """Split the limb weights into decimal digit groups, returning one array per group, least significant first."""
    weights = [2 ** (LIMB_BITS * index) for index in range(n_limbs)]
    groups = []
    while any(weights):
        groups.append(
            f"split('{' '.join(str(weight % _GROUP_BASE) for weight in weights)}', ' ')"
        )
        weights = [weight // _GROUP_BASE for weight in weights]
    return F.expr(f"cast(array({', '.join(groups)}) AS array<array<bigint>>)")
