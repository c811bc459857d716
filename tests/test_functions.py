import json
import random
import struct
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.functions import json_text
from tallymill.functions.invented import Draws, unique_phone
from tallymill.functions.ip import address_to_hex, parse_address
from tallymill.functions.json_columns import to_json_amount
from tallymill.functions.numbers import (
    round_half_up,
    rounded_product,
    format_whole_number,
)
from tallymill.functions.text import split_literal
from tallymill.functions.times import local_text, parse_local_time
from tallymill.functions.wide_integers import (
    WORD_LIMBS,
    signed_limbs_to_string,
    word_to_limbs,
    uint256_to_string,
)
from tallymill.sources.literals import create_literal_df
from tests.brute_force.network import address

LIMB_COLUMNS = [f"limb{index}" for index in range(WORD_LIMBS)]


def evaluate(spark, schema, rows, expression) -> list:
    """Return the expression's value for each row, using code generation rather than constant folding."""
    df = create_literal_df(
        spark, [(index, *row) for index, row in enumerate(rows)], f"n int, {schema}"
    )
    return [
        value
        for _, value in sorted(df.repartition(2).select("n", expression).collect())
    ]


def test_uint256_to_string_is_exact_for_all_bit_lengths(spark):
    rng = random.Random(1)
    numbers = [
        n
        for bits in range(257)
        for n in (2**bits - 1, 2**bits // 2, rng.getrandbits(bits))
    ]
    numbers += [10**power for power in range(78)]
    actual = evaluate(
        spark,
        "word string",
        [[f"{n:064x}"] for n in numbers],
        uint256_to_string(F.col("word")),
    )
    assert actual == list(map(str, numbers))


def test_signed_sums_of_uint256_values_are_exact(spark):
    rng = random.Random(2)
    terms = [
        (group, rng.choice([1, -1]), rng.getrandbits(rng.randrange(257)))
        for group in [*range(200)] * 4
    ]
    terms += [
        (-1, 1, 2**208),
        (-1, -1, 2**208 - 1),
        (-2, 1, 2**156),
        (-2, -1, 2**156 - 1),
        (-2, -1, 1),
    ]
    terms += [(-3, -1, 2**256 - 1)] * 500
    df = create_literal_df(
        spark,
        [(group, sign, f"{n:064x}") for group, sign, n in terms],
        "g int, sign int, word string",
    )
    limb_sums_df = (
        df.groupBy("g")
        .agg(*(F.sum(limb * F.col("sign")) for limb in word_to_limbs("word")))
        .toDF("g", *LIMB_COLUMNS)
    )
    totals = dict(
        limb_sums_df.select("g", signed_limbs_to_string(LIMB_COLUMNS)).collect()
    )
    assert totals == {
        group: str(sum(sign * n for g, sign, n in terms if g == group))
        for group in range(-3, 200)
    }


def test_sums_of_trillions_of_uint256_values_are_exact(spark):
    max_limb_sum = 8 * 10**12 * (2**20 - 1)
    limb_sums = [
        [sign * max_limb_sum] * count + [0] * (WORD_LIMBS - count)
        for sign in (1, -1)
        for count in range(WORD_LIMBS + 1)
    ]
    actual = evaluate(
        spark,
        ", ".join(f"{name} bigint" for name in LIMB_COLUMNS),
        limb_sums,
        signed_limbs_to_string(LIMB_COLUMNS),
    )
    assert actual == [
        str(sum(limb << 20 * index for index, limb in enumerate(limbs)))
        for limbs in limb_sums
    ]


def test_format_whole_number_matches_c_printf(spark):
    rng = random.Random(3)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(200)]
    doubles = [x for x in doubles if x == x] + [
        0.0,
        -0.0,
        -0.5,
        0.5,
        1.5,
        2.5,
        2.0**63,
        -(2.0**63),
        2.0**63 - 1024,
    ]
    actual = evaluate(
        spark, "x double", [[x] for x in doubles], format_whole_number(F.col("x"))
    )
    assert actual == [f"{x:.0f}" for x in doubles]


def test_rounding_uses_decimal_string_representation(spark):
    rng = random.Random(4)
    decimal_context = Context(prec=80, rounding=ROUND_HALF_UP)

    def generate_double() -> float:
        return float(
            f"{rng.uniform(-1, 1):.{rng.randrange(1, 18)}f}e{rng.randrange(-12, 15)}"
        )

    pairs = [(generate_double(), generate_double()) for _ in range(3000)] + [
        (2.675, 1.0),
        (0.1, 5.0),
        (-2.5e-14, 1e14),
    ]
    result_col = F.struct(
        round_half_up(F.col("a"), 2), rounded_product(F.col("a"), F.col("b"))
    )
    decimals = [(Decimal(repr(a)), Decimal(repr(b))) for a, b in pairs]
    expected = [
        (
            decimal_context.quantize(a, Decimal("0.01")),
            decimal_context.quantize(decimal_context.multiply(a, b), 1),
        )
        for a, b in decimals
    ]
    assert evaluate(spark, "a double, b double", pairs, result_col) == expected


def test_json_amounts_are_formatted_as_nearest_double(spark):
    rng = random.Random(5)
    amounts = [
        Decimal(rng.randrange(-(10**digits), 10**digits) + 1).scaleb(-4)
        for digits in [*range(19)] * 100
    ]
    actual = evaluate(
        spark, "x decimal(19,4)", [[x] for x in amounts], to_json_amount(F.col("x"))
    )
    assert actual == [repr(float(x)) for x in amounts]


def test_ip_address_parsing_matches_standard_library(spark):
    rng = random.Random(6)
    groups = ["0", "1", "0a", "F0F", "ffff", "8000", "0000"] * 3 + [
        "",
        "",
        "",
        "00001",
        "g",
        "1.2.3.4",
        "1.2.3.256",
    ]
    texts = [":".join(rng.choices(groups, k=rng.randrange(1, 10))) for _ in range(8000)]
    texts += [
        ".".join(rng.choices(["0", "9", "10", "199", "255", "256", "01", ""], k=4))
        for _ in range(500)
    ]
    ip = parse_address(F.col("text"))
    actual = evaluate(
        spark,
        "text string",
        [[text] for text in texts],
        address_to_hex(ip.family, ip.high, ip.low),
    )
    assert actual == [(ip := address(text)) and ip.packed.hex() for text in texts]
    assert sum(map(bool, actual)) > 500


@pytest.mark.parametrize("delimiter", ["&&&", "|", ".", " ", "\\E"])
def test_split_treats_delimiter_as_literal(spark, delimiter):
    text = f"a{delimiter}{delimiter}b{delimiter}"
    assert evaluate(
        spark, "t string", [[text]], split_literal(F.col("t"), delimiter)
    ) == [["a", "", "b", ""]]


def test_local_time_round_trips_with_negative_utc_offset(scattered):
    text_col = local_text(F.col("t"), "-03:30")
    result_col = F.struct(text_col, parse_local_time(text_col, "-03:30"))
    assert evaluate(scattered, "t bigint", [[0]], result_col) == [
        ("1969-12-31 20:30:00", 0)
    ]


def test_json_preserves_number_literals_and_unpaired_surrogates():
    text = '{"a":[1.50,-0,1E+400,' + "9" * 5000 + '],"b":"\\ud800é"}'
    assert json_text.serialize_json(json_text.parse(text)) == text


@pytest.mark.parametrize("depth", [501, 1002, 100_000])
def test_deeply_nested_json_round_trips(depth):
    text = '{"a":[' * depth + "1.0" + "]}" * depth
    assert json_text.serialize_json(json_text.parse_json_object(text)) == text
    assert json_text.parse_json_object(text[:-1]) is None


def test_stack_based_json_parser_matches_standard_parser():
    def try_round_trip(parser, text: str) -> str | None:
        try:
            return json_text.serialize_json(parser(text), sort_keys=False)
        except ValueError:
            return None

    rng = random.Random(0)
    valid_json = json.dumps({"b": [1, {"a": None}, []], "a": {"c": "x"}, "d": {}})
    for _ in range(5000):
        pos = rng.randrange(len(valid_json) + 1)
        text = (
            valid_json[:pos]
            + rng.choice(["", *'{}[],:" 1b\n', "NaN"])
            + valid_json[pos + rng.randrange(3) :]
        )
        assert try_round_trip(json_text.parse_with_stack, text) == try_round_trip(
            json_text.parse, text
        ), text


def test_random_draws_are_uniform_independent_and_partition_invariant(spark):
    def draw_pairs(seed: int, num_partitions: int) -> list:
        draws = Draws(seed, "id")
        return (
            spark.range(0, 9000, 1, num_partitions)
            .select(draws["a"].integer(1, 3), draws["b"].integer(1, 3))
            .collect()
        )

    pairs = draw_pairs(1, num_partitions=1)
    assert pairs == draw_pairs(1, num_partitions=7) != draw_pairs(2, num_partitions=1)
    assert all(900 < pairs.count((a, b)) < 1100 for a in (1, 2, 3) for b in (1, 2, 3))


def test_phone_numbers_are_unique_for_large_ids(spark):
    phones_df = spark.range(10**10 - 50_000, 10**10 + 50_000).select(
        unique_phone(F.col("id")).alias("phone")
    )
    assert (
        phones_df.where("string(phone) RLIKE '^1[0-9]{10}$'").distinct().count()
        == 100_000
    )
