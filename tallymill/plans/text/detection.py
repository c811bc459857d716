"""Detect the encoding of bytes with no declared charset, using minimum description length.

Most encodings accept almost any byte sequence, so a successful decode is weak evidence. Instead, each candidate
decoding gets a cost in bits under a simple model of every language that uses the encoding. Frequent letters have
a low cost and out-of-alphabet characters a high one. Patterns that are rare in real text are penalized: mixed
scripts within a word, uppercase after lowercase, and runs of accented letters or symbols. The lowest-cost
candidate is selected, unless it costs more than the raw bytes, in which case the input is classified as binary.

Decoding and bigram counting run in Python because Spark lacks most of the encodings. That step prunes candidates
whose lower bound exceeds the cost of another, which eliminates nearly all of them. The remaining candidates are
scored and ranked using aggregations and joins against a fixed-size broadcast cost table.
"""

import codecs
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.operators.joins import lookup
from tallymill.sources.literals import create_literal_df
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class Language:
    """A language's encodings and its non-ASCII lowercase letters, split by frequency into ``common`` and ``others``.

    For CJK languages, ``everyday`` holds a codec and the lead-byte range of its commonly used characters.
    """

    encodings: tuple[str, ...]
    common: str
    others: str = ""
    everyday: tuple[str, range] | None = None


_WESTERN_ENCODINGS = ("iso-8859-1", "windows-1252")
_CENTRAL_EUROPEAN_ENCODINGS = ("windows-1250", "iso-8859-2")

# Alphabets and frequent letters per language. The order breaks ties between candidates of equal cost.
LANGUAGES = {
    "French": Language(_WESTERN_ENCODINGS, "àçèéê", "âëîïôùûœ"),
    "German": Language(_WESTERN_ENCODINGS, "äöüß", "é"),
    "Spanish": Language(_WESTERN_ENCODINGS, "áéíñóú", "ü"),
    "Portuguese": Language(_WESTERN_ENCODINGS, "áãçéíó", "àâêôõú"),
    "Italian": Language(_WESTERN_ENCODINGS, "àèéìòù"),
    "Nordic": Language(_WESTERN_ENCODINGS, "äåæöø", "é"),
    "Polish": Language(_CENTRAL_EUROPEAN_ENCODINGS, "ąćęłńóśż", "ź"),
    "Czech": Language(_CENTRAL_EUROPEAN_ENCODINGS, "áčéěířšůýž", "ďňóťú"),
    "Slovak": Language(_CENTRAL_EUROPEAN_ENCODINGS, "áčéíšúýž", "äďĺľňóôŕť"),
    "Hungarian": Language(_CENTRAL_EUROPEAN_ENCODINGS, "áéóöő", "íúüű"),
    "Russian": Language(
        ("windows-1251", "koi8-r", "ibm866", "iso-8859-5"),
        "авеиклнорст",
        "бгдёжзймпуфхцчшщъыьэюя",
    ),
    "Greek": Language(
        ("windows-1253", "iso-8859-7"), "αάεέηήιίνοόρσςτ", "βγδζθϊκλμξπυύϋφχψωώ"
    ),
    "Japanese": Language(
        ("shift_jis", "euc-jp"),
        "".join(map(chr, range(0x3041, 0x3094))),
        "".join(map(chr, range(0x30A1, 0x30FD))),
        ("euc-jp", range(0xB0, 0xD0)),
    ),
    "Korean": Language(
        ("euc-kr",),
        "가고그기나는니다대도로를리마사서수습시아어에요은을의이인일있자지하한해",
        everyday=("euc-kr", range(0xB0, 0xC9)),
    ),
    "Simplified Chinese": Language(
        ("gb18030",),
        "的一是不了在有人我他这个们中来上大为和国地到以说时要就出会可也你",
        everyday=("gb2312", range(0xB0, 0xD8)),
    ),
    "Traditional Chinese": Language(
        ("big5",),
        "的一是不了在有人我他這個們中來上大為和國地到以說時要就出會可也你",
        everyday=("big5", range(0xA4, 0xC7)),
    ),
}
UNIVERSAL_ENCODINGS = ("utf-8", "utf-16-le", "utf-16-be")
_ENCODINGS = [
    *UNIVERSAL_ENCODINGS,
    *dict.fromkeys(
        name for language in LANGUAGES.values() for name in language.encodings
    ),
]

# Non-ASCII symbols shared by all languages, and fullwidth CJK punctuation.
_COMMON_SYMBOLS = "\xa0¡£§©«®°²»¿–—‘’“”„•…€№"
_FULLWIDTH_SYMBOLS = "　、。《》「」！（），：；？"

# Each uppercase kind must directly follow its lowercase kind, as it is looked up with ``kind + 1``.
_Kind = IntEnum(
    "_Kind",
    "NEUTRAL SIGN WIDE ASCII ASCII_CAPITAL ACCENT ACCENT_CAPITAL SCRIPT SCRIPT_CAPITAL",
    start=0,
)
_FOREIGN_CHAR_COST_BITS = 28
# Penalty for all but the most common encodings. It is the deciding factor for inputs of only a few bytes.
_RARE_ENCODING_PENALTY_BITS = 6
_BMP_SIZE = 2**16
_SLICE_BYTES = 2**18


class _CostTables(NamedTuple):
    """Lookup tables for scoring candidate decodings.

    ``classes`` maps each UTF-16 code unit to a class of units that every language model treats identically.
    A bigram (the ``pair`` column) is two consecutive classes. For each language and bigram, ``bits`` holds the
    cost of the second unit given the first, and ``is_flaw`` whether that unit is outside the language's alphabet.
    For each encoding, ``languages`` holds the indices of its languages and ``extra_bits`` its penalty.
    """

    classes: np.ndarray
    n_classes: int
    bits: np.ndarray
    is_flaw: np.ndarray
    languages: list[list[int]]
    extra_bits: list[int]


def with_detected_encoding(df: DataFrame, column: str) -> DataFrame:
    """Replace the binary ``column`` with its detected ``encoding``, ``flaw_rate`` and decoded ``text``.

    ``flaw_rate`` is the fraction of characters that are malformed or outside the best-matching language's alphabet.
    Non-text input gets the encoding ``binary`` and null text. Null input yields nulls.
    """

    def decode(body: bytes | None, encoding: str | None) -> str | None:
        return None if body is None else body.decode(encoding, "replace")

    # Materialize so that row ids stay stable between scoring and decoding.
    indexed_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "bodies"
    )
    bodies_df = indexed_df.select("_row", F.col(column).alias("body")).where(
        "body IS NOT NULL"
    )
    counts = bodies_df.mapInArrow(
        partial(_count_bigrams, prices=_build_cost_tables()),
        "_row bigint, encoding int, pair int, n int",
    )
    indexed_df = lookup(indexed_df, _select_best_encodings(counts), ["_row"])

    # An empty body has no bigrams, and therefore no best candidate.
    best = F.col("_best")
    num_bytes = F.octet_length(column)
    encoding_name = F.get(F.lit(_ENCODINGS), F.coalesce(best.encoding, F.lit(0)))
    encoding = F.when(best.bits > 8 * num_bytes.cast("bigint"), "binary").when(
        num_bytes.isNotNull(), encoding_name
    )
    flaw_rate = F.when(num_bytes == 0, 0.0).otherwise(best.flaw_rate)
    jvm_text = F.when(
        encoding == "utf-8", F.try_validate_utf8(F.col(column).cast("string"))
    )
    udf_input = F.when(jvm_text.isNull() & (encoding != "binary"), F.col(column))
    text = F.coalesce(
        jvm_text, map_rows_with_udf(decode, "string", udf_input, encoding)
    )
    decoded_df = indexed_df.select(
        "*",
        encoding.alias("encoding"),
        flaw_rate.alias("flaw_rate"),
        text.alias("text"),
    )
    return decoded_df.drop(column, "_row", "_best")


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], prices: _CostTables
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams of each body under each of its `_plausible_encodings`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["body"]).to_numpy(), dtype=np.int64
        )
        _, slice_starts = np.unique(end_offsets // _SLICE_BYTES, return_index=True)
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            row_ids = batch["_row"][start:end]
            bodies = np.array(batch["body"][start:end].to_pylist(), object)
            for encoding, is_plausible in enumerate(
                _plausible_encodings(bodies, prices)
            ):
                bigrams, lengths = _extract_bigrams(
                    bodies[is_plausible], encoding, prices
                )
                keys, counts = np.unique(
                    np.repeat(np.flatnonzero(is_plausible), lengths) << 32 | bigrams,
                    return_counts=True,
                )
                values = np.array(
                    [np.full(len(counts), encoding), keys & 0xFFFFFFFF, counts],
                    np.int32,
                )
                yield pa.record_batch(
                    [row_ids.take(keys >> 32), *values],
                    ["_row", "encoding", "pair", "n"],
                )


def _plausible_encodings(bodies: np.ndarray, prices: _CostTables) -> np.ndarray:
    """Return a mask, indexed by encoding and body, of the candidates that could have the lowest cost.

    A candidate's lower bound is the sum of each bigram's minimum cost across the encoding's languages. The
    exact cost of the encoding with the smallest lower bound is the pruning threshold.
    """

    def compute_costs(
        selected_bodies: np.ndarray, encoding: int, tables: np.ndarray
    ) -> np.ndarray:
        bigrams, lengths = _extract_bigrams(selected_bodies, encoding, prices)
        start_offsets = np.cumsum(lengths) - lengths
        costs = (
            np.add.reduceat(np.append(table.take(bigrams), 0), start_offsets)
            * (lengths > 0)
            for table in tables
        )
        return reduce(np.minimum, costs) + prices.extra_bits[encoding]

    tables = [prices.bits[languages] for languages in prices.languages]
    lower_bounds = np.array(
        [
            compute_costs(bodies, index, [table.min(axis=0)])
            for index, table in enumerate(tables)
        ]
    )
    best_by_bound = lower_bounds.argmin(axis=0)
    thresholds = np.zeros(len(bodies), np.int64)
    for index in np.unique(best_by_bound):
        thresholds[best_by_bound == index] = compute_costs(
            bodies[best_by_bound == index], index, tables[index]
        )
    # Break ties in favor of the earlier encoding.
    return (
        lower_bounds + (np.arange(len(tables))[:, None] > best_by_bound) <= thresholds
    )


def _extract_bigrams(
    bodies: np.ndarray, encoding: int, prices: _CostTables
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``bodies`` and return the bigram ending at each code unit, and each body's length in code units.

    The first code unit of a body is treated as following a space.
    """
    decode = codecs.getdecoder(_ENCODINGS[encoding])
    utf16_texts = [
        codecs.utf_16_le_encode(decode(body, "replace")[0])[0] for body in bodies
    ]
    lengths = np.fromiter(map(len, utf16_texts), np.int64) // 2
    classes = prices.classes.take(np.frombuffer(b"".join(utf16_texts), "<u2"))
    prev_classes = np.roll(classes, 1)
    prev_classes[(np.cumsum(lengths) - lengths)[lengths > 0]] = prices.classes[ord(" ")]
    return prev_classes * prices.n_classes + classes, lengths


def _select_best_encodings(counts: DataFrame) -> DataFrame:
    """Return each ``_row``'s lowest-cost candidate as a ``_best`` struct: ``encoding`` index, ``bits``, ``flaw_rate``."""
    spark = counts.sparkSession
    prices = _build_cost_tables()
    encoding_rows = zip(range(len(_ENCODINGS)), prices.languages, prices.extra_bits)
    encodings_df = create_literal_df(
        spark, encoding_rows, "encoding int, languages array<int>, extra_bits int"
    )
    cost_rows = zip(
        range(prices.n_classes**2), prices.bits.T.tolist(), prices.is_flaw.T.tolist()
    )
    costs_df = create_literal_df(
        spark, cost_rows, "pair int, bits array<bigint>, is_flaw array<boolean>"
    )

    bits = F.expr("sum(n * bits[language]) + max(extra_bits) AS bits")
    flaw_rate = F.expr("sum(if(is_flaw[language], n, 0)) / sum(n) AS flaw_rate")
    return (
        counts.join(F.broadcast(encodings_df), "encoding")
        .join(F.broadcast(costs_df), "pair")
        .withColumn("language", F.explode("languages"))
        .groupBy("_row", "encoding", "language")
        .agg(bits, flaw_rate)
        .groupBy("_row")
        .agg(
            F.expr(
                "min_by(struct(encoding, bits, flaw_rate), struct(bits, encoding, language)) AS _best"
            )
        )
    )


@cache
def _build_cost_tables() -> _CostTables:
    models = [*map(_build_language_model, LANGUAGES.values())]
    class_ids = {}
    foreign_entry = (_FOREIGN_CHAR_COST_BITS, _Kind.SIGN)
    signatures = zip(*(map(model.get, range(_BMP_SIZE)) for model in models))
    classes = np.array(
        [class_ids.setdefault(signature, len(class_ids)) for signature in signatures],
        np.uint16,
    )
    bits, kinds = np.array(
        [[entry or foreign_entry for entry in signature] for signature in class_ids]
    ).T
    penalties = np.zeros((len(_Kind), len(_Kind)), np.int64)
    for prev_kind, next_kind, penalty in _build_transition_penalties():
        penalties[prev_kind, next_kind] = penalty
    bigram_bits = bits[:, None, :] + penalties[kinds[:, :, None], kinds[:, None, :]]
    encodings_by_language = [
        UNIVERSAL_ENCODINGS + language.encodings for language in LANGUAGES.values()
    ]
    return _CostTables(
        classes,
        len(class_ids),
        bigram_bits.reshape(len(models), -1),
        np.tile(bits == _FOREIGN_CHAR_COST_BITS, len(class_ids)),
        [
            [
                index
                for index, names in enumerate(encodings_by_language)
                if name in names
            ]
            for name in _ENCODINGS
        ],
        [
            _RARE_ENCODING_PENALTY_BITS * (name not in ("utf-8", *_WESTERN_ENCODINGS))
            for name in _ENCODINGS
        ],
    )


@cache
def _build_language_model(language: Language) -> dict[int, tuple[int, int]]:
    """Map each UTF-16 code unit expected in ``language`` to its cost in bits and its character kind."""
    model = {}

    def set_cost(characters: str | range, bits: int, kind: int) -> None:
        code_units = (
            characters if isinstance(characters, range) else map(ord, characters)
        )
        model.update(dict.fromkeys(code_units, (bits, int(kind))))

    set_cost(string.punctuation + "\t", 9, _Kind.NEUTRAL)
    set_cost(string.digits + " ,.\r\n", 4, _Kind.NEUTRAL)
    set_cost(string.ascii_lowercase, 4, _Kind.ASCII)
    set_cost(string.ascii_uppercase, 6, _Kind.ASCII_CAPITAL)
    set_cost(_COMMON_SYMBOLS, 9, _Kind.SIGN)
    # High and low surrogates of emoji.
    set_cost(range(0xD83C, 0xD83F), 2, _Kind.NEUTRAL)
    set_cost(range(0xDC00, 0xE000), 10, _Kind.NEUTRAL)
    if language.everyday:
        codec, lead_bytes = language.everyday
        frequent_chars = (
            bytes([lead, trail]).decode(codec, "ignore")
            for lead in lead_bytes
            for trail in range(0x40, 0xFF)
        )
        set_cost(range(0x4E00, 0xA000), 19, _Kind.WIDE)
        set_cost(
            "".join(character for character in frequent_chars if character >= "一"),
            12,
            _Kind.WIDE,
        )
        set_cost(language.others, 8, _Kind.WIDE)
        set_cost(language.common, 6, _Kind.WIDE)
        set_cost(_FULLWIDTH_SYMBOLS, 6, _Kind.NEUTRAL)
        return model
    kind, common_bits = (
        (_Kind.ACCENT, 7) if language.common < "ɐ" else (_Kind.SCRIPT, 4)
    )
    for letters, bits in (
        (language.others, common_bits + 2),
        (language.common, common_bits),
    ):
        set_cost(letters.replace("ß", "").upper(), bits + 2, kind + 1)
        set_cost(letters, bits, kind)
    return model


def _build_transition_penalties() -> list[tuple[int, int, int]]:
    """Return (previous kind, next kind, penalty in bits) for each unlikely transition between adjacent characters."""
    lowercase_kinds = [_Kind.ASCII, _Kind.ACCENT, _Kind.SCRIPT]
    ascii_kinds, accent_kinds, script_kinds = (
        [kind, kind + 1] for kind in lowercase_kinds
    )
    penalties = Counter()
    for prev_kinds, next_kinds, penalty in [
        (ascii_kinds, script_kinds, 10),
        (script_kinds, ascii_kinds, 10),
        (ascii_kinds, [_Kind.WIDE], 5),
        ([_Kind.WIDE], ascii_kinds, 5),
        (lowercase_kinds, [kind + 1 for kind in lowercase_kinds], 6),
        (accent_kinds, accent_kinds, 2),
        ([_Kind.SIGN], [_Kind.SIGN], 6),
    ]:
        penalties.update(
            dict.fromkeys(product(map(int, prev_kinds), map(int, next_kinds)), penalty)
        )
    return [(*kinds, penalty) for kinds, penalty in penalties.items()]
