"""Rule-based quality filtering: remove non-prose lines, then reject documents that lost too much text.

Filtering lines first preserves an article that has a menu and a footer, which document-level rules would either
reject or accept uncleaned. Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import with_computed
from tallymill.llm.rows import packed, unpack_with_results
from tallymill.llm.texts import Lines, map_texts, sizes_to_offsets, make_struct_array

SYMBOL_PATTERN = r"[#*$%&|<>]"
CLAUSE_END_PATTERN = r"""[.!?,;:…؟।]["')\]»”’]*$|[。！？，、]"""
PUNCTUATION_RUN_PATTERN = SYMBOL_PATTERN + r"{2}|[!?]{2}"
SEPARATOR_PATTERN = r"^[|/>»›•·]+$"
REPEAT_WINDOW = 3

# Phrases that identify a short line as website boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "punctuation_lines",
    "navigation_lines",
    "boilerplate_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for removing lines and rejecting documents. Line-level ratios are fractions of the line's words.

    A line is removed if it fails any of these rules:

    - *punctuation*: no word ends a clause, or more than ``max_noise`` contain runs such as ``!!`` or ``###``.
    - *navigation*: more than ``max_separators`` of its words are standalone pipes, arrows or bullets.
    - *boilerplate*: it duplicates an earlier line, more than ``max_stutter`` of its words repeat the previous
      word, or it contains one of ``notice_phrases`` (case-insensitive) and has at most ``max_notice_words`` words.

    A document is rejected if it has fewer than ``min_words`` words, more than ``max_repeated`` of its words are in
    repeated trigrams, or the removed lines account for more than ``max_loss`` of the characters in its words.
    """

    max_noise: float = 0.3
    max_separators: float = 0.2
    max_stutter: float = 0.4
    notice_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 25
    min_words: int = 50
    max_repeated: float = 0.5
    max_loss: float = 0.4


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the `QUALITY_METRICS`, ``clean_text``, and the ``base_failed`` and ``kept`` flags to every row of ``docs``.

    ``base_failed`` is true if the original text is too short or too repetitive. Lines without words are never
    removed, which preserves paragraph breaks. A null or empty text has zero for all metrics and is too short.
    Results depend only on the full ``text``, so duplicate rows get identical results. Empty input produces empty
    output. Other columns can have any type and pass through unchanged, unless a result column overwrites them.
    """
    result_type = ", ".join(
        [*(f"{name} bigint" for name in QUALITY_METRICS), "clean_text string"]
    )
    cleaned = map_texts(partial(_clean_texts, rules), result_type)
    rows = with_computed(packed(docs, text=F.col("text")), "text", cleaned).select(
        "row", "text.*"
    )
    base_failed = (rows.n_words < rules.min_words) | (
        rows.n_repeat_words > rules.max_repeated * rows.n_words
    )
    is_kept = ~base_failed & (rows.removed_chars <= rules.max_loss * rows.word_chars)
    assessed = rows.withColumns({"base_failed": base_failed, "kept": is_kept})
    return unpack_with_results(
        assessed, *QUALITY_METRICS, "clean_text", "base_failed", "kept"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `assess_quality`, with the input columns and failing lines removed from ``text``."""
    accepted = assess_quality(packed(docs, text=F.col("text")), rules).where("kept")
    return unpack_with_results(accepted.withColumn("text", F.col("clean_text")), "text")


def _clean_texts(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    lines = Lines.of(texts)
    words = lines.words_by_text()
    is_duplicate = lines.is_repeat()
    fails_punctuation = _fails_punctuation(lines, rules)
    is_navigation = (
        lines.words.matching(SEPARATOR_PATTERN)
        > rules.max_separators * lines.words.count()
    )
    is_boilerplate = is_duplicate | _is_filler(lines, rules)
    is_removed = fails_punctuation | is_navigation | is_boilerplate
    char_counts = lines.words.characters()
    clean_lines = pa.ListArray.from_arrays(
        sizes_to_offsets(~is_removed)[lines.offsets], lines.texts.filter(~is_removed)
    )
    return make_struct_array(
        n_words=words.count(),
        word_chars=lines.per_text(char_counts),
        n_symbols=words.occurrences(SYMBOL_PATTERN),
        n_dup_lines=lines.per_text(is_duplicate),
        n_repeat_words=words.in_repeated_windows(REPEAT_WINDOW),
        punctuation_lines=lines.per_text(fails_punctuation),
        navigation_lines=lines.per_text(is_navigation),
        boilerplate_lines=lines.per_text(is_boilerplate),
        removed_chars=lines.per_text(char_counts * is_removed),
        clean_text=pc.binary_join(clean_lines, pa.scalar("\n", texts.type)),
    )


def _fails_punctuation(lines: Lines, rules: QualityRules) -> np.ndarray:
    word_counts = lines.words.count()
    is_unpunctuated = (word_counts > 0) & (
        lines.words.matching(CLAUSE_END_PATTERN) == 0
    )
    return is_unpunctuated | (
        lines.words.matching(PUNCTUATION_RUN_PATTERN) > rules.max_noise * word_counts
    )


def _is_filler(lines: Lines, rules: QualityRules) -> np.ndarray:
    word_counts = lines.words.count()
    is_filler = lines.words.stutters() > rules.max_stutter * word_counts
    if rules.notice_phrases:
        short_indices = np.flatnonzero(word_counts <= rules.max_notice_words)
        phrase_pattern = "|".join(rf"\Q{phrase}\E" for phrase in rules.notice_phrases)
        is_filler[short_indices] |= np.asarray(
            pc.match_substring_regex(
                lines.texts.take(short_indices), phrase_pattern, ignore_case=True
            )
        )
    return is_filler
