"""Score document quality with gradient-boosted trees trained on text statistics.

The texts are scanned once to build a narrow feature table. The model is trained on a bounded sample of its
labelled rows, and scoring takes one more pass over that table, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.quality_rules import (
    CLAUSE_END_PATTERN,
    PUNCTUATION_RUN_PATTERN,
    REPEAT_WINDOW,
    SEPARATOR_PATTERN,
    SYMBOL_PATTERN,
)
from tallymill.llm.texts import Lines, map_texts, make_struct_array
from tallymill.llm.trees import Forest, fit_boosted_trees, sigmoid
from tallymill.operators.joins import lookup
from tallymill.sources.scratch import materialize

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "repeated_line_share",
    "distinct_share",
    "stutter_share",
    "repeated_window_share",
    "symbol_share",
    "noise_share",
    "separator_share",
    "clause_end_share",
    "upper_case_share",
    "digit_share",
    "letter_share",
)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return a materialized table with ``doc_id`` and a ``statistics`` struct for every row of ``docs``.

    The `STATISTICS` are computed from the full text and no other column. All are zero for a null or empty text.
    """
    statistics = map_texts(
        _compute_text_statistics, ", ".join(f"{name} float" for name in STATISTICS)
    )
    return materialize(
        docs.select("doc_id", statistics.alias("statistics")), "statistics"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    min_leaf_rows: int = 3,
) -> Forest:
    """Train a classifier on `compute_document_statistics` output to predict whether the ``quality`` label is 1.

    ``labels`` is joined on ``doc_id``, and up to ``max_rows`` labelled rows are sampled by hash. Null ids and
    labels are ignored, and an id with several labels uses the minimum. Ties between splits go to the first one.
    If there are no labelled rows, the model scores every document 0.5.
    """
    binary_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    labelled = materialize(
        lookup(statistics, binary_labels, ["doc_id"], "inner"), "labelled"
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "statistics"), F.lit(2**53)) / 2**53
    # Pre-filter to slightly more rows than needed, so the tasks send few rows in total to the global limit.
    oversampled = labelled.where(sample_key * labelled.count() < 1.1 * max_rows + 100)
    sample = oversampled.orderBy(sample_key, "doc_id").limit(max_rows).toArrow()
    features = _to_feature_matrix(sample["statistics"])
    targets = sample["good"].to_numpy()
    return fit_boosted_trees(
        features, targets, trees, depth, learning_rate, min_leaf_rows
    )


def score_quality(statistics: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row, including duplicates and null ids."""

    def predict_probability(rows: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.predict(_to_feature_matrix(rows))))

    return statistics.select(
        "doc_id",
        F.arrow_udf(predict_probability, "double")("statistics").alias("score"),
    )


def _to_feature_matrix(statistics: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    return np.column_stack([np.asarray(field, float) for field in statistics.flatten()])


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    lines = Lines.of(texts)
    words = lines.words_by_text()
    n_words = words.count().clip(min=1)
    n_lines = lines.per_text(lines.words.count() > 0).clip(min=1)
    return make_struct_array(
        words=words.count().astype(float),
        word_length=words.characters() / n_words,
        line_length=words.count() / n_lines,
        repeated_line_share=lines.per_text(lines.is_repeat()) / n_lines,
        distinct_share=words.distinct() / n_words,
        stutter_share=words.stutters() / n_words,
        repeated_window_share=words.in_repeated_windows(REPEAT_WINDOW) / n_words,
        symbol_share=words.matching(SYMBOL_PATTERN) / n_words,
        noise_share=words.matching(PUNCTUATION_RUN_PATTERN) / n_words,
        separator_share=words.matching(SEPARATOR_PATTERN) / n_words,
        clause_end_share=words.matching(CLAUSE_END_PATTERN) / n_words,
        upper_case_share=words.matching("[A-Z]{2}") / n_words,
        digit_share=words.matching("[0-9]") / n_words,
        letter_share=words.matching(r"[A-Za-z]|[^\x00-\x7F]") / n_words,
    )
