import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm.mixing import assign_cyclic_weights, mix_sources
from tallymill.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import Tables, assert_same_rows, plan_of

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight int"


def corpus(counts: dict) -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * rng.randint(1, 12), source)
        for doc_id, source in enumerate(sources)
    ]


def assert_near_targets(report: list, docs: list[tuple], weights: dict) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    tolerances = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.mixture_targets(
        source_sizes, weights, source_sizes.total(), epochs=3
    )
    expected = [
        (
            doc_id,
            len(brute_force.split_words(text)),
            source_sizes[source],
            targets[source],
        )
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in report], expected)
    for row, count in Counter(report).items():
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += count * row.taken
        tolerances[row.source] = max(tolerances[row.source], count * row.size)
    assert (
        source_sizes.total() - max(tolerances.values())
        < sampled_sizes.total()
        <= source_sizes.total()
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= tolerances[source]
        for source in source_sizes
    )


def test_caps_small_sources_at_three_epochs_and_redistributes_budget(scattered):
    docs = corpus({"hot": 300, "B": 4, "é": 25, None: 60, "a": 90})
    docs += [(None, None, "a"), (None, "x\ty", "a"), (900, "", "silent"), *docs[:3]]
    docs_df = with_conflicting_columns(documents(scattered, docs, SCHEMA))
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    expected_weights = {"B": 1, "a": 2, "hot": 3, "silent": 1, "é": 2, None: 3}
    assert dict(weights_df.collect()) == expected_weights
    report = mix_sources(docs_df, weights_df).report().collect()
    assert_near_targets(report, docs, expected_weights)
    assert_same_rows(
        mix_sources(
            documents(scattered, docs[::-1], SCHEMA).repartition(3), weights_df
        ).report(),
        report,
    )


def test_interleaves_sources_in_target_proportions(scattered):
    docs = corpus({"a": 200, "b": 100, "unlisted": 20})
    docs_df = with_conflicting_columns(documents(scattered, docs, SCHEMA))
    weights_df = documents(
        scattered, [("a", 1), ("b", 3), ("b", 2), ("absent", 9)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(docs_df, weights_df, budget=360, size=F.lit(1))
    rows = check_and_drop_conflicting_columns(mix.documents("before")).to_pylist()
    assert [row["before"] for row in rows] == list(range(360))
    assert {(row["doc_id"], row["text"], row["source"]) for row in rows} <= set(docs)
    for start in range(0, 360, 20):
        assert Counter(row["source"] for row in rows[start : start + 20]) == {
            "a": 5,
            "b": 15,
        }
    first_epoch = [row["doc_id"] for row in rows if row["source"] == "b"][:100]
    assert sorted(first_epoch) == list(range(200, 300)) != first_epoch


def test_samples_long_document_in_full_without_global_sort(spark):
    docs = [(1, "word " * 300_000, "a"), (2, "two words", "a")]
    docs_df = documents(spark, docs, SCHEMA)
    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert_same_rows(
        mix.report().select("doc_id", "size", "taken"),
        [(1, 300_000, 300_000), (2, 2, 2)],
    )
    assert_same_rows(mix.documents(), docs)
    assert "rangepartitioning" not in plan_of(mix.documents())


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_empty_or_null_input_samples_nothing(spark, docs):
    docs_df = documents(spark, docs, SCHEMA)
    assert_same_rows(
        mix_sources(docs_df, assign_cyclic_weights(docs_df, [1]))
        .report()
        .select("taken"),
        [(0,)] * len(docs),
    )


def test_query_matches_targets_within_tolerance(spark, given_dir):
    docs = [(doc.doc_id, doc.text, doc.source) for doc in Tables(given_dir).documents]
    weights = {
        source: i % 3 + 1 for i, source in enumerate(sorted({doc[2] for doc in docs}))
    }
    assert_near_targets(source_mix(spark, given_dir).collect(), docs, weights)
