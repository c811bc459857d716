import random

import numpy as np
import pytest

from tallymill.llm.queries import benchmark_rankings
from tallymill.llm.ranked_search import BM25, ImpactLists, rank_documents
from tallymill.plans.index import get_equivalent_sql
from tests.llm import brute_force
from tests.llm.support import documents, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    ("top", "scoring", "sizes"),
    [
        (10, BM25(), {}),
        (3, BM25(12, 0), {"query_block_bytes": 2000, "shard_bytes": 400}),
    ],
)
def test_rankings_match_brute_force(scattered, top, scoring, sizes):
    rng = random.Random(top)

    def generate_text(max_words: int) -> str:
        vocabulary = ["a", "A", "b2", "É", "é", "rare", "x\xa0y"]
        words = rng.choices(
            vocabulary, [9, 5, 8, 2, 2, 1, 1], k=rng.randint(0, max_words)
        )
        return "".join(
            rng.choice([" ", "-", "\n", "_\x00", "\x7f@`"]) + word for word in words
        )

    docs = [(i % 140 - 20, generate_text(12)) for i in range(150)] + [
        (500 - i, "same text") for i in range(40)
    ]
    docs += [
        (None, "same text"),
        (None, "alone"),
        (600, None),
        (601, ""),
        (602, "..."),
        (603, "twin"),
        (603, "twin"),
    ]
    docs += [(604, f"{generate_prose('long', 60_000)} Needle")]
    items = [(item_id, generate_text(5)) for item_id in range(15)] + [
        (20, "same"),
        (20, "same"),
        (20, "twin"),
        (21, "unknown"),
    ]
    items += [
        (None, "alone"),
        (22, None),
        (23, ""),
        (24, "needle, needle!"),
        (25, generate_prose("long", 300)),
    ]
    input_dfs = (
        with_conflicting_columns(documents(scattered, *args))
        for args in [(docs,), (items, ITEMS_SCHEMA)]
    )
    expected = brute_force.bm25_rankings(docs, items, top, scoring.k1, scoring.b)
    assert_same_rows(rank_documents(*input_dfs, top, scoring, **sizes), expected)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = documents(spark, [(0, "a b")], ITEMS_SCHEMA)
    assert (
        rank_documents(docs_df, items_df.limit(0)).count()
        == rank_documents(docs_df.limit(0), items_df).count()
        == 0
    )


def build_impact_lists(impacts: np.ndarray) -> ImpactLists:
    terms, docs = np.nonzero(impacts)
    return ImpactLists.of(
        impacts.shape[1], len(impacts), docs, terms, impacts[terms, docs]
    )


def test_score_bounds_converge_to_exact_top_k_with_many_ties():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        shape, top_k = (rng.integers(1, 6), rng.choice([3, 40, 700])), rng.choice(
            [1, 3, 10]
        )
        impacts = rng.integers(1, rng.choice([2, 4, 100]), shape) * (
            rng.random(shape) < rng.random((shape[0], 1))
        )
        weights = rng.integers(0, 4, shape[0])
        exact_scores = weights @ impacts
        expected = [
            doc
            for doc in np.argsort(-exact_scores, kind="stable")[:top_k]
            if exact_scores[doc]
        ]
        docs, scores, _ = build_impact_lists(impacts).best(
            np.arange(shape[0]), weights, top_k
        )
        assert list(docs) == sorted(expected) and list(scores) == list(
            exact_scores[docs]
        )


def test_search_terminates_early_once_top_k_is_resolved():
    impacts = np.tile(np.arange(10_000, 0, -1), (3, 1))
    docs, _, n_read = build_impact_lists(impacts).best(
        np.arange(3), np.ones(3, np.int64), 10
    )
    assert list(docs) == list(range(10)) and n_read < impacts.size / 100


def test_query_matches_sql(spark, given_dir):
    result = benchmark_rankings(spark, given_dir).toArrow()
    assert result.num_rows
    assert_same_rows(result, run_sql(get_equivalent_sql(benchmark_rankings), given_dir))
