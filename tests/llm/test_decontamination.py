import random

import pytest

from tallymill.llm.decontamination import drop_contaminated, find_contamination
from tallymill.llm.queries import benchmark_contamination
from tallymill.plans.index import get_equivalent_sql
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_prose("question", 14)


@pytest.mark.parametrize("window_words", [2, 10])
def test_matches_brute_force(scattered, window_words):
    rng = random.Random(window_words)

    def generate_text(max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "É", "é"], [5, 3, 8, 1, 1], k=rng.randint(4, max_words)
        )
        return "".join(
            word + rng.choice([" ", "-", "\n", "_\x00", "\x7f"]) for word in words
        )

    items = [(i, generate_text(14)) for i in range(12)]
    items += [
        (20, "One"),
        (21, "two 2"),
        (22, QUESTION),
        (22, QUESTION),
        (3, QUESTION),
        (None, "no id"),
        (23, None),
    ]
    docs = [(i % 70, generate_text(40)) for i in range(80)]
    docs += [
        (None, "one, TWO 2"),
        (None, None),
        (90, ""),
        (91, "No id"),
        (92, "two"),
        (92, "two"),
        (93, "someone"),
    ]
    docs += [
        (94, f"{generate_prose(1, 60_000)} {QUESTION.upper()}"),
        (95, " ".join(QUESTION.split()[:9])),
    ]
    input_dfs = with_conflicting_columns(documents(scattered, docs)), documents(
        scattered, items, ITEMS_SCHEMA
    )
    rows = find_contamination(*input_dfs, window_words).collect()
    hit_positions = [
        [position for span in row.spans for position in range(*span)] for row in rows
    ]
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (len(hits), bool(hits)) for hits in hit_positions
    ]
    actual = [
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(rows, hit_positions)
    ]
    assert_same_rows(actual, brute_force.contamination(docs, items, window_words))


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_drops_only_contaminated_rows_with_duplicate_ids(request, session):
    spark = request.getfixturevalue(session)
    clean_rows = [(1, "harmless"), (None, None), (2, "twice"), (2, "twice")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, QUESTION), (None, QUESTION)])
    )
    result = drop_contaminated(docs, documents(spark, [(0, QUESTION)], ITEMS_SCHEMA))
    assert_same_rows(check_and_drop_conflicting_columns(result), clean_rows)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = documents(spark, [(0, "a b")], ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs, items.limit(0)), [(1, 2, 0, [], [], False)]
    )
    assert find_contamination(docs.limit(0), items).count() == 0


def test_query_matches_sql(spark, given_dir):
    result = benchmark_contamination(spark, given_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_rows(
        result, run_sql(get_equivalent_sql(benchmark_contamination), given_dir)
    )
