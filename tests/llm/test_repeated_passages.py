import random
from collections import Counter

import pytest

from tallymill.llm.count_min import CountMinSketch
from tallymill.llm.queries import passage_removals
from tallymill.llm.repeated_passages import (
    hash_candidate_windows,
    remove_repeated_passages,
    find_candidate_spans,
)
from tallymill.llm.rows import text_variant_hash
from tallymill.plans.index import get_equivalent_sql
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql

PASSAGE = generate_prose("passage", 70)


@pytest.mark.parametrize(
    ("window_words", "keys_per_block"), [(1, 4), (7, 1000), (50, 4)]
)
def test_removals_match_brute_force(scattered, window_words, keys_per_block):
    rng = random.Random(window_words)

    def generate_text() -> str:
        words = rng.choices(["a", "A", "é\xa0"], [20, 1, 1], k=rng.randint(0, 120))
        return "".join(
            rng.choice([" ", "\n", "\t\x0b\x0c\r "]) + word for word in words
        )

    docs = [(i % 35 - 5, generate_text()) for i in range(40)]
    docs += [
        (100 + i, f"{generate_prose(i, i)} {apply_random_edits(PASSAGE, i % 3, rng)}")
        for i in range(30)
    ]
    docs += [
        (None, PASSAGE),
        (None, None),
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, PASSAGE),
        (203, PASSAGE),
    ]
    docs += [
        (204, f"{generate_prose('twice', 60)} " * 2),
        (205, " ".join(PASSAGE.split()[:49])),
        (None, generate_prose("no id", 60)),
    ]
    docs += [
        (206, generate_prose("no id", 60)),
        (2**62, f"{generate_prose('long', 60_000)} {PASSAGE} x {PASSAGE}"),
    ]
    docs_df = with_conflicting_columns(documents(scattered, docs))
    rows = check_and_drop_conflicting_columns(
        remove_repeated_passages(docs_df, window_words, keys_per_block)
    ).to_pylist()
    removed_positions = [
        [pos for span in row["removed_spans"] for pos in range(*span.values())]
        for row in rows
    ]
    assert [row["n_removed"] for row in rows] == list(map(len, removed_positions))
    actual = [
        (row["doc_id"], row["n_words"], positions, brute_force.split_words(row["text"]))
        for row, positions in zip(rows, removed_positions)
    ]
    assert_same_rows(actual, brute_force.passage_removals(docs, window_words))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, " a b\tc\n"), (2, "Title\n\na\nb  c\n\nEnd. "), (3, None), (4, "a b")]
    result = remove_repeated_passages(documents(spark, docs), 3).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(
        result,
        [(1, " a b\tc\n", 0), (2, "Title\n\nEnd. ", 3), (3, None, 0), (4, "a b", 0)],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sketch_prunes_nearly_all_unique_windows(spark):
    docs = [(doc_id, generate_prose(doc_id, 1049)) for doc_id in range(100)] + [
        (100, PASSAGE),
        (101, PASSAGE),
    ]
    candidates = find_candidate_spans(
        documents(spark, docs).select("*", text_variant_hash()), 50
    ).collect()
    window_counts = Counter(
        {row.doc_id: sum(span.size for span in row.stretches) for row in candidates}
    )
    assert window_counts.pop(100) == window_counts.pop(101) == 21
    assert window_counts.total() < 500


def test_repeated_window_is_emitted_unresolved_only_once_per_task(spark):
    docs = [(i // 3, "la " * (300 + i // 3)) for i in range(60)]
    texts_df = documents(spark, docs).select("*", text_variant_hash())
    candidates_df = texts_df.join(
        find_candidate_spans(texts_df, 50), ["doc_id", "variant"]
    ).repartition(1)
    windows_df = hash_candidate_windows(candidates_df, 50).select(
        "doc_id", "is_settled", "starts"
    )
    assert_same_rows(
        windows_df,
        [(doc_id, doc_id > 0, list(range(251 + doc_id))) for doc_id in range(20)],
    )


@pytest.mark.parametrize("keys_per_block", [4, 64])
def test_merged_sketches_never_underestimate(scattered, keys_per_block):
    counts = Counter({key: 1 if key % 10 else key // 10 % 5 + 1 for key in range(3000)})
    keys_df = documents(
        scattered, list(enumerate(counts.elements())), "id bigint, key bigint"
    ).repartition(5, "id")
    sketch = CountMinSketch.of(keys_df, "key", counts.total(), keys_per_block)
    estimates = dict(
        sketch.repeated(keys_df, "key", "id").select("key", "estimate").collect()
    )
    assert all(estimates.get(key, 1) >= min(count, 3) for key, count in counts.items())
    false_positives = sum(counts[key] == 1 for key in estimates)
    assert false_positives < 10 if keys_per_block == 4 else false_positives > 100


def test_query_matches_sql(spark, given_dir):
    result = passage_removals(spark, given_dir).toArrow()
    assert any(result["n_removed"].to_pylist())
    assert_same_rows(result, run_sql(get_equivalent_sql(passage_removals), given_dir))
