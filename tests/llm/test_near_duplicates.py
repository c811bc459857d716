import random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm.minhash import MinHash
from tallymill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallymill.llm.queries import near_duplicate_clusters
from tallymill.llm.set_links import find_spanning_edges
from tallymill.operators.components import label_components
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import Tables, assert_same_rows

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def test_pairs_at_threshold_share_a_band_and_have_accurate_jaccard_estimates():
    minhash = MinHash(shingle_words=1, threshold=0.85)
    pairs = [
        [" ".join(f"{pair}w{word}" for word in range(size)) for pair in range(3000)]
        for size in (100, 85)
    ]
    left, right = (minhash.sketches(pa.array(texts)) for texts in pairs)
    estimates = minhash.estimate(
        *(np.array(side.field("parity").to_pylist()) for side in (left, right))
    )
    assert abs(estimates.mean() - 0.85) < 0.003 and estimates.std() < 0.02
    assert estimates.min() > minhash.lowest_plausible_estimate()
    band_matches = np.equal(
        *(side.field("bands").to_pylist() for side in (left, right))
    )
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.85 ** minhash.band_rows(), abs=0.01
    )


@pytest.mark.parametrize(("threshold", "task_members"), [("0.6", 12), ("0.85", 4)])
def test_splitting_large_groups_preserves_connected_components(
    spark, threshold, task_members
):
    rng = random.Random(threshold)
    base_sets = [set(rng.sample(range(90), 24)) for _ in range(3)]
    token_sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(90), rng.randrange(14)))
        for _ in range(120)
    ]
    token_sets += [
        tokens ^ {rng.randrange(90)} for tokens in rng.sample(token_sets, 30)
    ]
    rows = [
        (0, -node_id, node_id, sorted(tokens))
        for node_id, tokens in enumerate(token_sets)
    ]
    members_df = documents(
        spark, rows, "group bigint, member bigint, node bigint, tokens array<bigint>"
    )
    edges = find_spanning_edges(members_df, float(threshold), task_members).toArrow()
    expected = list(
        brute_force.jaccard_components(list(enumerate(token_sets)), threshold).values()
    )
    assert (
        label_components(
            len(token_sets), edges["a"].to_numpy(), edges["b"].to_numpy()
        ).tolist()
        == expected
    )


def test_handles_edge_cases_transitive_matches_and_large_clusters(scattered):
    rng = random.Random(0)
    long_text = generate_prose("long", 80_000)
    chain_words = generate_prose("chain", 160).split()
    boundary_words = [f"w{word}" for word in range(22)]
    texts = [
        None,
        "",
        " ",
        None,
        "One",
        "one\n",
        "one two",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        apply_random_edits(generate_prose("hot", 90), rng.randrange(8), rng)
        for _ in range(90)
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    docs += [
        (None, long_text),
        (600, "p q r"),
        (601, "p q r"),
        (601, "s t u"),
        (602, "s t u"),
        (602, "s t u"),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(documents(scattered, docs)),
        TRIGRAM_MINHASH,
        task_members=16,
    )
    assert_same_rows(result, brute_force.near_duplicates(docs, 3, "0.85"))


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose("kept", 100)
    expected = [
        (1, text),
        (3, "alone"),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs_df = documents(
        spark, [(2, text + " more"), (1, text), (3, "other"), *expected]
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(
            drop_near_duplicates(with_conflicting_columns(docs_df))
        ),
        expected,
    )


def test_query_matches_brute_force(spark, given_dir):
    docs = [(doc.doc_id, doc.text) for doc in Tables(given_dir).documents]
    assert_same_rows(
        near_duplicate_clusters(spark, given_dir),
        brute_force.near_duplicates(docs, 3, "0.85"),
    )


def test_rejects_threshold_too_low_for_band_count():
    with pytest.raises(ValueError, match="more bands"):
        MinHash(threshold=0.2)
