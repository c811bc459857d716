"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest

from tallymill.llm.prefix_trie import build_prefix_trie
from tests.llm import brute_force
from tests.llm.support import documents, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_chars",
    "ends_sha256",
]


@pytest.mark.parametrize("shard_bits", [0, 3, 8])
def test_trie_matches_brute_force(scattered, shard_bits):
    rng = random.Random(shard_bits)
    long_text = generate_prose("long", 40_000)
    turns = [
        (
            conv_id,
            turn,
            rng.choice(["user", "user", "", None]),
            rng.choice(["hi", "hi", "héé 😀", "", None]),
        )
        for conv_id in range(-20, 100)
        for turn in range(rng.randint(1, 5))
    ]
    turns += [
        (200, None, "user", "hi"),
        (200, -1, "user", "b"),
        (200, -1, "user", "a"),
        (None, 0, "user", "hi"),
    ]
    turns += [
        (201, 0, "user", "hi"),
        (201, 1, "user", "a"),
        (202, 0, "user", "hi"),
        (202, 0, "user", "hi"),
    ]
    turns += [
        (203, 0, "a:", "b"),
        (204, 0, "a", ":b"),
        (-(2**63), 0, "user", "hi"),
        (2**63 - 1, 0, "user", "hi"),
    ]
    turns += [
        (conv_id, 0, "user", long_text + suffix)
        for conv_id, suffix in [(300, ""), (301, ""), (302, "!")]
    ]
    rng.shuffle(turns)
    conv_ids_df = documents(
        scattered, [(1000,), (1000,), (-500,), (5,), (None,)], "conv_id bigint"
    )
    trie = build_prefix_trie(
        with_conflicting_columns(documents(scattered, turns, TURNS_SCHEMA)),
        conv_ids_df,
        shard_bits,
    )
    expected = brute_force.trie_nodes(
        brute_force.group_conversations(turns) | {1000: [], -500: []}
    )
    assert_same_rows(trie.with_end_digests().select(*NODE_COLUMNS), expected)


def test_nodes_have_text_and_terminal_conversation_ids(spark):
    turns = [(conv_id, 0, "system", "Be brief.") for conv_id in (1, 2, 600)] + [
        (2, 1, "user", "Why?")
    ]
    trie = build_prefix_trie(documents(spark, turns, TURNS_SCHEMA))
    nodes_df = trie.with_texts()
    expected = [
        (0, None, None, 0, 18),
        (1, "system", "Be brief.", 2, 18),
        (2, "user", "Why?", 1, 0),
    ]
    assert_same_rows(
        nodes_df.select("depth", "role", "text", "n_ends", "saved_chars"), expected
    )
    assert_same_rows(
        trie.ends.join(nodes_df, "node").select("depth", "end_ids"),
        [(1, [1]), (1, [600]), (2, [2])],
    )


def test_handles_conversations_deeper_than_recursion_limit(spark):
    turns = [
        (conv_id, turn, "user", "go on")
        for conv_id in (1, 1000)
        for turn in range(5000 + conv_id)
    ]
    nodes_df = build_prefix_trie(documents(spark, turns, TURNS_SCHEMA)).nodes
    assert nodes_df.count() == 6001
    assert_same_rows(
        nodes_df.where("depth = 0").select("n_leaves", "saved_chars"), [(1, 5001 * 5)]
    )


def test_empty_table(spark):
    assert (
        build_prefix_trie(documents(spark, [], TURNS_SCHEMA)).with_end_digests().count()
        == 0
    )
