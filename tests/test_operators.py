import math
import pickle
import random
from fractions import Fraction
from ipaddress import IPv4Address, summarize_address_range
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.operators import keywords as keyword_scan
from tallymill.operators.components import connected_components
from tallymill.operators.grouping import (
    first_per_key,
    last_per_key,
    with_group_aggregates,
)
from tallymill.operators.joins import lookup, lookup_exploded
from tallymill.operators.keywords import find_keywords
from tallymill.operators.mapping import map_batches, map_rows
from tallymill.operators.ordering import (
    as_of_join,
    with_group_row_number,
    with_global_row_number,
    with_running_sum,
)
from tallymill.operators.paging import get_page
from tallymill.operators.profiling import describe, downcast_numeric_columns
from tallymill.operators.ranges import ranges_to_cidr_blocks, merge_ranges
from tallymill.operators.scoring import (
    ScoreProfile,
    ScoreRule,
    quantile_scores,
    compute_rank_bin_edges,
    rank_scores,
)
from tallymill.operators.sequences import explode_sequence
from tallymill.sources.literals import create_literal_df
from tests.brute_force.text import occurrences
from tests.odd_tables import TEXTS
from tests.support import (
    assert_same_rows,
    get_final_plan,
    group_by_key,
    plan_of,
    normalize_rows,
    session_settings,
    written_frames,
)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_group_aggregates_use_skew_join_for_hot_key(spark, hot_key):
    skew_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS text", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    with session_settings(spark, skew_config):
        assert "skew=true" in get_final_plan(
            with_group_aggregates(df, ["key"], {"n": F.count("*")}).agg(
                F.max("text"), F.sum("n")
            )
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_balances_partitions_and_matches_plain_join(scattered, how):
    key_expr = "int(CASE id % 4 WHEN 0 THEN 6 WHEN 1 THEN 7 WHEN 2 THEN NULL ELSE id END) AS key"
    df = scattered.range(8000).selectExpr("id", key_expr)
    lookup_df = scattered.range(0, 8000, 3).selectExpr("id AS known", "-id AS value")
    salted = lookup(df, lookup_df, {"key": "known"}, how, salt_by="id")
    assert_same_rows(
        salted, df.join(lookup_df, df.key == lookup_df.known, how).drop("known")
    )
    sizes = [
        size for _, size in salted.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 5 and max(sizes) < 1.5 * min(sizes)


def partition_sizes(df) -> list[int]:
    return [
        size
        for _, size, _ in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]


def test_hot_key_threshold_depends_on_partition_count(scattered):
    df = scattered.range(0, 200_000, 1, 2).selectExpr(
        "id", "if(id % 125 = 0, 0, id) AS key"
    )
    with session_settings(scattered, {"spark.sql.shuffle.partitions": "500"}):
        sizes = partition_sizes(
            lookup(
                df,
                scattered.range(9).selectExpr("id AS key", "1"),
                ["key"],
                salt_by="id",
            )
        )
    assert sum(sizes) == 200_000 and max(sizes) < 2 * 400


def test_as_of_join_balances_partitions_with_skewed_timestamps(scattered):
    df = scattered.range(9000).selectExpr("id", "if(id % 3 = 0, 50, id) AS at")
    joined = as_of_join(df, scattered.range(0, 9000, 100).toDF("since"), "at", "since")
    assert joined.where("since = at DIV 100 * 100").count() == 9000
    assert max(sizes := partition_sizes(joined)) < 1.5 * min(sizes)


def test_connected_components_salts_high_degree_node(scattered):
    edges = scattered.range(1, 6001).selectExpr(
        "id AS a", "if(id % 3 = 0, 0, -id) AS b"
    )
    with written_frames() as written:
        components = connected_components(edges, chunk_edges=2500)
    assert_same_rows(
        components.groupBy("component").count().groupBy("count").count(),
        [(2001, 1), (2, 4000)],
    )
    [written_dfs] = written.values()
    assert sum("_salt" in plan_of(df) for df in written_dfs) == 2
    assert max(sizes := partition_sizes(written_dfs[-1])) < 1.5 * min(sizes)


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_literal_df(
        spark,
        [("a", 1, "x"), ("a", 2, None), (None, None, "y"), (None, 0, "z")],
        "k string, o int, v string",
    )
    assert_same_rows(last_per_key(df, ["k"], ["o"]), [("a", 2, None), (None, 0, "z")])
    assert_same_rows(
        first_per_key(df, ["k"], ["o"]), [("a", 1, "x"), (None, None, "y")]
    )


def test_row_numbers_and_running_sums_span_partitions(scattered):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), key, rng.randrange(9))
        for key in range(900)
    ]
    df = create_literal_df(
        scattered, rng.sample(rows, len(rows)), "g string, key int, value int"
    )
    assert_same_rows(
        with_global_row_number(df, ["key"], "n", start=5),
        [(*row, row[1] + 5) for row in rows],
    )

    groups = group_by_key(rows, lambda row: row[0]).values()
    numbered_df = with_group_row_number(df, ["g"], ["key"], "n", "total")
    assert_same_rows(
        numbered_df,
        [(*row, len(group), n) for group in groups for n, row in enumerate(group)],
    )
    assert len(numbered_df.inputFiles()) >= 5

    running_sums = [list(accumulate(row[2] for row in group)) for group in groups]
    expected = [
        (*row, running_sum, group_sums[-1])
        for group, group_sums in zip(groups, running_sums)
        for row, running_sum in zip(group, group_sums)
    ]
    assert_same_rows(
        with_running_sum(df, ["g"], ["key"], "value", "so_far", "total"), expected
    )


def test_as_of_join_forward_fills_partitions_without_history(scattered):
    history = create_literal_df(
        scattered,
        [(10, "a"), (10, "b"), (None, "never"), (480, "c")],
        "since int, name string",
    )
    df = create_literal_df(
        scattered, [[time] for time in [*range(500), None]], "at int"
    )
    expected = [
        (t, *((480, "c") if t >= 480 else (10, "b") if t >= 10 else (None, None)))
        for t in range(500)
    ]
    assert_same_rows(
        as_of_join(df, history, "at", "since"), [*expected, (None, None, None)]
    )


def test_explode_sequence_spans_multiple_chunks(spark):
    bounds = [(0, 30_000), (5, 5), (9, 8), (2**63 - 5, 2**63 - 1)]
    df = create_literal_df(spark, [*bounds, (None, 3)], "low bigint, high bigint")
    exploded = explode_sequence(df, F.col("low"), F.col("high"), "n", step=3)
    assert_same_rows(
        exploded,
        [(low, high, n) for low, high in bounds for n in range(low, high + 1, 3)],
    )


def test_out_of_range_page_is_empty_and_includes_total_count(scattered):
    df = scattered.range(25)
    assert normalize_rows(get_page(df, ["id"], page=3)) == [
        (3, 10, 25, tuple((n,) for n in range(20, 25)))
    ]
    assert normalize_rows(get_page(df, ["id"], page=9, size=4)) == [(9, 4, 25, ())]
    with pytest.raises(ValueError, match="size"):
        get_page(df, ["id"], size=0)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)
    ] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    result = connected_components(
        create_literal_df(spark, [*edges, (None, 1)], "a int, b int"), chunk_edges=100
    ).collect()
    components = group_by_key(result, lambda row: row.component).values()
    assert sorted(sorted(row.node for row in rows) for rows in components) == sorted(
        map(
            sorted,
            {
                frozenset(nodes)
                for nodes in component_by_node.values()
                if len(nodes) > 1
            },
        )
    )


def test_ranges_merge_across_buckets_and_convert_to_minimal_cidr_blocks(scattered):
    rng, unit = random.Random(3), 2**13
    starts = [(rng.choice(["a", "b", None]), rng.randrange(900)) for _ in range(500)]
    spans = [
        (name, start, start + rng.choice([1, 1, 1, 2, 3, 30])) for name, start in starts
    ]
    expected = []
    for name, group_spans in group_by_key(spans, lambda span: span[0]).items():
        covered = {
            point for _, start, end in group_spans for point in range(start, end)
        }
        firsts, lasts = (
            sorted(point for point in covered if point + offset not in covered)
            for offset in (-1, 1)
        )
        expected += [
            (name, first * unit + 5, (last + 1) * unit + 4)
            for first, last in zip(firsts, lasts)
        ]
    schema = "name string, first_ip bigint, last_ip bigint"
    ranges = create_literal_df(
        scattered,
        [(name, start * unit + 5, end * unit + 4) for name, start, end in spans],
        schema,
    )
    assert_same_rows(merge_ranges(ranges, ["name"]), expected)

    expected += [("all", 0, 2**32 - 1), ("one", 0, 0), ("inner", 1, 2**32 - 2)]
    cidr_blocks = [
        (name, int(block[0]), block.prefixlen)
        for name, first, last in expected
        for block in summarize_address_range(IPv4Address(first), IPv4Address(last))
    ]
    assert_same_rows(
        ranges_to_cidr_blocks(create_literal_df(scattered, expected, schema)),
        cidr_blocks,
    )


@pytest.mark.parametrize(
    ("filter_keyword_bytes", "size_bits"),
    [(10**6, 27), (200, 27), (10**6, 6)],
    ids=["one", "several", "overfull"],
)
def test_finds_all_occurrences_for_any_bloom_filter_count_and_size(
    scattered, monkeypatch, filter_keyword_bytes, size_bits
):
    monkeypatch.setattr("tallymill.operators.keywords._MOST_SIZE_BITS", size_bits)
    rng = random.Random(4)
    texts = list(enumerate([*TEXTS, "".join(rng.choices("ab😀\n", k=3000))]))
    keywords = ["he", "she", "hers", "he", "", "ouou", "😀he😀", "x" * 300]
    keywords += [
        "".join(rng.choices("ab😀\n", k=length)) for length in [1, 2, 3, 4, 5, 6] * 6
    ]
    result = find_keywords(
        create_literal_df(scattered, texts, "id int, text string").coalesce(2),
        "text",
        create_literal_df(
            scattered, [[keyword] for keyword in [*keywords, None]], "word string"
        ),
        filter_keyword_bytes,
    )
    assert_same_rows(
        result,
        [
            (text_id, *hit)
            for text_id, text in texts
            for hit in occurrences(text, keywords)
        ],
    )


@pytest.mark.parametrize(
    ("filter_keyword_bytes", "size_bits"),
    [(10**6, 27), (8, 27), (10**6, 3)],
    ids=["one", "several", "overfull"],
)
def test_summarize_receives_one_count_per_text_and_keyword(
    scattered, monkeypatch, filter_keyword_bytes, size_bits
):
    monkeypatch.setattr("tallymill.operators.keywords._MOST_SIZE_BITS", size_bits)
    texts = [None, "", "she", "she", "😀he😀 hers he", "a" * 150_000, "she", None, None]
    result = find_keywords(
        create_literal_df(scattered, zip(texts), "text string").coalesce(1),
        "text",
        create_literal_df(
            scattered,
            zip(["he", "he", "she", "aa", "😀", "", None, "absent"]),
            "word string",
        ),
        filter_keyword_bytes,
        summarize=lambda counts: counts.groupBy("keyword")
        .agg(F.count("*"), F.sum("hits"))
        .toDF("keyword", "n", "sum"),
    )
    assert_same_rows(
        result, [("he", 4, 6), ("she", 3, 3), ("aa", 1, 149_999), ("😀", 1, 2)]
    )


def test_candidate_counts_preserve_row_indices_across_batch_slices():
    bloom = keyword_scan._KeywordBloomFilter(np.array([2]), np.zeros(2**16, np.uint16))
    keyword_scan._add_keywords(bloom, pa.array(["ab"]))
    texts = pa.array(["ab" + "." * 5_000_000 + "ab", None, "", "abab.ab", None])
    batches = keyword_scan._count_candidates(bloom, texts)
    result = [
        row
        for row_indices, substrings, hits in batches
        for row in zip(row_indices, substrings.to_pylist(), hits)
    ]
    assert result == [(0, b"ab", 2), (3, b"ab", 3)]


def test_driver_collects_only_bounded_bloom_filter_for_many_keywords(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymill.operators.keywords._MOST_SIZE_BITS", 12)
    keywords = spark.range(0, 20_000, 1, 4).selectExpr("concat('<', id, '>')")
    collected = []
    original_to_arrow = type(keywords).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(keywords), "toArrow", spy_to_arrow)
    result = find_keywords(
        spark.sql("SELECT '<7><19999><20000>' AS text"), "text", keywords, 70_000
    )
    assert max(table.nbytes for table in collected) < 2**13
    assert_same_rows(result, [("<7>", 0), ("<19999>", 3)])


def test_broadcast_bloom_filter_does_not_require_package_on_executors(spark):
    words_df = create_literal_df(spark, [("ab",)], "text string")
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        assert find_keywords(words_df, "text", words_df).count() == 1
    assert b"tallymill" not in pickle.dumps(broadcast_spy.call_args.args)


def test_finds_nested_keywords_of_many_lengths_across_chunk_boundaries(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=150_000)), "=" * 900 + "x", "b"]
    keywords = [texts[0][65_000 : 65_000 + size] for size in [*range(12, 700), 70_000]]
    keywords += ["=" * size + "x" for size in range(0, 1000, 7)]
    df = create_literal_df(spark, enumerate(texts), "id int, text string").coalesce(1)
    result = find_keywords(
        df, "text", create_literal_df(spark, zip(keywords), "word string")
    )
    expected = [
        (text_id, *hit)
        for text_id, text in enumerate(texts)
        for hit in occurrences(text, keywords)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("other_lengths", [0, 40])
def test_hashed_substring_count_does_not_grow_with_keyword_length(other_lengths):
    def count_hashed_substrings(length: int) -> int:
        words = [
            "=" * (length - 1) + "x",
            *("y" * size for size in range(1, other_lengths + 1)),
        ]
        bloom = keyword_scan._KeywordBloomFilter(
            np.unique([len(word) for word in words]), np.zeros(2**16, np.uint16)
        )
        keyword_scan._add_keywords(bloom, pa.array(words))
        with patch.object(keyword_scan, "_cell", wraps=keyword_scan._cell) as cell_spy:
            assert not any(
                len(row_indices)
                for row_indices, _, _ in keyword_scan._search_candidates(
                    bloom, pa.array(["=" * 500_000])
                )
            )
        return sum(len(call.args[1]) for call in cell_spy.call_args_list)

    assert max(
        count_hashed_substrings(1001), count_hashed_substrings(100_001)
    ) <= 1.5 * count_hashed_substrings(11)


def test_finds_all_matches_when_count_exceeds_batch_size(spark):
    texts = spark.sql("SELECT repeat('a', 250000) AS text")
    result = find_keywords(texts, "text", spark.sql("SELECT 'aa'"))
    assert normalize_rows(
        result.selectExpr("count(DISTINCT start_index)", "max(start_index)")
    ) == [(249_999, 249_998)]


def test_map_rows_and_map_batches(spark):
    df = spark.range(0, 2500, 1, 1).selectExpr(
        "id", "if(id = 0, NULL, id + 9007199254740992) AS big"
    )
    expected = [(None,), *((2**53 + n,) for n in range(1, 2500))]
    assert_same_rows(
        map_rows(df, lambda row: {"out": row["big"]}, "out bigint"), expected
    )
    assert_same_rows(
        map_batches(df, lambda batch: batch[["big"]], "big bigint"), expected
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        batch_sizes = map_batches(
            df, lambda batch: pd.DataFrame({"n": [len(batch)]}), "n int"
        )
        assert normalize_rows(batch_sizes) == [(1000,), (1000,), (500,)]


def test_rank_scores_match_floating_point_ceiling(scattered):
    profile = ScoreProfile("g", [ScoreRule("id", "score", labels=range(1, 101))])
    scored = rank_scores(scattered.range(1, 101).withColumn("g", F.lit(1)), profile)
    assert_same_rows(
        scored, [(rank, 1, math.ceil(rank / 100 * 100)) for rank in range(1, 101)]
    )
    assert sorted(normalize_rows(scored.groupBy("score").count()))[5:7] == [
        (6, 1),
        (8, 2),
    ]


@pytest.mark.parametrize(
    "sizes", [{1: 1}, {11: 1}, {3: 2, 40: 1}, {7: 5, 8: 1, 1000: 2}]
)
def test_rank_bin_edges_match_numpy_quantiles(sizes):
    ranks = [
        rank
        for size, num_groups in sizes.items()
        for rank in [*range(1, size + 1)] * num_groups
    ]
    edges = compute_rank_bin_edges(sizes, 10)
    assert all(isinstance(edge, Fraction) for edge in edges)
    assert list(map(float, edges)) == pytest.approx(
        np.quantile(ranks, np.linspace(0, 1, 11))
    )


def test_quantile_scores_require_ten_labels_and_distinct_edges(spark):
    df = spark.range(40).selectExpr("id", "id % 20 AS g")
    with pytest.raises(ValueError, match="exactly 10 labels"):
        quantile_scores(
            df, ScoreProfile("g", [ScoreRule("id", "score", labels=[1, 2])]), "id"
        )
    with pytest.raises(ValueError, match="not distinct"):
        quantile_scores(df, ScoreProfile("g", [ScoreRule("id", "score")]), "id")


def test_quartiles_from_merged_sketches_stay_within_error_bound(spark):
    size = 300_000
    df = spark.range(0, size, 1, 40).selectExpr(
        "id AS ascending", f"id * 7919 % {size} AS shuffled"
    )
    for row in describe(df).collect():
        assert (row.p25, row.p50, row.p75) == pytest.approx(
            (size / 4, size / 2, size * 3 / 4), abs=size / 1000
        )


def test_exploded_rows_are_never_broadcast(spark):
    exploded = spark.range(1).selectExpr("explode(sequence(1L, 1000L)) AS id")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "SortMergeJoin" in get_final_plan(
            lookup_exploded(exploded, spark.range(2_000_000), ["id"])
        )
        assert "BuildRight" in get_final_plan(
            lookup_exploded(exploded, spark.range(2000), ["id"])
        )


def test_downcasts_numeric_columns_and_preserves_others(spark):
    row = (126, 127, 2**31 - 1, 1.5, 1e39, " x ")
    downcast_df, _ = downcast_numeric_columns(
        create_literal_df(
            spark,
            [row] * 2,
            "a bigint, b bigint, c int, d double, e double, `f.g` string",
        )
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "bigint",
        "float",
        "double",
        "string",
    ]
    assert_same_rows(downcast_df, [row] * 2)
