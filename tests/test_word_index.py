import random

from pyspark.sql import functions as F

from tallymill.operators.word_index import WordIndex
from tallymill.sources.literals import create_literal_df
from tests.brute_force.text import expected_search_results
from tests.support import assert_same_rows, plan_of, written_frames


def test_bulk_search_matches_brute_force_scan(scattered):
    rng = random.Random(0)
    words = [
        "Amber",
        "ÉLAN",
        "elan",
        "星海",
        "ΟΔΟΣ",
        "x²",
        "7",
        "٧",
        *(f"w{i}" for i in range(40)),
    ]

    def generate_phrase(max_words: int) -> str:
        separator = rng.choice([" ", "-", "_, "])
        return separator.join(
            rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, max_words))
        )

    rows = [
        (i % 290, generate_phrase(4), rng.choice([None, "hot", generate_phrase(2)]))
        for i in range(300)
    ]
    rows += [
        (None, None, None),
        (1, " ".join(words), "hot"),
        (1, " ".join(words), "hot"),
    ]
    searches = [generate_phrase(3).swapcase() for _ in range(3000)] + [
        None,
        "",
        "--",
        "hot",
        "HOT hot",
        "amb",
        "7 hot",
        "289",
    ]
    source_df = create_literal_df(
        scattered, rows, "entry int, words string, row string"
    )
    index = WordIndex.of(source_df, source_df.columns)
    with written_frames() as written:
        result_df = index.search(
            create_literal_df(scattered, zip(searches), "text string")
        )
    assert_same_rows(
        result_df,
        expected_search_results([(row, row) for row in rows], searches, width=3),
    )
    plans = "".join(plan_of(df) for dfs in written.values() for df in dfs)
    assert "NestedLoop" not in plans and "Cartesian" not in plans


def test_candidate_count_scales_with_matches_not_word_frequency(spark):
    df = spark.range(10_000).selectExpr(
        "'ship' AS kind", "'a' || id % 100 AS one", "'b' || id div 100 AS other"
    )
    searches_df = df.where("one < 'a2'").select(
        F.array("kind", "one", "other").alias("words")
    )
    assert (
        searches_df.count()
        <= WordIndex.of(df, df.columns).candidates(searches_df).count()
        < 10 * searches_df.count()
    )


def test_search_handles_empty_inputs(spark):
    df = create_literal_df(spark, [("a",)], "name string")
    assert_same_rows(WordIndex.of(df.limit(0), ["name"]).search(df), [("a", None, 0)])
    assert WordIndex.of(df, ["name"]).search(df.limit(0)).count() == 0
