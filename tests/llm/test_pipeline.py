from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm import queries
from tallymill.sources.scratch import materialize
from tests.llm.support import (
    documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import plan_of, write_tables, written_frames

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_prose("question", 12)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, given_dir):
    clean_texts = {doc_id: generate_prose(doc_id, 80) for doc_id in range(12)}
    dirty_texts = {
        20: clean_texts[1],
        21: clean_texts[2] + " One more word.",
        22: f"{generate_prose(22, 80)} {QUESTION}",
        23: "### ".join(generate_prose(23, 80).split()),
        24: "Too short.",
        3: f"Home | About | Contact\n{clean_texts[3]}",
    }
    docs = [
        {"doc_id": doc_id, "text": text, "source": "web", "n_chars": 0}
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    tables = {"documents": docs, "benchmark": [{"item_id": 1, "text": QUESTION}]}
    return write_tables(tmp_path_factory.mktemp("corpus"), tables, like=given_dir)


def test_drops_only_low_quality_duplicate_and_contaminated_documents(spark, folder):
    result = (
        corpus_pipeline.run(spark, folder)
        .select("doc_id", "text", "n_chars", "shard")
        .collect()
    )
    assert sorted(result) == [
        (doc_id, generate_prose(doc_id, 80), len(generate_prose(doc_id, 80)), "s")
        for doc_id in range(12)
    ]


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("quality_rules", {1: 2, 4: 1, None: 1}),
        ("near_dedup", {1: 1, 2: 1, 3: 1, 4: 1, None: 1}),
        ("decontamination", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
        ("mixing", {1: 6, None: 3}),
        ("sharding", {1: 2, 2: 1, 3: 1, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, times):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *[(1, generate_prose(1, 60), "en", "a", 1)] * 2,
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, generate_prose(4, 50_000), "en", "b", 1),
        (None, generate_prose(5, 60), None, None, None),
    ]
    docs_df = materialize(with_conflicting_columns(documents(spark, rows, SCHEMA)))
    result = stage(spark, docs_df, folder)
    assert result.dtypes[: len(docs_df.dtypes)] == docs_df.dtypes and (
        name == "sharding" or result.dtypes == docs_df.dtypes
    )
    assert (
        Counter(check_and_drop_conflicting_columns(result)["doc_id"].to_pylist())
        == times
    )
    assert stage(spark, docs_df.limit(0), folder).count() == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.shard_assignment,
        queries.license_findings,
        queries.source_mix,
    ],
)
def test_dataframe_only_plans_avoid_python_execution_and_cross_joins(
    spark, folder, query
):
    with written_frames() as written:
        result = query(spark, folder)
    plans = plan_of(result) + "".join(
        plan_of(df) for dfs in written.values() for df in dfs
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if node in plans
    ]
