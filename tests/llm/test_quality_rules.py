import random

import pytest

from tallymill.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    QualityRules,
    assess_quality,
    clean_documents,
)
from tallymill.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_noisy_texts,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import Tables, assert_same_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FIRST = f"From our desk.\n{generate_prose(1, 60)}"
SECOND = generate_prose(2, 60)


def test_base_metrics_match_brute_force_on_edge_cases(scattered):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#|",
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\r",
        "\x1c",
        "\xa0",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "x x x x",
        "a b c\na b c\n \n ",
        generate_prose(3, 400_000),
        f"{generate_prose(4, 25)} " * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = [(None if i % 7 == 0 else i // 2, text) for i, text in enumerate(texts * 2)]
    result = assess_quality(documents(scattered, rows)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_same_rows(
        result,
        [(doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in rows],
    )


def test_line_rules_and_verdicts_match_brute_force(spark):
    docs = list(enumerate(generate_noisy_texts(400)))
    expected = [
        (doc_id, *brute_force.clean_document(text, BOILERPLATE_PHRASES))
        for doc_id, text in docs
    ]
    assert all(0 < sum(map(bool, column)) < len(docs) for column in zip(*expected))
    line_count_columns = [
        f"{rule}_lines" for rule in ("punctuation", "navigation", "boilerplate")
    ]
    result = assess_quality(documents(spark, docs)).select(
        "doc_id", *line_count_columns, "removed_chars", "clean_text", "kept"
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("line", "counts"),
    [
        ("Share this page", (1, 0, 0)),
        ("BUY!! NOW!! today.", (1, 0, 0)),
        ("Home | News | About us.", (0, 1, 0)),
        ("We use Cookies, see the policy.", (0, 0, 1)),
        ("go go go go go now.", (0, 0, 1)),
        ("From our desk.", (0, 0, 1)),
    ],
)
def test_removes_failing_line_and_keeps_document(spark, line, counts):
    result = assess_quality(
        documents(spark, [(1, f"{FIRST}\n{line}\n\n{SECOND} unfinished")])
    ).first()
    assert (
        result.punctuation_lines,
        result.navigation_lines,
        result.boilerplate_lines,
    ) == counts
    assert (result.clean_text, result.kept) == (f"{FIRST}\n\n{SECOND} unfinished", True)


def test_drops_documents_exceeding_max_loss(spark):
    menu = " | ".join(generate_prose(5, 60).split())
    docs_df = with_conflicting_columns(
        documents(spark, [(1, f"{FIRST}\n{menu}"), (2, f"Menu\n{FIRST}"), (3, None)])
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(clean_documents(docs_df)), [(2, FIRST)]
    )
    lenient_df = clean_documents(docs_df, QualityRules(max_loss=0.7))
    assert_same_rows(
        check_and_drop_conflicting_columns(lenient_df), [(1, FIRST), (2, FIRST)]
    )


def test_handles_column_name_conflicts_and_empty_input(spark):
    docs_df = documents(
        spark, [(1, FIRST, "old")], "doc_id bigint, text string, KEPT string"
    )
    assert assess_quality(docs_df).select("kept").first() == (True,)
    assert clean_documents(docs_df).first() == (1, FIRST, "old")
    assert assess_quality(docs_df.limit(0)).count() == 0


def test_verdicts_agree_with_labels(spark, given_dir):
    tables = Tables(given_dir)
    result = quality_verdicts(spark, given_dir).toArrow()
    expected = [
        (doc.doc_id, *brute_force.base_quality_metrics(doc.text))
        for doc in tables.documents
    ]
    assert_same_rows(result.select(["doc_id", *BASE_METRIC_COLUMNS]), expected)
    verdicts = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    matches = [
        verdicts[label.doc_id] == label.quality
        for label in tables.labels
        if label.doc_id in verdicts
    ]
    assert sum(matches) >= 0.99 * len(matches)
