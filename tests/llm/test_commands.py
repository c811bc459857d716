import pytest

from tallymill.cli import read_table_or_parquet
from tallymill.llm.__main__ import main
from tests.llm.support import documents, generate_prose, vocabulary
from tests.support import write_text

SCHEMA = "doc_id bigint, item_id bigint, quality int, source string, url string, text string, html string"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    texts = enumerate([generate_prose(0, 60), generate_prose(0, 60), "short"])
    rows = [
        (key, key, key % 2, "web", f"http://example.org/{key}", text, f"<p>{text}")
        for key, text in texts
    ]
    turn_exprs = ["doc_id AS conv_id", "0 AS turn", "'user' AS role"]
    documents(spark, rows, SCHEMA).selectExpr("*", *turn_exprs).write.parquet(
        str(input_dir / "rows")
    )
    write_text(input_dir / "urls.txt", ["example.org/1"])
    write_text(input_dir / "weights.csv", ["web,1"])
    return input_dir


@pytest.mark.parametrize(
    ("arguments", "condition", "rows"),
    [
        (
            "filter-urls --listed {inputs}/urls.txt --block org/2",
            "verdict = 'block'",
            2,
        ),
        ("extract-text", "length(text) > 100", 2),
        ("clean", "true", 2),
        ("score --labels {inputs}/rows", "score BETWEEN 0 AND 1", 3),
        ("deduplicate --percent 90", "true", 2),
        ("cut-repeats --window-words 20", "n_removed = 60", 1),
        ("prefix-trie", "n_convs = 2 AND role = 'user'", 1),
        ("rank --queries {inputs}/rows --top 1", "doc_id = 0", 2),
        ("decontaminate --benchmark {inputs}/rows", "true", 0),
        ("licenses", "license IS NULL", 3),
        (
            "count-tokens --vocabulary {vocabulary} --cache {inputs}/cache",
            "n_tokens = 1",
            1,
        ),
        ("mix --weights {inputs}/weights.csv --budget 242", "true", 6),
        ("shard --max-bytes 500", "shard <> 's'", 3),
    ],
)
def test_command_writes_expected_rows(
    spark, inputs, tmp_path, arguments, condition, rows
):
    command, *options = arguments.format(
        inputs=inputs, vocabulary=vocabulary("byte_bpe_50k.json")
    ).split()
    main([command, f"{inputs}/rows", *options, "--output", f"{tmp_path}/result"])
    assert (
        read_table_or_parquet(spark, f"{tmp_path}/result").where(condition).count()
        == rows
    )
