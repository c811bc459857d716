import base64
import json
import random
from datetime import UTC, datetime
from functools import reduce
from xml.etree import ElementTree

import pytest

from tallymill.functions.json_paths import with_values
from tallymill.functions.svg import extract_simple_svg_texts, with_svg_texts
from tallymill.plans.documents.editing import DeletePath, SetValue, apply_json_edits
from tallymill.plans.documents.merging import deep_merge
from tallymill.plans.documents.normalising import normalise_responses
from tallymill.plans.index import discover_queries
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable
from tests.brute_force.documents import canonical, merged
from tests.support import assert_same_rows, session_settings, write_tables


def test_deep_merge_across_partitions_matches_sequential_merge(scattered):
    rng = random.Random(1)

    def generate_document(depth: int):
        if depth == 0 or (depth < 3 and rng.random() < 0.25):
            return rng.choice([None, rng.randrange(99), [{"a": 1}]])
        return {
            key: generate_document(depth - 1)
            for key in rng.sample("abcd", rng.randrange(3))
        }

    histories = {
        key: [generate_document(3) for _ in range(rng.randrange(1, 40))]
        for key in range(12)
    }
    rows = [
        (key, n, json.dumps(document))
        for key, history in histories.items()
        for n, document in enumerate(history)
    ]
    df = create_literal_df(
        scattered, rng.sample(rows, len(rows)), "key int, n int, text string"
    )
    with session_settings(scattered, {"spark.sql.shuffle.partitions": "40"}):
        assert_same_rows(
            deep_merge(df, ["key"], ["n"], "text"),
            [
                (key, len(history), canonical(reduce(merged, history)))
                for key, history in histories.items()
            ],
        )


@pytest.mark.parametrize(
    ("edit", "expected"),
    [
        (
            SetValue(["list", -1], {"b": None, "a": 1.5}),
            '{"list":[1,{"a":1.5,"b":null}]}',
        ),
        (SetValue(["list", 9], "é"), '{"list":[1,{"x":2.0},"é"]}'),
        (SetValue(["list", -9], None), '{"list":[null,1,{"x":2.0}]}'),
        (SetValue(["list", "1", "y"], True), '{"list":[1,{"x":2.0,"y":true}]}'),
        (SetValue(["missing", "y"], 1), '{"list":[1,{"x":2.0}]}'),
        (SetValue(["list", "x"], 1), '{"list":[1,{"x":2.0}]}'),
        (DeletePath(["list", -1, "x"]), '{"list":[1,{}]}'),
        (DeletePath(["list", 2]), '{"list":[1,{"x":2.0}]}'),
    ],
)
def test_applies_json_edits_by_path(spark, edit, expected):
    df = create_literal_df(spark, [['{"list": [1, {"x": 2.0}]}']], "text string")
    assert apply_json_edits(df, "text", [edit]).first()[0] == expected


@pytest.mark.parametrize("seed", range(3))
def test_jvm_edits_match_python_fallback_for_simple_objects(spark, monkeypatch, seed):
    rng = random.Random(seed)
    keys = ["a", "0", "-1", "é"]

    def generate_document(depth: int):
        if depth == 0 or (depth < 3 and rng.random() < 0.2):
            return rng.choice(
                [None, True, -7, 0.25, 10**17, '"\\/\n\t\x7f星😀', "[1]", "{}"]
            )
        if depth < 3 and rng.random() < 0.5:
            return [generate_document(depth - 1) for _ in range(rng.randrange(3))]
        return {
            key: generate_document(depth - 1)
            for key in rng.sample(keys, rng.randrange(5))
        }

    paths = [
        [rng.choice(keys), *rng.choices([*keys, 1, -2, 10**20], k=size)]
        for size in (2, 2, 1, 1, 1, 0)
    ]
    edits = [
        rng.choice([DeletePath(path), SetValue(path, generate_document(1))])
        for path in paths
    ]
    texts = [json.dumps(generate_document(3), ensure_ascii=False) for _ in range(400)]
    # A duplicate key forces the Python fallback; the first edit then deletes that key.
    duplicate_key_texts = [
        '{"x": 1, "x": 2' + "," * (text != "{}") + text[1:] for text in texts
    ]

    def run_edits(texts: list[str]):
        df = create_literal_df(spark, enumerate(texts), "id int, text string")
        return apply_json_edits(df, "text", [DeletePath(["x"]), *edits])

    python_result = run_edits(duplicate_key_texts).toArrow()
    monkeypatch.setattr("tallymill.plans.documents.editing._apply", None)
    assert_same_rows(run_edits(texts), python_result)


def test_edits_fall_back_to_python_when_spark_serialisation_differs(spark):
    cases = {
        '{"a":"\\u001F"}': '{"a":"\\u001f"}',
        '{"😀":1,"\\uff0c":2}': '{"，":2,"😀":1}',
        '{"a":1E2}': '{"a":1E2}',
    }
    df = create_literal_df(spark, zip(cases), "text string")
    assert_same_rows(
        apply_json_edits(df, "text", [DeletePath(["x"])]), zip(cases.values())
    )
    assert (
        apply_json_edits(
            spark.sql("SELECT '{}' AS text"), "text", [SetValue(["a"], 2.0)]
        ).first()[0]
        == '{"a":2.0}'
    )


def test_jvm_parses_simple_svg_and_rejects_malformed_svg(spark):
    simple_svg = """<svg xmlns="http://www.w3.org/2000/svg"><g a="1" b='2'>"""
    simple_svg += """<text x="1">&amp;lt; é</text>\n<text></text></g>"""
    simple_svg += "<textPath/></svg>"
    # Synthetic fragments used to fuzz the SVG.
    fragments = ["<", ">", "&", '"', "/", " ", "\r", "\x01", "\uffff", "]]>"]
    fragments += [' a="3"', "x:", "<g>", "</g>", "<text/>", "&#65;"]
    fragments += [
        "<b>x</b>",
        "<!--<text>-->",
        "<![CDATA[<]]>",
        ' xmlns="}"',
        "<text>y</text>",
        "",
    ]
    images = {
        simple_svg[:pos] + fragment + simple_svg[pos + skip :]
        for pos in range(len(simple_svg))
        for fragment in fragments
        for skip in (0, 1)
    }

    def parse_svg_texts(image: bytes | None) -> list[str] | None:
        try:
            nodes = ElementTree.fromstring(image or b"").iter()
        except ElementTree.ParseError:
            return None
        return [
            "".join(node.itertext())
            for node in nodes
            if node.tag.split("}")[-1] == "text"
        ]

    images = [
        *map(str.encode, images),
        simple_svg.encode("utf-16"),
        b"<text>\xff</text>",
        b"<a>" * 9000,
        None,
    ]
    df = create_literal_df(spark, zip(images), "image binary").repartition(4)
    assert_same_rows(
        with_svg_texts(df, "texts", df.image),
        [(image, parse_svg_texts(image)) for image in images],
    )
    assert df.where(df.image == simple_svg.encode()).select(
        extract_simple_svg_texts(df.image)
    ).first()[0] == ["&lt; é", ""]


def test_oversized_numbers_are_counted_and_logged(spark, tmp_path, caplog):
    responses_df = create_literal_df(
        spark, [['{"id": 1e16777218, "gas": 1e3, "nonce": "?"}']], "text string"
    )
    normalised_df = normalise_responses(
        responses_df, "text", StoredTable(spark, tmp_path)
    )
    assert_same_rows(
        normalised_df.select("text", "oversized"),
        [('{"id":null,"gas":1000,"nonce":null}', 1)],
    )
    assert "1 numbers are too long" in caplog.text


def test_normalisation_preserves_other_fields(spark, tmp_path, caplog):
    texts = [
        '{"z": 1.50, "id": "07", "log": [{"nonce": "0x10", "gas": "?"}], "a": "07"}',
        "[1]",
        '{"cut',
        None,
    ]
    responses_df = create_literal_df(spark, [[text] for text in texts], "text string")
    normalise_responses(responses_df, "text", StoredTable(spark, tmp_path))
    assert_same_rows(
        StoredTable(spark, tmp_path).read().select("text", "is_json"),
        [
            ('{"z":1.50,"id":7,"log":[{"nonce":16,"gas":null}],"a":"07"}', True),
            ("[1]", True),
            ('{"cut', False),
            (None, False),
        ],
    )
    assert "2 answers are not JSON" in caplog.text


def test_extracted_values_preserve_original_formatting(spark):
    numbers = [
        "7",
        "-0",
        "-0.0",
        "0.5",
        "1.50",
        "100.0",
        "0.00000001",
        "1e2",
        "1E+400",
        "9" * 19,
        "0." + "1" * 40,
    ]
    cases = {f'{{"a": {number}}}': ("number", number) for number in numbers} | {
        ' {"a": 1, "a": "last"}\n': ("string", "last"),
        '{"a": "\\ud83d\\ude00\\u00e9"}': ("string", "😀é"),
        '{"a": null}': ("null", "null"),
        '{"a": [1.0]}': ("array", None),
        '{"a": {}}': ("object", None),
        '{"A": true}': None,
    }
    df = create_literal_df(
        spark, [[text] for text in cases], "text string"
    ).repartition(1)
    assert_same_rows(
        with_values(df, "found", "text", {"a": ["a"]}).select("text", "found.a"),
        cases.items(),
    )


def test_queries_validate_json_objects_consistently(spark, given_dir, tmp_path):
    exponent_prefix = '{"id":1e00002,"max":4,"name":"amber","type":"Selector","z":'
    plain_prefix = exponent_prefix.replace("1e00002", "100")
    valid_texts = [
        f"{plain_prefix}{'[' * depth}{']' * depth}}}" for depth in (501, 1002)
    ] + [f"{plain_prefix}{'9' * 1200}}}"]
    valid_texts += [exponent_prefix + '{"z":' * 20_000 + "1" + "}" * 20_001]
    texts = list(
        enumerate(
            [
                *valid_texts,
                f"{plain_prefix}1}},null] junk",
                f"{plain_prefix}1}},{{}}",
                f"{plain_prefix}1}} {{}}",
            ]
        )
    )
    base_row = {
        "contract": "ship",
        "fetched_at": datetime(2024, 5, 1, tzinfo=UTC),
        "list_kind": "group",
        "file_name": "a",
    }
    rows = [
        base_row
        | dict.fromkeys(["report_id", "registry_id", "token_id", "line_id"], row_id)
        | dict.fromkeys(["payload", "attrs", "line_text"], text)
        | {
            "token_uri": f"data:application/json;base64,{base64.b64encode(text.encode()).decode()}"
        }
        for row_id, text in texts
    ]
    input_dir = write_tables(
        tmp_path,
        dict.fromkeys(["token_reports", "token_registry", "list_lines"], rows),
        given_dir,
    )
    expected_for_valid = {
        "payload_deep_merge": lambda row_id, text: ("ship", row_id, 1, text),
        "attrs_edit": lambda row_id, text: (row_id, '{"ccc":50,' + text[1:]),
        "attrs_typed_filter": lambda row_id, _: (
            row_id,
            4,
            None,
            None,
            None,
            None,
            False,
        ),
        "api_record_normalise": lambda row_id, _: (row_id, "/id", "100"),
        "payload_lenient_extract": lambda row_id, _: (row_id, "amber", "", "", "", []),
        "payload_unread_keys": lambda row_id, _: (
            row_id,
            ["id", "max", "type", "z"],
            4,
        ),
        "token_name_search": lambda row_id, _: ("amber", "ship", row_id, "amber"),
        "token_metadata_decode": lambda row_id, _: (row_id, True, "amber", None, None),
        "selector_group_filter": lambda row_id, _: (row_id, "a", "amber", True, []),
    }
    expected_for_malformed = {
        "attrs_edit": lambda row_id, text: (row_id, text),
        "payload_lenient_extract": lambda row_id, _: (row_id, "", "", "", "", []),
        "token_metadata_decode": lambda row_id, _: (row_id, False, None, None, None),
    }
    for name, build_row in expected_for_valid.items():
        malformed_rows = [
            expected_for_malformed[name](*pair)
            for pair in texts[len(valid_texts) :]
            if name in expected_for_malformed
        ]
        assert_same_rows(
            discover_queries()[name](spark, input_dir),
            [*(build_row(*pair) for pair in enumerate(valid_texts)), *malformed_rows],
        )
