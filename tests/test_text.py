import random
import re
from datetime import UTC, date, datetime

import numpy as np
import pytest

from tallymill.plans.text import detection, queries
from tallymill.plans.text.decoding import decode_body_column
from tallymill.plans.text.detection import with_detected_encoding
from tallymill.sources.literals import create_literal_df
from tests.brute_force.text import plausible_decodings, reading
from tests.support import (
    Tables,
    assert_same_rows,
    plan_of,
    normalize_rows,
    write_tables,
    written_frames,
)

# Synthetic sentences written for these tests.
WESTERN = [
    "La bibliothèque ferme à dix heures, même en été.",
    "Die Bäckerei öffnet früh und schließt spät.",
    "¡Mañana habrá más información en la estación!",
    "A população está à espera de uma solução.",
    "Vi måste köpa smör och räkor i går.",
    "Non c'è più tempo, è già lunedì.",
]
TYPOGRAPHIC = [
    "She said “wait” — and left.",
    "It costs €20, doesn’t it?",
    "Un cœur d’or…",
    "Pages 10–12 • draft",
]
RUSSIAN = [
    "Поезд отправляется в семь часов утра.",
    "введите пароль ещё раз",
    "Наш магазин открыт с 9 до 18",
]
JAPANESE = [
    "電車は七時に出発します。",
    "もう一度お試しください",
    "新しいメッセージがあります",
]
CHINESE = ["火车早上七点从北京出发", "请重新输入您的用户名称"]
TRADITIONAL_CHINESE = ["我們明天在圖書館門口見面。", "這間商店的營業時間已經更改"]
KOREAN = ["기차는 아침 일곱 시에 출발합니다.", "비밀번호를 다시 입력하세요"]
GREEK = ["Το τρένο φεύγει στις επτά το πρωί.", "Άνοιξε το παράθυρο, παρακαλώ"]
CENTRAL_EUROPEAN = [
    "Pociąg odjeżdża o siódmej, więc się pośpiesz.",
    "Příští týden bude škola zavřená.",
    "Hűvös idő várható",
]
SHORT_TEXTS = ["25°C", "café", "£5", "20 m²", "Größe"]


def encode_samples(texts: list[str], *codecs: str) -> list[tuple]:
    return [(text.encode(codec), text) for text in texts for codec in codecs]


def cut(texts: list[str], codec: str) -> list[tuple]:
    """Build deliberately truncated samples whose last character is missing its final byte."""
    return [
        (f"{text}。".encode(codec)[:-1], text + "\N{REPLACEMENT CHARACTER}")
        for text in texts
    ]


LABELLED_SAMPLES = {
    "text": [
        *encode_samples(WESTERN, "latin-1", "utf-16-le"),
        *encode_samples(TYPOGRAPHIC, "cp1252"),
        *encode_samples(RUSSIAN, "cp1251", "koi8-r", "utf-16-be"),
        *encode_samples(JAPANESE, "shift_jis"),
        *cut(WESTERN + RUSSIAN + JAPANESE, "utf-8"),
        *cut(CHINESE, "gb18030"),
    ],
    "more languages": [
        *encode_samples(TRADITIONAL_CHINESE, "big5", "utf-16-be"),
        *encode_samples(CHINESE, "gb18030", "utf-16-le"),
        *encode_samples(JAPANESE, "euc-jp", "utf-16-le"),
        *encode_samples(KOREAN, "euc-kr", "utf-16-be"),
        *encode_samples(GREEK, "cp1253", "iso-8859-7"),
        *encode_samples(CENTRAL_EUROPEAN, "cp1250", "iso-8859-2"),
        *encode_samples(RUSSIAN, "cp866", "iso-8859-5"),
    ],
    "short": encode_samples(SHORT_TEXTS, "latin-1", "utf-8"),
    "noise": [(random.Random(size).randbytes(size), None) for size in range(16, 316)],
}


@pytest.mark.parametrize("kind", LABELLED_SAMPLES)
def test_encoding_detection_accuracy(spark, kind):
    results = with_detected_encoding(
        create_literal_df(
            spark, LABELLED_SAMPLES[kind], "body binary, original string"
        ),
        "body",
    ).collect()
    mismatches = [row for row in results if row.text != row.original]
    assert len(mismatches) <= 0.05 * len(results), mismatches


def test_candidate_encodings_are_scored_and_selected_in_query_plan(scattered):
    long_text = " ".join(RUSSIAN * 4000)
    # Synthetic corruption: a character pair that incurs two penalties, plus one out-of-alphabet character.
    corrupted_text = WESTERN[0] + " éÉ\x01"
    cases = [
        (corrupted_text.encode(), "utf-8", 1 / len(corrupted_text), corrupted_text),
        *[("café".encode("latin-1"), "iso-8859-1", 0.0, "café")] * 2,
        (long_text.encode("koi8-r"), "koi8-r", 0.0, long_text),
        (bytes(9), "binary", 1.0, None),
        (b"", "utf-8", 0.0, ""),
        (None, None, None, None),
    ]
    result_df = with_detected_encoding(
        create_literal_df(scattered, [case[:1] for case in cases], "body binary"),
        "body",
    )
    assert all(node in plan_of(result_df) for node in ("BroadcastHashJoin", "min_by"))
    assert_same_rows(result_df, [case[1:] for case in cases])


def test_pruning_candidate_encodings_does_not_change_result(spark, monkeypatch):
    bodies = [body for samples in LABELLED_SAMPLES.values() for body, _ in samples] + [
        b"",
        b"plain",
        b"#!?*",
        b"a\0",
    ]
    df = create_literal_df(spark, enumerate(bodies), "id int, body binary")
    candidate_mask = detection._plausible_encodings(
        np.array(bodies, object), detection._build_cost_tables()
    )
    pruned_result = with_detected_encoding(df, "body").toArrow()
    monkeypatch.setattr(
        detection,
        "_plausible_encodings",
        lambda batch, _: np.ones((len(candidate_mask), len(batch)), bool),
    )
    assert_same_rows(pruned_result, with_detected_encoding(df, "body"))
    assert candidate_mask.sum() < 2 * len(bodies)


def test_unambiguous_bodies_are_decoded_correctly(spark, given_dir):
    texts = {
        row.body_id: row.body_text
        for row in queries.unmarked_body_decode(spark, given_dir).collect()
    }
    decodings = {
        row.body_id: plausible_decodings(row.body or b"")
        for row in Tables(given_dir).unmarked_bodies
    }
    is_correct = [
        texts[body_id] in candidates
        for body_id, candidates in decodings.items()
        if len(candidates) == 1
    ]
    assert texts.keys() == decodings.keys() and sum(is_correct) >= 0.99 * len(
        is_correct
    ) > 0.8 * len(texts)


def test_detection_covers_exactly_the_bodies_with_unknown_encoding(spark, data_dir):
    fetches = Tables(data_dir).peer_fetches
    bodies = {
        fetch.fetch_id: fetch.body
        for fetch in fetches
        if reading(fetch.body or b"", fetch.is_html)[0] == "none"
    }
    results = queries.body_charset_detect(spark, data_dir).collect()
    assert sorted(row.fetch_id for row in results) == sorted(bodies)
    for fetch_id, encoding, _, text in results:
        assert text == (
            None
            if encoding == "binary"
            else bodies[fetch_id].decode(encoding, "replace")
        )


def test_malformed_html_does_not_fail_job(spark):
    # Synthetic pages crafted to trigger decoder errors.
    pages = [
        b'<meta charset="unicode_escape">\\ud800',
        b'<meta charset="a\0b">',
        b"&#" + b"9" * 5000 + b";&#0000000000065;",
    ]
    decoded_df = create_literal_df(
        spark, [[page] for page in pages], "body binary"
    ).select(decode_body_column("body", True))
    expected = [pages[0].decode(), pages[1].decode(), "\N{REPLACEMENT CHARACTER}A"]
    assert normalize_rows(decoded_df) == [(("utf-8", text),) for text in expected]


def write_fetch_tables(output_dir, template_dir, fetches):
    """Write test tables with the keyword "ab" and one day of synthetic fetches, given as (id, peer, body)."""
    noon = datetime(2024, 5, 1, 12, tzinfo=UTC)
    rows = [
        {
            "fetch_id": fetch_id,
            "fetched_at": noon,
            "peer_ip": peer,
            "is_html": False,
            "body": body,
        }
        for fetch_id, peer, body in fetches
    ]
    keyword = {
        "line_id": 1,
        "list_kind": "keyword",
        "file_name": "words",
        "line_text": "ab",
    }
    return write_tables(
        output_dir, {"peer_fetches": rows, "list_lines": [keyword]}, template_dir
    )


def test_keyword_hits_are_not_shuffled_or_materialized_per_fetch(
    scattered, tmp_path, given_dir
):
    input_dir = write_fetch_tables(
        tmp_path, given_dir, [(i, f"peer{i % 2}", b"ab ab ab") for i in range(50)]
    )
    with written_frames() as written:
        counts_df = queries.body_keyword_counts(scattered, input_dir)
    materialized_dfs = [df for dfs in written.values() for df in dfs]
    assert [df.columns for df in materialized_dfs] == [counts_df.columns]
    assert not re.search(
        "hashpartitioning.*fetch_id",
        "".join(map(plan_of, [counts_df, *materialized_dfs])),
    )
    assert_same_rows(counts_df, [("ab", date(2024, 5, 1), 150, 50, 2)])


@pytest.mark.parametrize(
    ("ids", "fetches"),
    [((1, 2, 3, 4), 4), ((1, 1, 1, 1), 3)],
    ids=["unique", "repeated"],
)
def test_keyword_counts_with_nulls_and_duplicate_fetch_ids(
    spark, tmp_path, given_dir, ids, fetches
):
    matching_fetches = zip(
        ids, ["one", "one", "other", None], [b"abab", b"ab", b"\xffab", b"ab"]
    )
    input_dir = write_fetch_tables(
        tmp_path, given_dir, [*matching_fetches, (5, "third", None), (6, "third", b"")]
    )
    assert_same_rows(
        queries.body_keyword_counts(spark, input_dir),
        [("ab", date(2024, 5, 1), 5, fetches, 2)],
    )


def test_rejected_empty_keywords_are_logged(spark, odd_dir, caplog):
    queries.keyword_search(spark, odd_dir)
    assert "rejected 1 empty keywords" in caplog.text
