import json
import logging
import math
import statistics
from bisect import bisect_left

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymill.operators.scoring import ScoreProfile, ScoreRule, approximate_rank_scores
from tallymill.plans.entities import export, indicators, queries
from tallymill.plans.entities.indicators import IndicatorProfile, run_indicators
from tallymill.plans.entities.load import (
    load_companies,
    load_deliveries,
    read_company_files,
    join_split_companies,
    split_companies,
)
from tallymill.sources.catalog import COMPANY_FIELDS, MEASURES, read_table
from tallymill.sources.stored_table import StoredTable
from tests.brute_force.entities import parse_record, is_present
from tests.odd_tables import HEADER, EDGE_CASE_TABLES, company, csv_line
from tests.support import (
    Tables,
    assert_same_rows,
    get_final_plan,
    read_part_file_lines,
    group_by_key,
    normalize_rows,
    write_text,
)

MEANS_STEP = {
    "name": "means",
    "kind": "relations",
    "values": ["s21"],
    "outputs": ["s21_avg"],
}
SCORES_STEP = {
    "name": "scores",
    "kind": "rank_scores",
    "group_by": "t1",
    "rules": [{"source": "s21_avg", "output": "score"}],
}


def test_parses_only_well_formed_lines_as_records(spark, tmp_path, given_dir):
    texts = [
        line["line_text"]
        for line in EDGE_CASE_TABLES["entity_csv_lines"]
        + Tables(given_dir).entity_csv_lines
    ]
    lines_df = read_company_files(spark, [write_text(tmp_path / "all.csv", texts)])
    expected = [
        (line_id, *record.values())
        for line_id, text in enumerate(texts, 1)
        if (record := parse_record(text))
    ]
    assert_same_rows(
        lines_df.where("line_kind = 'record'").select("line_id", *COMPANY_FIELDS),
        expected,
    )


def test_load_excludes_quarantines_reports_and_overwrites(spark, tmp_path):
    paths = [
        write_text(
            tmp_path / "in/b.csv",
            [
                HEADER,
                csv_line("gone", t1="2020"),
                "",
                "broken",
                csv_line("stays"),
                HEADER,
            ],
        ),
        write_text(
            tmp_path / "in/a.csv",
            [csv_line("gone", t1="2021"), csv_line("", t1="2021")],
        ),
    ]
    exit_paths = [
        write_text(tmp_path / "cancel.csv", ["gone,2021-12-31", ","]),
        write_text(tmp_path / "revoke.csv", ["stays,2022"]),
    ]
    output_dir = tmp_path / "out"
    companies_df = load_companies(spark, paths, exit_paths, output_dir)
    assert_same_rows(
        companies_df.select("row_index", "file_name", "id1"),
        [(0, "a.csv", "gone"), (1, "a.csv", None), (2, "b.csv", "stays")],
    )
    assert_same_rows(
        StoredTable(spark, output_dir / "rejected").read(),
        [("b.csv", 4, "broken"), ("b.csv", 6, HEADER)],
    )
    assert_same_rows(
        StoredTable(spark, output_dir / "file_report").read(),
        [("a.csv", 2, 2), ("b.csv", 2, 1)],
    )

    load_companies(spark, paths[:1], [], output_dir)
    assert_same_rows(
        StoredTable(spark, output_dir / "companies").read().select("id1"),
        [("gone",), ("stays",)],
    )


def test_empty_and_hidden_files_are_reported(spark, tmp_path, caplog):
    for name, lines in {
        "a.csv": [csv_line("a")],
        "_b.csv": [csv_line("b")],
        "e.csv": [],
        "_SUCCESS": [],
    }.items():
        write_text(tmp_path / "in/one" / name, lines)
    report_df = load_deliveries(spark, f"{tmp_path}/in", tmp_path / "out")
    expected = [
        ("one/a.csv", False, True, 1),
        ("one/_b.csv", None, False, 0),
        ("one/e.csv", False, True, 0),
    ]
    assert_same_rows(
        report_df.select("file_name", "has_header", "accepted", "loaded_rows"), expected
    )
    assert "one/_b.csv" in caplog.text


def test_split_keeps_first_record_with_header_like_prefix(spark, tmp_path):
    paths = [
        write_text(tmp_path / "in/a", [csv_line("ID1")]),
        write_text(tmp_path / "in/b", [HEADER]),
    ]
    assert_same_rows(
        split_companies(spark, paths, tmp_path / "out").select("row_index", "id1"),
        [(0, "ID1")],
    )


def test_rejects_only_the_delivery_with_mixed_headers(spark, tmp_path, caplog):
    files = {
        "ok/a": [csv_line("a"), "bad"],
        "ok/b": [csv_line("b", t1="2023")],
        "mix/a": [HEADER],
        "mix/b": [csv_line("c")],
    }
    for name, lines in files.items():
        write_text(tmp_path / "in" / name, lines)
    report_df = load_deliveries(spark, tmp_path / "in", tmp_path / "out")
    assert sorted(normalize_rows(report_df)) == [
        ("mix/a", "mix", True, False, 0, 0, None),
        ("mix/b", "mix", False, False, 0, 0, None),
        ("ok/a", "ok", False, True, 1, 1, 2022),
        ("ok/b", "ok", False, True, 1, 0, 2023),
    ]
    deliveries_df = StoredTable(spark, tmp_path / "out/deliveries").read()
    assert_same_rows(
        deliveries_df.select("delivery", "id1"), [("ok", "a"), ("ok", "b")]
    )
    assert [
        record.levelno for record in caplog.records if "mix" in record.getMessage()
    ] == [logging.ERROR]


def test_split_datasets_join_correctly_with_null_and_duplicate_ids(scattered, tmp_path):
    lines = [
        csv_line("same" if n % 2 else "", id2=f"list{n}", s21=str(n)) for n in range(30)
    ]
    joined_df = split_companies(
        scattered, [write_text(tmp_path / "a.csv", lines)], tmp_path / "out"
    )
    expected = [(n, "same" if n % 2 else None, float(n), f"list{n}") for n in range(30)]
    assert_same_rows(joined_df.select("row_index", "id1", "s21", "id2"), expected)
    assert "id2" not in StoredTable(scattered, tmp_path / "out/wide").read().columns
    assert StoredTable(scattered, tmp_path / "out/narrow").read().columns == [
        "row_index",
        "id1",
        "id2",
    ]


def test_bucketed_split_datasets_join_without_shuffle_after_reload(scattered, tmp_path):
    lines = [csv_line(id2=f"list{n}", s21=str(n)) for n in range(30)]
    output_dir = tmp_path / "it's out"
    split_companies(
        scattered, [write_text(tmp_path / "a.csv", lines)], output_dir, buckets=4
    )
    joined_df = join_split_companies(scattered, output_dir).select(
        "row_index", "s21", "id2"
    )
    assert_same_rows(joined_df, [(n, float(n), f"list{n}") for n in range(30)])
    assert "Join" in get_final_plan(joined_df) and "Exchange" not in get_final_plan(
        joined_df
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_final_plan(
        joined_df.where("row_index = 7")
    )
    assert not [
        table
        for table in scattered.catalog.listTables()
        if table.name.startswith("tallymill")
    ]


def test_save_stage_records_metrics(spark, tmp_path):
    companies_df = spark.range(10).selectExpr(
        "id", "1 AS t1", "if(id < 9, double(id), NULL) AS f11"
    )
    stage = indicators.Stage(
        "scores", "rank_scores", ScoreProfile("t1", [ScoreRule("f11", "score", [1, 2])])
    )
    indicators.save_stage(companies_df, stage, "id", StoredTable(spark, tmp_path))
    assert StoredTable(spark, tmp_path).note() == {
        "rows": 10,
        "score filled": 9,
        "score=1": 4,
        "score=2": 5,
    }


def test_indicator_job_resumes_and_recomputes_only_changed_stages(
    spark, tmp_path, monkeypatch
):
    lines = [csv_line(company(n), company((n + 1) % 4), s21=str(n)) for n in range(4)]
    config = {
        "paths": [write_text(tmp_path / "a.csv", lines)],
        "stages": [MEANS_STEP, SCORES_STEP],
    }

    def run_job():
        scored_df = run_indicators(
            spark, IndicatorProfile.from_dict(config), tmp_path / "out"
        )
        return sorted(normalize_rows(scored_df.select("row_index", "s21_avg", "score")))

    def list_committed_stages() -> list[str]:
        return sorted(
            path.parts[-5] for path in tmp_path.glob("out/*/*/companies/*/_COMMITTED")
        )

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="turned 4 rows into 8"
    ):
        patch.setattr(
            indicators,
            "rank_scores",
            lambda df, _: df.union(df).selectExpr("*", "1 AS score"),
        )
        run_job()
    assert list_committed_stages() == ["load", "means"]
    assert run_job() == [(0, 1.0, 500), (1, 2.0, 800), (2, 3.0, 1000), (3, 0.0, 300)]
    assert list_committed_stages() == ["load", "means", "scores"]

    write_text(tmp_path / "a.csv", lines[:2])
    assert run_job() == [(0, 1.0, 1000), (1, None, None)]


@pytest.mark.parametrize(
    ("stages", "complaint"),
    [
        ([SCORES_STEP], "no such columns"),
        ([MEANS_STEP, MEANS_STEP], "stage names must differ"),
        ([MEANS_STEP | {"name": "../up"}], "plain word"),
        ([MEANS_STEP | {"kind": "median"}], "kind must be one of"),
        ([MEANS_STEP | {"function": "median"}], "function must be one of"),
        ([MEANS_STEP | {"outputs": []}], "output name"),
        ([MEANS_STEP | {"outputs": ["f11"]}], "already exist"),
        ([MEANS_STEP | {"values": ["ind"]}], "not numeric"),
        ([MEANS_STEP | {"relations": {"delimiter": ""}}], "delimiter"),
        ([MEANS_STEP | {"typo": 1}], "typo"),
        (
            [SCORES_STEP | {"rules": [{"source": "f11", "output": "x", "labels": []}]}],
            "labels",
        ),
    ],
)
def test_invalid_profile_fails_before_reading_files(spark, tmp_path, stages, complaint):
    with pytest.raises(ValueError, match=complaint):
        run_indicators(
            spark,
            IndicatorProfile.from_dict({"paths": ["missing.csv"], "stages": stages}),
            tmp_path,
        )


def test_compaction_preserves_data_in_balanced_uncompressed_files(
    spark, tmp_path, odd_dir
):
    indexed_df = export.with_validated_row_index(
        read_table(spark, odd_dir, "entity_years"), ["row_id"]
    )
    assert_same_rows(
        export.compact(indexed_df, tmp_path, target_rows=40).drop("file_no"), indexed_df
    )
    file_metadata = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("*/part-*"))
    ]
    assert [metadata.num_rows for metadata in file_metadata] == [39, 38, 39, 38, 38]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"UNCOMPRESSED"}


def test_compaction_by_target_file_size(spark, tmp_path):
    df = spark.range(300_000).selectExpr("id AS row_index", "xxhash64(id) AS noise")
    stored_df = StoredTable(spark, tmp_path / "in").replace(df)
    size_mb = sum(file.stat().st_size for file in tmp_path.glob("in/*/part-*")) / 2**20
    boundaries_df = export.get_file_boundaries(
        export.compact(stored_df, tmp_path / "out", target_mb=1), "row_index"
    )
    assert boundaries_df.count() == math.ceil(size_mb) > 2


def test_export_with_header_and_without_index(scattered, tmp_path):
    df = scattered.range(3).selectExpr("-id AS key", "id / 4 AS x")
    export.export_csv(
        df, f"{tmp_path}/out", ["key"], ["x"], header=True, index=False, decimals=None
    )
    assert read_part_file_lines(tmp_path / "out") == ["x", "0.5", "0.25", "0.0"]


def test_describe_is_exact_except_for_quartiles(spark, data_dir):
    companies = Tables(data_dir).entity_years
    stats_by_column = {
        row.column_name: row
        for row in queries.entity_describe(spark, data_dir).collect()
    }
    assert set(stats_by_column) == set(MEASURES)
    for name, row in stats_by_column.items():
        values = sorted(
            company[name]
            for company in companies
            if is_present(company[name]) and math.isfinite(company[name])
        )
        n = len(values)
        assert row.value_count == n
        if not values:
            assert set(row[2:]) == {None}
        elif values[-1] < 1e100 and values[0] > -1e100:
            assert (row.mean, row.std) == pytest.approx(
                (statistics.mean(values), statistics.stdev(values)), rel=1e-9
            )
        for quantile, actual in (
            {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items() if values else []
        ):
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
            assert (
                values[0]
                == row.min_value
                <= values[min_rank - 1]
                <= actual
                <= values[max_rank - 1]
                <= row.max_value
                == values[-1]
            )


def assert_scores_within_rank_error(rows) -> None:
    """Assert that the scores in ``(group, value, score)`` rows are within the allowed rank error."""
    assert all((score is None) == (not is_present(value)) for _, value, score in rows)
    for group_rows in group_by_key(
        (row for row in rows if is_present(row[1])), lambda row: row[0]
    ).values():
        values, n = sorted(value for _, value, _ in group_rows), len(group_rows)
        scores = sorted({(value, score) for _, value, score in group_rows})
        assert len(scores) == len(set(values))
        assert [score for _, score in scores] == sorted(score for _, score in scores)
        for value, score in scores:
            rank = bisect_left(values, value) + 1
            tolerance = int(0.001 * n + 1)
            allowed_ranks = range(
                max(rank - tolerance, 1), min(rank + tolerance, n) + 1
            )
            assert any(score == 100 * math.ceil(10 * r / n) for r in allowed_ranks)


def test_approximate_scores_on_entity_years(spark, data_dir):
    scores = {
        row.row_id: row.f11_score
        for row in queries.entity_rank_score_approx(spark, data_dir).collect()
    }
    assert_scores_within_rank_error(
        [(row.t1, row.f11, scores[row.row_id]) for row in Tables(data_dir).entity_years]
    )


def test_approximate_scores_with_skewed_groups(spark):
    df = spark.range(0, 120_000, 1, 6).selectExpr(
        "if(id < 900, int(sqrt(2 * id)), -1) AS g", "hash(id) % 30000 AS x"
    )
    assert_scores_within_rank_error(
        normalize_rows(
            approximate_rank_scores(df, ScoreProfile("g", [ScoreRule("x", "score")]))
        )
    )


def test_row_records_round_trip_through_json(spark, data_dir):
    def cast_value(name: str, json_value):
        data_type = COMPANY_FIELDS[name]
        return (
            json_value
            if json_value is None or name not in MEASURES
            else float(np.float32(json_value) if data_type == "float" else json_value)
        )

    records = [
        (row_id, json.loads(text))
        for row_id, text in queries.entity_row_records(spark, data_dir).collect()
    ]
    assert_same_rows(
        [
            (row_id, *(cast_value(name, record[name]) for name in COMPANY_FIELDS))
            for row_id, record in records
        ],
        [
            (
                row.row_id,
                *(
                    row[name] if is_present(row[name]) else None
                    for name in COMPANY_FIELDS
                ),
            )
            for row in Tables(data_dir).entity_years
        ],
    )
