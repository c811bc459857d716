import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from tallymill.llm.queries import quality_scores
from tallymill.llm.trees import fit_boosted_trees, fit_tree
from tallymill.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_noisy_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import Tables, assert_same_rows, write_tables

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_circle_dataset(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.random.default_rng(seed).normal(size=(n_rows, 3))
    return points, np.hypot(points[:, 0], points[:, 1]) < 1.2


def test_statistics_match_brute_force(spark):
    texts = generate_noisy_texts(300)
    actual = [
        row.statistics
        for row in sorted(
            compute_document_statistics(documents(spark, enumerate(texts))).collect()
        )
    ]
    expected = np.array([brute_force.text_statistics(text) for text in texts])
    assert expected.any(axis=0).all()
    np.testing.assert_allclose(
        np.array([tuple(row) for row in actual]), expected, rtol=1e-6
    )


def test_boosting_learns_nonlinear_decision_boundary():
    model = fit_boosted_trees(
        *make_circle_dataset(3000, 0),
        trees=40,
        depth=4,
        learning_rate=0.3,
        min_leaf_rows=3,
    )
    points, labels = make_circle_dataset(1000, 1)
    assert ((model.predict(points) > 0) == labels).mean() > 0.96


def test_numpy_and_spark_predictions_match_tree_traversal(spark):
    model = fit_boosted_trees(
        *make_circle_dataset(500, 0),
        trees=3,
        depth=3,
        learning_rate=0.3,
        min_leaf_rows=40,
    )

    def traverse_tree(point: np.ndarray, node: int) -> float:
        while model.left[node] != node:
            node = model.left[node] + (
                point[model.feature[node]] > model.threshold[node]
            )
        return model.value[node]

    points, _ = make_circle_dataset(50, 1)
    expected = [
        model.bias + sum(traverse_tree(point, root) for root in model.roots)
        for point in points
    ]
    points_df = create_literal_df(
        spark, points.tolist(), "x double, y double, z double"
    )
    assert model.predict(points) == pytest.approx(expected)
    spark_predictions = points_df.select(
        model.as_column([F.col(name) for name in "xyz"])
    ).collect()
    assert [row[0] for row in spark_predictions] == pytest.approx(expected)


def test_tree_predicts_leaf_mean_for_tied_features():
    features = np.array([[0.0, 5], [0, 5], [1, 5], [1, 5]])
    labels = np.array([0, 1, 1, 1])
    assert fit_tree(features, labels, depth=5).predict(features) == pytest.approx(
        [0.5, 0.5, 1, 1]
    )


def test_model_trained_on_bounded_sample_scores_edge_cases(scattered):
    texts = [
        generate_prose(doc_id, 40).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(60)
    ]
    edge_cases = [
        (60, None),
        (61, ""),
        (None, generate_prose("a", 300_000)),
        *[(62, "### ".join(generate_prose("b", 99).split()))] * 2,
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 1),
    ]
    stats_df = compute_document_statistics(
        with_conflicting_columns(documents(scattered, [*enumerate(texts), *edge_cases]))
    )
    model = fit_quality_model(
        stats_df, documents(scattered, labels, LABELS_SCHEMA), max_rows=30
    )
    rows = score_quality(stats_df, model).collect()
    scores = dict(rows)
    assert len(rows) == 65 and 0 <= scores[60] == scores[61] <= 1
    assert scores[None] > 0.5 > scores[62]
    assert [scores[doc_id] > 0.5 for doc_id in range(60)] == [
        bool(doc_id % 2) for doc_id in range(60)
    ]


def test_handles_empty_labels_and_empty_input(spark):
    for rows, expected in ([(1, "a")], [(1, 0.5)]), ([], []):
        stats_df = compute_document_statistics(documents(spark, rows))
        model = fit_quality_model(stats_df, documents(spark, [], LABELS_SCHEMA))
        assert_same_rows(score_quality(stats_df, model), expected)


def test_predicts_held_out_labels_without_leakage(spark, given_dir, tmp_path):
    labels = Tables(given_dir).labels
    held_out = {
        label.doc_id: label.quality
        for label in labels
        if zlib.crc32(b"%d" % label.doc_id) % 5 == 0
    }
    result = quality_scores(spark, given_dir).toArrow()
    held_out_rows = [row for row in result.to_pylist() if row["doc_id"] in held_out]
    assert all(row["held_out"] for row in held_out_rows)
    assert sum(
        row["predicted"] == held_out[row["doc_id"]] for row in held_out_rows
    ) >= 0.97 * len(held_out)

    flipped_labels = [
        {**label, "quality": label.quality ^ (label.doc_id in held_out)}
        for label in labels
    ]
    write_tables(tmp_path, {"labels": flipped_labels}, like=given_dir)
    pq.write_table(
        pq.read_table(f"{given_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), result)
