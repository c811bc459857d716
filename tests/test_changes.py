import random

import pytest
from pyspark.sql import functions as F

from tallymill.operators.changes import (
    delete_keys,
    delete_where,
    find_rows_to_insert,
    update_from,
    update_where,
    upsert,
)
from tallymill.operators.get_or_create import get_or_create
from tallymill.sources.literals import create_literal_df
from tests.support import assert_same_rows


@pytest.fixture
def target(spark):
    return create_literal_df(
        spark,
        [(1, "a", 10), (2, "b", 20), (3, None, None)],
        "key int, name string, amount int",
    )


def test_upsert_overwrites_only_source_columns_and_is_idempotent(spark, target):
    changes_df = create_literal_df(
        spark,
        [(1, "old", 1), (1, None, 2), (4, "d", 1)],
        "key int, name string, seen int",
    )
    merged_df = upsert(target, changes_df, ["key"], ["seen"])
    assert_same_rows(
        merged_df, [(1, None, 10), (2, "b", 20), (3, None, None), (4, "d", None)]
    )
    assert_same_rows(upsert(merged_df, changes_df, ["key"], ["seen"]), merged_df)


def test_upsert_rejects_duplicate_keys_without_ordering(spark, target):
    changes_df = create_literal_df(spark, [(1, "x"), (1, "y")], "key int, name string")
    with pytest.raises(Exception, match="several changes for the key"):
        upsert(target, changes_df, ["key"]).collect()


def test_insert_skips_existing_keys_and_deduplicates(spark, target):
    source_df = create_literal_df(
        spark, [(1, "x", 0), (5, "e", 50), (5, "e", 50)], target.schema
    )
    assert_same_rows(find_rows_to_insert(target, source_df, ["key"]), [(5, "e", 50)])


def test_update_from_list_keeps_or_clears_unmatched_rows(target):
    changes = [{"key": 2, "amount": 21}, {"key": 9, "amount": 90}]
    assert_same_rows(
        update_from(target, changes, ["key"]),
        [(1, "a", 10), (2, "b", 21), (3, None, None)],
    )
    cleared_df = update_from(target, changes, ["key"], clear_unmatched=True)
    assert_same_rows(cleared_df, [(1, "a", None), (2, "b", 21), (3, None, None)])
    assert_same_rows(update_from(target, [], ["key"]), target)


def test_update_where_evaluates_expressions_against_original_row(target):
    swapped_df = update_where(
        target,
        F.col("amount") > 10,
        {"key": F.col("amount"), "amount": F.col("key")},
        "hit",
    )
    assert_same_rows(
        swapped_df, [(1, "a", 10, False), (20, "b", 2, True), (3, None, None, False)]
    )


def test_delete_ignores_null_conditions_and_keys(spark, target):
    expected = [(2, "b", 20), (3, None, None)]
    assert_same_rows(delete_where(target, F.col("amount") < 15), expected)
    assert_same_rows(
        delete_keys(target, create_literal_df(spark, [["a"], [None]], "name string")),
        expected,
    )


@pytest.mark.parametrize(
    "unique_keys", [[["a"], ["b", "c"]], [["b", "c"], ["a"]], [["b", "c"]]]
)
def test_get_or_create_matches_sequential_processing(spark, unique_keys):
    rng = random.Random(1)
    rows = [{"id": 7, "a": 0, "b": 0, "c": 0}, {"id": 9, "a": 1, "b": 1, "c": 0}]
    target = create_literal_df(
        spark, [row.values() for row in rows], "id bigint, a int, b int, c int"
    )
    values = [None, *range(7)]
    requests = [
        {"n": n, "a": rng.choice(values), "b": rng.choice(values), "c": n % 2}
        for n in range(80)
    ]

    expected = []
    for request in requests:
        non_null_keys = [
            key for key in unique_keys if all(request[name] is not None for name in key)
        ]
        matched_ids = [
            row["id"]
            for key in non_null_keys
            for row in rows
            if all(row[name] == request[name] for name in key)
        ]
        if existing_ids := [row_id for row_id in matched_ids if row_id <= 9]:
            expected.append((request["n"], "by_key", existing_ids[0]))
        elif matched_ids:
            expected.append((request["n"], "reused", matched_ids[0]))
        elif non_null_keys:
            rows.append(
                {"id": rows[-1]["id"] + 1, **{name: request[name] for name in "abc"}}
            )
            expected.append((request["n"], "created", rows[-1]["id"]))
        else:
            expected.append(
                (
                    request["n"],
                    *(("rejected", None) if request["c"] else ("by_fields", 9)),
                )
            )

    requests_df = create_literal_df(
        spark, [request.values() for request in requests], "n int, a int, b int, c int"
    )
    kwargs = {
        "id_column": "id",
        "request_id": "n",
        "unique_keys": unique_keys,
        "fields": ["c"],
    }
    result = get_or_create(target, requests_df, **kwargs)
    assert_same_rows(result.outcomes, expected)
    assert_same_rows(result.created, rows[2:])
    assert get_or_create(
        target.unionByName(result.created), requests_df, **kwargs
    ).created.isEmpty()
