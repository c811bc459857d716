import json

import pytest

from tallymill.plans.index import get_equivalent_sql
from tallymill.plans.stakes import listings, queries
from tallymill.plans.stakes.status import (
    count_stakes,
    compute_status_at_ticks,
    status_messages,
)
from tallymill.sources.catalog import read_table
from tests.brute_force.stakes import status_rows
from tests.support import (
    Tables,
    assert_same_rows,
    group_by_key,
    normalize_rows,
    run_sql,
)


def test_one_ordered_status_message_per_non_empty_chain(scattered, odd_dir):
    ticks = range(1708560007, 1708700000, 25_000)
    status_df = compute_status_at_ticks(
        count_stakes(read_table(scattered, odd_dir, "stakes")), ticks
    )
    rows = [row for tick in ticks for row in status_rows(Tables(odd_dir).stakes, tick)]
    expected = {
        (tick, chain): {
            "stage": groups[0][5],
            "timestamp": tick,
            "chainid": groups[0][4],
            "data": [
                {"name": group[2], "total": group[6], "active": group[7]}
                for group in groups
            ],
        }
        for (tick, chain), groups in group_by_key(rows, lambda row: row[:2]).items()
    }
    assert {
        (tick, chain): json.loads(message)
        for tick, chain, message in status_messages(status_df).collect()
    } == expected


def test_page_records_contain_paginated_rows(spark, data_dir):
    rows = sorted(
        normalize_rows(run_sql(get_equivalent_sql(queries.stake_round_pages), data_dir))
    )
    pages = group_by_key(rows, lambda row: (row[1], row[2], 10, row[4]))
    expected = [
        (*page_key, [(row[0], *row[5:]) for row in items])
        for page_key, items in pages.items()
    ]
    assert_same_rows(queries.stake_page_records(spark, data_dir), expected)


def test_get_round_page_returns_requested_page_and_validates_arguments(spark, odd_dir):
    tables = read_table(spark, odd_dir, "stakes"), read_table(
        spark, odd_dir, "token_registry"
    )
    stake_ids = sorted(
        stake.stake_id for stake in Tables(odd_dir).stakes if stake.round_no == 159
    )
    page = listings.get_round_page(*tables, round_no=159, page=2, size=7).first()
    assert (
        page.page,
        page.size,
        page.total,
        [stake.stake_id for stake in page.data],
    ) == (2, 7, len(stake_ids), stake_ids[7:14])
    for invalid_kwargs in ({"round_no": 19}, {"round_no": 20, "page": 0}):
        with pytest.raises(ValueError, match="at least"):
            listings.get_round_page(*tables, **invalid_kwargs)


@pytest.mark.parametrize(
    ("paged", "whole", "items"),
    [
        (queries.ship_stake_pages, queries.ships_with_stakes, "stake_list"),
        (queries.owner_round_pages, queries.owner_rounds, "ship_ids"),
    ],
)
def test_concatenated_pages_match_unpaginated_result(
    spark, data_dir, paged, whole, items
):
    expected = whole(spark, data_dir).toArrow()
    pages = sorted(
        paged(spark, data_dir).toArrow().to_pylist(), key=lambda page: page["page"]
    )
    rows = []
    for group in group_by_key(
        pages, lambda page: repr({**page, "page": None, "data": None})
    ).values():
        assert [len(page["data"]) for page in group[:-1]] == [100] * (len(group) - 1)
        row = {
            "stake_count": group[0]["total"],
            **group[0],
            items: [item for page in group for item in page["data"]],
        }
        rows.append([row[name] for name in expected.column_names])
    assert_same_rows(rows, expected)
