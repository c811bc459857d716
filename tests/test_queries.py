"""Check each exact-result query against its SQL or brute-force reference on the provided, edge-case and empty data."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallymill.plans.index import discover_queries, get_equivalent_sql
from tests.brute_force import documents, entities, ledger, network, stakes, text
from tests.support import (
    FORCE_SHUFFLE_CONFIG,
    Tables,
    assert_same_rows,
    plan_of,
    run_sql,
    session_settings,
    written_frames,
)

QUERIES = discover_queries()
SQL = {
    name: sql for name, query in QUERIES.items() if (sql := get_equivalent_sql(query))
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (documents, entities, ledger, network, stakes, text)
    for name in QUERIES
    if hasattr(module, name)
}
UNSCALABLE_NODES = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def runs(request, spark):
    """Return the data directory and a future per query. Queries run concurrently, as each mostly waits on Spark."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")

    def run_query(name: str) -> pa.Table:
        result = QUERIES[name](spark, data_dir)
        arrow_table = result.toArrow()
        plans = "".join(map(plan_of, [result, *written.pop(threading.get_ident(), [])]))
        assert not [node for node in UNSCALABLE_NODES if node in plans]
        return arrow_table

    settings = FORCE_SHUFFLE_CONFIG if request.param == "odd" else {}
    with session_settings(
        spark, settings
    ), written_frames() as written, ThreadPoolExecutor(4) as pool:
        return data_dir, {
            name: pool.submit(run_query, name) for name in [*SQL, *BRUTE_FORCE]
        }


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql(runs, name):
    data_dir, futures = runs
    result = futures[name].result()
    expected = run_sql(SQL[name], data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(runs, name):
    data_dir, futures = runs
    assert_same_rows(futures[name].result(), BRUTE_FORCE[name](Tables(data_dir)))
