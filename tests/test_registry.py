import pytest
from pyspark.sql.types import StructType

from tallymill.plans.registry import queries
from tallymill.plans.registry.checking import Reference, UniqueKey, find_violations
from tallymill.plans.registry.cloning import clone_tables
from tallymill.plans.registry.ships import rank_ships, build_ship_lookup
from tallymill.sources.catalog import TABLES, read_table
from tallymill.sources.constraints import ConstraintError, enforce_rules
from tallymill.sources.stored_table import StoredTable
from tests.support import Tables, assert_same_rows, write_tables


def test_clones_preserve_schema_constraints_and_row_counts(spark, data_dir):
    expected = []
    for name in ("token_registry", "token_transfers", "stakes"):
        rows = getattr(Tables(data_dir), name)
        for position, field in enumerate(
            StructType.fromDDL(TABLES[name].schema), start=1
        ):
            constraint_flags = field.name in TABLES[name].required, position == 1
            counts = len(rows), sum(row[field.name] is not None for row in rows)
            expected.append(
                (
                    f"{name}copy",
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    *constraint_flags,
                    *counts,
                )
            )
    assert_same_rows(queries.table_clone(spark, data_dir), expected)


def test_source_constraint_violation_leaves_clone_empty(spark, tmp_path, given_dir):
    write_tables(
        tmp_path, {"stakes": [{"stake_id": 1}, {"stake_id": 1}]}, like=given_dir
    )
    with pytest.raises(ConstraintError, match="stake_id must be unique"):
        clone_tables(spark, tmp_path, ["stakes"], tmp_path / "out")
    assert StoredTable(spark, tmp_path / "out/stakescopy").read().isEmpty()


def test_rank_ships_binds_parameters_to_prevent_sql_injection(spark, odd_dir):
    ships = [
        row
        for row in Tables(odd_dir).token_registry
        if (row.contract, row.status) == ("ship", "listed")
    ]
    top_ship = max(
        (ship.total_reward * 3, ship.token_id)
        for ship in ships
        if ship.total_reward is not None
    )
    ranked = rank_ships(
        read_table(spark, odd_dir, "token_registry"),
        ["listed", "') OR true --"],
        factor=3,
        limit=1,
    )
    assert_same_rows(ranked.select("new_total", "token_id"), [top_ship])


def test_ship_lookup_deduplicates_registry_entries(spark, tmp_path, given_dir):
    entries = [
        {"registry_id": n, "contract": "ship", "token_id": 7, "ship_name": f"name {n}"}
        for n in (2, 1)
    ]
    write_tables(tmp_path, {"token_registry": entries}, like=given_dir)
    assert_same_rows(
        build_ship_lookup(read_table(spark, tmp_path, "token_registry")),
        [(7, "name 2", None)],
    )


def test_upsert_deduplicates_registry_entries(spark, tmp_path, given_dir):
    entries = [
        {"registry_id": n, "contract": "ship", "token_id": 7, "ship_name": f"name {n}"}
        for n in (2, 1)
    ]
    write_tables(
        tmp_path, {"token_registry": entries, "token_reports": []}, like=given_dir
    )
    assert_same_rows(
        queries.token_upsert(spark, tmp_path).select("token_id", "ship_name"),
        [(7, "name 2")],
    )
    registry = read_table(spark, tmp_path, "token_registry")
    with pytest.raises(ConstraintError, match="contract, token_id must be unique"):
        enforce_rules(registry, registry.schema, [["contract", "token_id"]])


def test_temp_views_are_validated_and_cloned_by_name(spark, tmp_path):
    session = spark.newSession()
    session.sql(
        "VALUES (1, 'a'), (1, 'a'), (2, NULL), (2, NULL), (3, 'A') AS t(id, code)"
    ).createTempView("items")
    session.sql("VALUES ('a'), ('a') AS t(code)").createTempView("codes")
    constraints = [
        UniqueKey("key", "items", ["code", "id"]),
        Reference("known", "items", ["code"], "codes", ["code"]),
    ]
    assert_same_rows(
        find_violations(session, constraints),
        [("key", "items", "a|1", 2), ("known", "items", "A", 1)],
    )
    for constraint, missing_name in [
        (UniqueKey("x", "nothing", ["id"]), "nothing"),
        (UniqueKey("x", "items", ["size"]), "size"),
    ]:
        with pytest.raises(ValueError, match=missing_name):
            find_violations(session, [constraint])
    clone_tables(session, None, ["items"], tmp_path)
    assert_same_rows(
        StoredTable(session, tmp_path / "itemscopy").read(), session.table("items")
    )
