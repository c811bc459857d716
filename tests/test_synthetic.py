import json
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tallymill.functions.invented import Draws
from tallymill.plans.synthetic import queries
from tallymill.plans.synthetic.grids import extend_grid
from tallymill.plans.synthetic.related import (
    ForeignKey,
    ManyToMany,
    Model,
    generate_models,
    with_random_parents,
)
from tallymill.plans.synthetic.rows import populate_employees, populate_table
from tallymill.sources.constraints import ConstrainedTable, with_constraints
from tallymill.sources.literals import create_literal_df
from tallymill.sources.stored_table import StoredTable
from tests.support import (
    Tables,
    assert_same_rows,
    group_by_key,
    normalize_rows,
    write_tables,
)


def required(schema_ddl: str) -> StructType:
    schema = StructType.fromDDL(schema_ddl)
    return with_constraints(schema, required=schema.names)


def test_generates_ten_employees_per_customer(spark, data_dir):
    employees = queries.employee_bulk_generate(spark, data_dir).toArrow().to_pydict()
    expected_count = 10 * len(Tables(data_dir).customer)
    assert sorted(employees["id"]) == list(range(1, expected_count + 1))
    assert (
        len(
            {
                phone
                for phone in employees["phone"]
                if re.fullmatch("1[0-9]{10}", str(phone))
            }
        )
        == expected_count
    )
    for name in ("name", "company", "city"):
        assert all(employees[name]) and (
            expected_count < 1000 or len(set(employees[name])) >= 20
        )


def test_appended_employees_continue_id_sequence(spark, tmp_path):
    incremental_df = populate_employees(spark, tmp_path / "a", 3, seed=1).union(
        populate_employees(spark, tmp_path / "a", 2, seed=1)
    )
    assert_same_rows(
        incremental_df, populate_employees(spark, tmp_path / "b", 5, seed=1)
    )


def test_generated_accounts_conform_to_schema(spark, data_dir):
    registry = Tables(data_dir).token_registry
    columns = queries.schema_rows_generate(spark, data_dir).toArrow().to_pydict()
    assert sorted(columns["id"]) == list(range(1, len(registry) + 1))
    for name, pattern in {
        "email": r"\w+@example\.(com|net|org)",
        "username": r"\w+",
        "phone": "[0-9]+",
    }.items():
        assert len(
            {text for text in columns[name] if re.fullmatch(pattern, text)}
        ) == len(registry)
    today = queries.REFERENCE_DATE
    day = timedelta(days=1)
    ranges = {
        "quantity": (0, 10),
        "price": (0, 10),
        "ratio": (0, 0.2),
        "enabled": (False, True),
    }
    for name, (low, high) in (
        ranges | {"start_at": (today - day, today), "end_at": (today, today + day)}
    ).items():
        assert all(low <= value <= high for value in columns[name])
        assert (
            len(registry) < 400
            or max(columns[name]) - min(columns[name]) > (high - low) * 0.95
        )
    assert set(columns["status"]) == {row.status for row in registry} - {None}
    assert all(
        row == ("{}", [], None)
        for row in zip(columns["attrs"], columns["books"], columns["nickname"])
    )


def test_generated_values_respect_metadata_and_overrides(spark, tmp_path):
    schema = with_constraints(
        required(
            "id int, code string, share decimal(2,2), day date, a int, b int, c int"
        ),
        unique=["code"],
    )
    schema.add("kinds", ArrayType(StringType()), metadata={"choices": ["open"]}).add(
        "data", "string", False, {"json": True}
    )
    overrides = {"a": 7, "b": F.col("id") * 2, "c": lambda rng: rng.integer(5, 5)}
    rows = populate_table(
        ConstrainedTable(spark, tmp_path, schema),
        300,
        overrides=overrides,
        today=queries.REFERENCE_DATE,
    ).collect()
    assert len({row.code for row in rows}) == 300
    assert all(
        0 <= row.share < 1
        and row[3:] == (date(2024, 4, 30), 7, row.id * 2, 5, ["open"], "{}")
        for row in rows
    )


def test_generated_warnings_inherit_columns_from_existing_stakes(spark, data_dir):
    tables = Tables(data_dir)
    ships = {
        row.token_id: (row.owner_address, row.ship_name)
        for row in tables.token_registry
        if row.contract == "ship"
    }
    parents = {
        (row.stake_id, row.ship_id, row.round_no, *ships[row.ship_id])
        for row in tables.stakes
        if row.ship_id in ships
    }
    warnings = normalize_rows(queries.related_rows_generate(spark, data_dir))
    assert sorted(row[0] for row in warnings) == list(range(1, 4 * len(parents) + 1))
    sampled_parents = {row[1:] for row in warnings}
    assert sampled_parents <= parents and len(sampled_parents) >= 0.95 * len(parents)


def test_parent_sampling_is_uniform_regardless_of_ids_and_partitioning(scattered):
    parents_df = create_literal_df(
        scattered, [[1], [2], [10**12], [-5]], "parent bigint"
    )
    first_df, second_df = (
        with_random_parents(
            scattered.range(0, 8000, 1, n), parents_df.repartition(n), Draws(1, "id")
        )
        for n in (1, 3)
    )
    assert_same_rows(first_df, second_df)
    assert all(
        1850 < count < 2150
        for count in Counter(parent for _, parent in normalize_rows(first_df)).values()
    )


def test_hourly_grid_extends_each_series_to_current_time(spark, data_dir):
    now = datetime(2024, 2, 1)
    hour = timedelta(hours=1)
    expected = []
    for user_id, events in group_by_key(
        Tables(data_dir).events, lambda event: event.user_id
    ).items():
        last_ts = max(
            (event.ts for event in events if event.ts), default=now - 361 * hour
        )
        timestamps = (
            now - offset * hour for offset in range(-((last_ts - now) // hour))
        )
        expected += [
            (user_id, ts.date(), ts.hour) for ts in timestamps if user_id is not None
        ]
    grid = normalize_rows(queries.hourly_grid_extend(spark, data_dir))
    assert_same_rows([row[:3] for row in grid], expected)
    assert all(0 <= row[3] <= 50 for row in grid)


def test_daily_grid_appends_only_missing_days(spark, tmp_path):
    events_df = create_literal_df(
        spark,
        [("a", datetime(2024, 1, 1, 23, tzinfo=UTC))],
        "name string, time timestamp",
    )
    grid = StoredTable(spark, tmp_path)
    run_times = [datetime(2024, 1, day, 5, tzinfo=UTC) for day in (3, 3, 4)]
    assert [
        extend_grid(grid, events_df, "name", "time", now, step="day").count()
        for now in run_times
    ] == [2, 0, 1]
    assert_same_rows(
        grid.read().drop("success"), [("a", date(2024, 1, day), 0) for day in (2, 3, 4)]
    )


def test_models_create_missing_parents_and_inherit_columns_transitively(
    spark, tmp_path
):
    models = [
        Model(
            "task",
            required("id int, project int, org string"),
            40,
            [ForeignKey("project", {"project": "id", "org": "org"})],
        ),
        Model(
            "project",
            required("id int, org string"),
            3,
            [ForeignKey("org", {"org": "company"})],
        ),
        Model("org", required("id int, company string")),
    ]
    links = [
        ManyToMany("shared", "task", "project", per_row=2),
        ManyToMany("owners", "project", "org", per_row=5),
    ]
    tables = {
        name: normalize_rows(df)
        for name, df in generate_models(spark, models, tmp_path, links).items()
    }
    [(_, company)] = tables["org"]
    assert (
        {row[1:] for row in tables["task"]}
        == set(tables["project"])
        == {(n, company) for n in (1, 2, 3)}
    )
    assert Counter(task for task, _ in set(tables["shared"])) == dict.fromkeys(
        range(1, 41), 2
    )
    assert sorted(tables["owners"]) == [(1, 1), (2, 1), (3, 1)]


def test_required_self_reference_raises_cycle_error(spark, tmp_path):
    with pytest.raises(ValueError, match="cycle"):
        generate_models(
            spark,
            [
                Model(
                    "a", required("id int, up int"), 1, [ForeignKey("a", {"up": "id"})]
                )
            ],
            tmp_path,
        )


def validate_transfer_chains(transfers: list[dict]) -> dict:
    """Return each token's transfers in block order, asserting an unbroken ownership chain from the mint."""
    sorted_transfers = sorted(transfers, key=lambda row: row["block_number"])
    chains = group_by_key(
        sorted_transfers, lambda row: (row["contract"], row["token_id"])
    )
    for chain in chains.values():
        assert [row["from_address"] for row in chain] == [
            "0x" + "00" * 20,
            *(row["to_address"] for row in chain[:-1]),
        ]
        assert len({row["block_number"] for row in chain}) == len(chain)
    return chains


def test_generated_transfer_histories_have_valid_self_references(spark, data_dir):
    registry = Tables(data_dir).token_registry
    rows = queries.transfer_history_generate(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["transfer_id"] for row in rows) == list(
        range(1, 4 * len(registry) + 1)
    )
    chains = validate_transfer_chains(rows)
    assert Counter(contract for contract, _ in chains) == Counter(
        row.contract for row in registry
    )
    assert chains.keys().isdisjoint((row.contract, row.token_id) for row in registry)
    for chain in chains.values():
        assert [row["previous_id"] for row in chain] == [
            None,
            *(row["transfer_id"] for row in chain[:3]),
        ]
    owners = {row.owner_address.lower() for row in registry if row.owner_address} - {
        "0x" + "00" * 20
    }
    assert all(
        row["to_address"] in owners and row["replaced_by_id"] is None for row in rows
    )


def test_transfer_histories_fall_back_to_most_active_wallet_without_known_owners(
    spark, tmp_path, given_dir
):
    write_tables(
        tmp_path,
        {"token_registry": [{"registry_id": 1, "contract": "hull", "token_id": 5}]},
        like=given_dir,
    )
    df = queries.transfer_history_generate(spark, tmp_path, per_token=2).select(
        "token_id", "to_address"
    )
    assert_same_rows(df, [(6, "0x" + "c1" * 20)] * 2)


def test_generated_ledger_rows_are_consistent_with_existing_rows(spark, data_dir):
    existing = Tables(data_dir)
    generated = group_by_key(
        queries.model_graph_generate(spark, data_dir).collect(),
        lambda row: row.table_name,
    )

    def get_new_rows(name: str) -> list[dict]:
        return [json.loads(row.record) for row in generated.get(name, [])]

    for name, id_column, num_added in [
        ("token_registry", "registry_id", len(existing.token_registry)),
        ("token_transfers", "transfer_id", 3 * len(existing.token_registry)),
        ("stakes", "stake_id", len(existing.stakes)),
    ]:
        assert (
            len(
                {row[id_column] for row in getattr(existing, name) + get_new_rows(name)}
            )
            == len(getattr(existing, name)) + num_added
        )
    tokens = {
        (row["contract"], row["token_id"]): row
        for row in existing.token_registry + get_new_rows("token_registry")
    }
    assert len(tokens) == 2 * len(existing.token_registry)
    latest_owners = {
        token: chain[-1]["to_address"]
        for token, chain in validate_transfer_chains(
            get_new_rows("token_transfers")
        ).items()
    }
    assert latest_owners == {
        (row["contract"], row["token_id"]): row["owner_address"]
        for row in get_new_rows("token_registry")
    }
    periods = {
        (row["round_no"], row["start_time"], row["end_time"])
        for row in get_new_rows("stakes")
    }
    assert len(
        {round_no for round_no, _, _ in periods}
        - {row.round_no for row in existing.stakes}
    ) == len(periods)
    assert all(
        tokens["ship", row["ship_id"]]["ship_class"] == row.get("class_field")
        for row in get_new_rows("stakes")
    )
    ship_registry_ids = {
        row["registry_id"]
        for (contract, _), row in tokens.items()
        if contract == "ship"
    }
    escorts = {
        (row["left_id"], row["right_id"])
        for row in get_new_rows("stake_escorts")
        if row["right_id"] in ship_registry_ids
    }
    assert Counter(stake_id for stake_id, _ in escorts) == {
        row["stake_id"]: 2 for row in get_new_rows("stakes")
    }
