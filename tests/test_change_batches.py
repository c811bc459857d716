import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.operators.change_batches import (
    OPERATIONS,
    apply_batch,
    delete_from_partitions,
    create_partitioned_table,
    update_partitions,
)
from tallymill.sources.filesystem import Location
from tallymill.sources.literals import create_literal_df
from tallymill.sources.partitioned_table import PartitionedTable
from tallymill.streaming.changes import ChangeFeed
from tallymill.streaming.runner import read_parquet_stream
from tests.support import assert_same_rows, parquet_file_mtimes, plan_of, written_frames

SCHEMA = "id int, day int, note string"
CHANGES_SCHEMA = f"{SCHEMA}, operation string, changed array<string>"
SEQUENCED_CHANGES_SCHEMA = f"{CHANGES_SCHEMA}, step int"
ROWS = [
    (number, None if number % 13 == 0 else number - 20, "old") for number in range(100)
]


def part_of(row: tuple) -> int | None:
    return None if row[1] is None else row[1] // 10


def apply_reference_changes(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    for key, day, note, operation, changed in changes:
        update_cols = ["day", "note"] if changed is None else changed
        existing_rows = [row for row in rows if row[0] == key]
        if (
            operation == "insert"
            and existing_rows
            or operation == "update"
            and not existing_rows
        ):
            continue
        rows = [row for row in rows if row[0] != key]
        for _, old_day, old_note in (
            [] if operation == "delete" else existing_rows or [(key, None, None)]
        ):
            rows.append(
                (
                    key,
                    day if "day" in update_cols else old_day,
                    note if "note" in update_cols else old_note,
                )
            )
    return rows


def generate_random_changes(rng: random.Random, count: int) -> list[tuple]:
    """Generate changes to a small set of existing and new keys, with about a third on a single hot key."""
    keys = [7 if rng.random() < 1 / 3 else rng.randrange(60, 140) for _ in range(count)]
    choices = (
        [None, 25, 300],
        [None, "new", "newer"],
        OPERATIONS,
        [None, [], ["day"], ["note"]],
    )
    return [(key, *map(rng.choice, choices)) for key in keys]


def make_sequenced_changes(spark, changes: list[tuple]):
    """Build an out-of-order DataFrame of changes with some duplicates, sequenced by ``step`` (null for the first)."""
    rows = [(*change, step or None) for step, change in enumerate(changes)]
    return create_literal_df(spark, rows[::-1] + rows[::4], SEQUENCED_CHANGES_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return create_partitioned_table(
        create_literal_df(spark, ROWS, SCHEMA), tmp_path, "floor(day / 10)", ["id"]
    )


@pytest.fixture
def apply(spark, table):
    return lambda changes, batch_id: apply_batch(
        table, create_literal_df(spark, changes, CHANGES_SCHEMA), batch_id
    )


def test_batches_match_full_rewrite_and_preserve_unaffected_files(
    scattered, table, apply, tmp_path
):
    rng, rows = random.Random(0), ROWS
    for batch_id, keys in enumerate(
        [range(40, 50), range(95, 125), range(0, 130, 3)], 1
    ):
        changes = [
            (
                key,
                rng.choice([None, 25, 300]),
                rng.choice([None, "new"]),
                rng.choice(OPERATIONS),
                changed,
            )
            for key, changed in zip(
                keys, rng.choices([None, [], ["day"], ["note"]], k=len(keys))
            )
        ]
        mtimes, active_files, expected = (
            parquet_file_mtimes(tmp_path),
            set(table.read().inputFiles()),
            apply_reference_changes(rows, changes),
        )
        affected_partitions = {
            part_of(row) for row in rows + expected if row[0] in keys
        }
        assert apply(changes + changes[:2], batch_id) == affected_partitions
        rows = expected
        assert_same_rows(
            PartitionedTable(scattered, tmp_path).read(),
            [(*row, part_of(row)) for row in rows],
        )
        assert (
            set(table.read(set(map(part_of, rows)) - affected_partitions).inputFiles())
            <= active_files
        )
        assert mtimes.items() <= parquet_file_mtimes(tmp_path).items()


def test_emptied_partition_is_dropped_and_listed_as_superseded(table, apply):
    assert apply(
        [
            (row[0], None, None, "delete", None)
            for row in ROWS
            if part_of(row) in (None, 3)
        ],
        1,
    ) == {None, 3}
    assert {partition.part_no for partition in table.parts().collect()} == set(
        map(part_of, ROWS)
    ) - {None, 3}
    assert [Path(path).name for path in table.superseded()] == [
        "part_no=3",
        "part_no=__HIVE_DEFAULT_PARTITION__",
    ]


def test_cleanup_removes_only_own_fully_superseded_writes_past_retention(
    spark, table, tmp_path
):
    reopened_table = PartitionedTable(spark, tmp_path)
    for batch_id, days in enumerate([(1, 11), (2,), (3,), (4,)], 1):
        delete_from_partitions(reopened_table, F.col("day").isin(*days), batch_id)
        reopened_table.remove_own_superseded(keep_writes=1)
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == [
        "0",
        "1",
        "2",
        "4",
        "5",
    ]
    assert table.read().count() == len(ROWS) - 5
    delete_from_partitions(reopened_table, F.lit(True), 5)
    reopened_table.remove_own_superseded(keep_writes=0)
    assert (
        sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "1", "6"]
        and table.read().isEmpty()
    )


def test_replaying_batch_is_idempotent(table, apply):
    changes = [
        (1, 55, "moved", "update", None),
        (200, 5, "new", "insert", None),
        (2, None, None, "delete", None),
    ]
    assert (
        apply(changes, 1)
        and not apply(changes, 1)
        and apply(changes, 2)
        and not apply([], 3)
    )
    assert_same_rows(
        table.read().drop("part_no"), apply_reference_changes(ROWS, changes)
    )


def test_failure_before_commit_leaves_table_unchanged(table, apply, monkeypatch):
    def fail_on_commit_marker(location, text=""):
        if str(location).endswith("_COMMITTED"):
            raise InterruptedError
        original_create(location, text)

    original_create = Location.create
    changes = [(1, 55, "moved", "update", None)]
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Location, "create", fail_on_commit_marker)
        apply(changes, 1)
    assert_same_rows(table.read().drop("part_no"), ROWS)
    apply(changes, 1)
    assert_same_rows(
        table.read().drop("part_no"), apply_reference_changes(ROWS, changes)
    )


def test_invalid_batches_are_rejected_atomically(table, apply):
    invalid_changes = {
        "a null key": (None, 1, "x", "insert", None),
        "several different changes": (1, 56, "moved", "update", None),
        "an unknown operation": (2, 1, "x", None, None),
        "a column that the batch lacks": (2, 1, "x", "update", ["colour"]),
    }
    for message, change in invalid_changes.items():
        with pytest.raises(Exception, match=message):
            apply([(1, 55, "moved", "update", None), change], 1)
    assert table.last_batch() == 0


def test_replace_parts_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(
            {1},
            table.with_part(create_literal_df(spark, [(500, 25, "stray")], SCHEMA)),
            1,
        )
    assert table.read().count() == len(ROWS)


def test_batch_prunes_partitions_by_key_range(table, apply, tmp_path):
    for file in tmp_path.glob("*/part_no=[0-5]/*.parquet"):
        file.write_bytes(b"damaged for the test")
    assert apply(
        [(1, -20, "first", "update", None), (99, None, None, "delete", None)], 1
    ) == {-2, 7}


def test_ordered_changes_are_applied_sequentially(scattered, tmp_path):
    rng, rows = random.Random(1), ROWS + [(key, 3, "twin") for key in range(60, 80)]
    table = create_partitioned_table(
        create_literal_df(scattered, rows, SCHEMA), tmp_path, "floor(day / 10)", ["id"]
    )
    for batch_id, count in enumerate([200, 900], 1):
        changes = generate_random_changes(rng, count)
        with written_frames() as dfs_by_thread:
            apply_batch(
                table,
                make_sequenced_changes(scattered, changes),
                batch_id,
                order=["step"],
            )
        rows = apply_reference_changes(rows, changes)
        assert_same_rows(table.read(), [(*row, part_of(row)) for row in rows])
    [written_dfs] = dfs_by_thread.values()
    plans = "".join(map(plan_of, written_dfs))
    assert (
        "partial_max_by" in plans
        and "Window" not in plans
        and "collect_list" not in plans
    )


def test_conflicting_changes_with_same_sequence_are_rejected(spark, table):
    tied_df = create_literal_df(
        spark,
        [(1, day, "x", "update", None, 5) for day in (1, 2)],
        SEQUENCED_CHANGES_SCHEMA,
    )
    with pytest.raises(Exception, match="several different changes"):
        apply_batch(table, tied_df, 1, order=["step"])


def test_supports_string_keys_and_ordering_by_table_column(spark, tmp_path):
    initial_df = create_literal_df(spark, [("a", 1), ("b", 1)], "name string, day int")
    table = create_partitioned_table(initial_df, tmp_path, "day", ["name"])
    changes = [
        ("a", 9, "update"),
        ("a", 4, "update"),
        ("b", 2, "delete"),
        ("c", 3, "update"),
        ("c", 2, "insert"),
    ]
    changes = create_literal_df(
        spark, changes, "name string, day int, operation string"
    )
    assert apply_batch(table, changes, 1, order=["day"]) == {1, 3, 9}
    assert apply_batch(
        table, changes.selectExpr("'c' AS name", "'delete' AS operation"), 2
    ) == {3}
    assert_same_rows(table.read(), [("a", 9, 9)])


def test_conditional_update_and_delete_rewrite_only_affected_partitions(
    scattered, table
):
    day = F.col("day")
    unaffected_files = set(table.read({-2, -1, 0, 6, 7}).inputFiles())
    assert update_partitions(
        table, day.between(18, 21), {"day": day + 30, "note": F.hex(day)}, 1
    ) == {1, 2, 4, 5}
    assert delete_from_partitions(table, (day >= 30) & (day < 42), 2) == {3, 4}
    assert update_partitions(table, day == 10, {"day": None}, 3) == {1, None}
    assert not update_partitions(
        table, F.lit(True), {"note": "again"}, 3
    ) and not delete_from_partitions(table, F.lit(True), 2)
    assert not delete_from_partitions(table, day > 1000, 4)

    rows = [
        (
            (key, old_day + 30, f"{old_day:X}")
            if old_day in range(18, 22)
            else (key, old_day, note)
        )
        for key, old_day, note in ROWS
    ]
    rows = [
        (key, None if old_day == 10 else old_day, note)
        for key, old_day, note in rows
        if old_day not in range(30, 42)
    ]
    assert_same_rows(table.read(), [(*row, part_of(row)) for row in rows])
    assert unaffected_files < set(table.read().inputFiles())


def test_failed_update_leaves_table_unchanged(table):
    with pytest.raises(ValueError, match="cannot be set"):
        update_partitions(table, F.lit(True), {"id": 1}, 1)
    with pytest.raises(Exception, match="out of ink"):
        update_partitions(
            table,
            F.lit(True),
            {"note": F.when(F.col("id") == 99, F.raise_error("out of ink"))},
            1,
        )
    assert_same_rows(table.read().drop("part_no"), ROWS)
    assert update_partitions(table, F.col("id") == 99, {"note": "new"}, 1) == {7}


def test_change_feed_is_exactly_once_across_restarts_and_interleaved_batches(
    spark, table, apply, tmp_path
):
    rng = random.Random(2)
    rows = ROWS
    input_dir = f"{tmp_path}/inbox"

    class FailingFeed(ChangeFeed):
        def _apply(self, changes, batch_id):
            super()._apply(changes, batch_id)
            raise InterruptedError("stopped before the stream saved its progress")

    def run_feed(feed_cls: type[ChangeFeed], changes: list[tuple]) -> None:
        make_sequenced_changes(spark, changes).write.parquet(input_dir, mode="append")
        stream_df = read_parquet_stream(
            spark, input_dir, make_sequenced_changes(spark, []).schema
        )
        feed_cls(table, f"{tmp_path}/feed", ["step"]).start(
            stream_df
        ).awaitTermination()

    first_batch = generate_random_changes(rng, 150)
    second_batch = generate_random_changes(rng, 30)
    manual_batch = [(key, 1, "by hand", "upsert", None) for key in range(60, 140)]
    with pytest.raises(Exception, match="stopped before"):
        run_feed(FailingFeed, first_batch)
    assert apply(manual_batch, 5)
    run_feed(ChangeFeed, second_batch)
    assert_same_rows(
        table.read().drop("part_no"),
        apply_reference_changes(rows, first_batch + manual_batch + second_batch),
    )
