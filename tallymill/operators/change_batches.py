"""Apply inserts, updates and deletes to a partitioned table, rewriting only the affected partitions.

A change batch is a table with the key columns, any subset of the other columns, and an ``operation`` for each row:

- ``insert`` adds a row unless its key already exists. Unset columns are null.
- ``update`` overwrites columns of the existing row, even with null, and ignores unknown keys.
- ``upsert`` updates the row if its key exists and inserts it otherwise.
- ``delete`` removes the existing row.

An optional ``changed`` column lists the columns that a row sets. If it is null, the row sets all columns in the batch.

Conditional updates and deletes are also batches. Each batch is applied atomically and returns the IDs of the rewritten
partitions. A batch whose number is not greater than the last applied one is skipped, so redelivery is idempotent.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallymill.functions.columns import all_of, any_of, require_columns
from tallymill.operators.changes import delete_where, update_where
from tallymill.operators.joins import lookup
from tallymill.operators.pruning import prune_by_ranges
from tallymill.operators.sizing import with_size_stats
from tallymill.sources.partitioned_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    collect_partition_ids,
)
from tallymill.sources.scratch import materialize, short_lived_scratch

logger = logging.getLogger(__name__)

OPERATIONS = ("insert", "update", "upsert", "delete")

PartitionIds = set[int | None]


def create_partitioned_table(
    df: DataFrame, path: str, partition_expr: str, keys: Sequence[str]
) -> PartitionedTable:
    """Write ``df`` as batch 0 of a table partitioned by the SQL expression ``partition_expr``, if not yet written."""
    require_columns(df, keys)
    table = PartitionedTable(df.sparkSession, path)
    if not table.exists():
        integer_key = _find_integer_key(df, keys)
        table.create(
            df.schema, partition_expr, keys, ranged=[integer_key] if integer_key else []
        )
    if table.last_batch() < 0:
        df = table.with_part(df)
        _rewrite_partitions(table, collect_partition_ids(df), df, batch=0)
    return table


def apply_batch(
    table: PartitionedTable,
    changes: DataFrame,
    batch: int,
    *,
    order: Sequence[str] = (),
    feed: str = "",
) -> PartitionIds:
    """Apply keyed ``changes``, rewriting the partitions that contain a changed key before or after the batch.

    Changes to the same key are applied in sequence, sorted by the ``order`` columns with nulls first. Duplicate
    changes are applied once. Null keys, unknown operations or columns, and conflicting changes with the same key and
    order raise an error. Sources that number their batches independently must each use their own ``feed``.

    Only the key columns are scanned to locate existing rows. If a key column is an integer, partitions whose
    range for that column contains no changed key are pruned.
    """
    if _was_applied(table, batch, feed):
        return set()
    keys = table.keys()
    empty_df = table.read(()).drop(PARTITION_COLUMN)
    columns = [
        name for name in changes.columns if name not in (*keys, "operation", "changed")
    ]
    columns = [
        name for name in columns if name in empty_df.columns or name not in order
    ]
    require_columns(changes, [*keys, "operation", *order])
    require_columns(empty_df, columns)
    with short_lived_scratch(table.spark):
        events = _prepare_changes(changes, empty_df, keys, columns, order)
        if order:
            events = _changes_since_last_delete(materialize(events, "steps"), keys)
        net_changes = materialize(
            _compute_net_changes(events, keys, columns), "effects"
        )
        changed_keys = net_changes.select(*keys)
        old_partitions = collect_partition_ids(
            lookup(
                _read_candidate_rows(table, changed_keys),
                changed_keys,
                keys,
                "left_semi",
            )
        )
        old_rows = lookup(
            table.read(old_partitions), changed_keys, keys, "left_semi"
        ).drop(PARTITION_COLUMN)
        new_rows = materialize(
            table.with_part(_apply_net_changes(old_rows, net_changes, keys, columns)),
            "changed",
        )
        affected_partitions = old_partitions | collect_partition_ids(new_rows)
        unchanged_rows = lookup(
            table.read(affected_partitions), changed_keys, keys, "left_anti"
        )
        return _rewrite_partitions(
            table,
            affected_partitions,
            unchanged_rows.unionByName(new_rows),
            batch,
            feed,
        )


def update_partitions(
    table: PartitionedTable, condition: Column, values: Mapping[str, object], batch: int
) -> PartitionIds:
    """Apply `update_where`, rewriting the partitions that contain a matching row before or after the update.

    Key columns cannot be updated. To locate matching rows, only the columns in ``condition`` are read, and the
    predicate is pushed down to the scan.
    """
    if immutable_columns := set(values) & {*table.keys(), PARTITION_COLUMN}:
        raise ValueError(f"these columns cannot be set: {sorted(immutable_columns)}")
    if _was_applied(table, batch):
        return set()

    def apply_update(df: DataFrame) -> DataFrame:
        return table.with_part(update_where(df, condition, values))

    old_partitions = collect_partition_ids(table.read().where(condition))
    affected_partitions = old_partitions | collect_partition_ids(
        apply_update(table.read(old_partitions).where(condition))
    )
    return _rewrite_partitions(
        table, affected_partitions, apply_update(table.read(affected_partitions)), batch
    )


def delete_from_partitions(
    table: PartitionedTable, condition: Column, batch: int
) -> PartitionIds:
    """Apply `delete_where`, rewriting the partitions that contain a matching row, found as in `update_partitions`."""
    if _was_applied(table, batch):
        return set()
    affected_partitions = collect_partition_ids(table.read().where(condition))
    return _rewrite_partitions(
        table,
        affected_partitions,
        delete_where(table.read(affected_partitions), condition),
        batch,
    )


def _was_applied(table: PartitionedTable, batch: int, feed: str = "") -> bool:
    if was_applied := batch <= table.last_batch(feed):
        logger.info("batch %d has been applied before", batch)
    return was_applied


def _rewrite_partitions(
    table: PartitionedTable,
    partitions: PartitionIds,
    df: DataFrame,
    batch: int,
    feed: str = "",
) -> PartitionIds:
    """Rewrite each partition as a few files sorted by key. Adaptive execution splits large partitions across tasks."""
    table.replace_parts(
        partitions,
        df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *table.keys()
        ),
        batch,
        feed,
    )
    logger.info("batch %d rewrote %d parts", batch, len(partitions))
    return partitions


def _find_integer_key(df: DataFrame, keys: Sequence[str]) -> str | None:
    return next(
        (key for key in keys if isinstance(df.schema[key].dataType, IntegralType)), None
    )


def _read_candidate_rows(table: PartitionedTable, keys: DataFrame) -> DataFrame:
    """Read a superset of the rows matching ``keys``, pruning partitions by their min/max statistics where possible."""
    if not (integer_key := _find_integer_key(keys, keys.columns)):
        return table.read()
    return prune_by_ranges(
        table,
        integer_key,
        keys.select(keys[integer_key].alias("first"), keys[integer_key].alias("last")),
    )


def _prepare_changes(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return one validated ``_change`` per key and sequence value ``_at``, with ``row`` cast to the target types."""

    def cast_to_target(name: str) -> Column:
        return F.col(name).cast(target.schema[name].dataType).alias(name)

    all_columns = F.lit(list(columns)).cast("array<string>")
    changed = (
        F.coalesce("changed", all_columns)
        if "changed" in changes.columns
        else all_columns
    )
    change = F.struct(
        "operation",
        changed.alias("changed"),
        F.struct(*map(cast_to_target, [*keys, *columns])).alias("row"),
    )
    events = changes.select(
        *map(cast_to_target, keys),
        F.struct(*order or [F.lit(0)]).alias("_at"),
        change.alias("_change"),
    )
    has_conflict = F.min(F.to_json("_change")) < F.max(F.to_json("_change"))
    grouped = events.groupBy(*keys, "_at").agg(
        F.first("_change").alias("_change"), has_conflict.alias("_differ")
    )
    reason = (
        F.when(any_of(map(F.isnull, keys)), "a null key")
        .when(F.col("_differ"), "several different changes")
        .when(
            ~F.coalesce("_change.operation", F.lit("")).isin(*OPERATIONS),
            "an unknown operation",
        )
        .when(
            F.size(F.array_except("_change.changed", all_columns)) > 0,
            "a column that the batch lacks",
        )
    )
    error = F.raise_error(
        F.concat(reason, F.lit(" in the change to "), F.to_json(F.struct(*keys)))
    )
    return grouped.withColumn(
        "_change", F.when(reason.isNull(), F.col("_change")).otherwise(error)
    ).drop("_differ")


def _changes_since_last_delete(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the change events before each key's last delete, since they cannot affect the result."""
    last_deletes = (
        events.where("_change.operation = 'delete'")
        .groupBy(*keys)
        .agg(F.max("_at").alias("_deleted_at"))
    )
    joined = lookup(events, with_size_stats(last_deletes), keys, salt_by="_at")
    return joined.where("_deleted_at IS NULL OR _at >= _deleted_at").drop("_deleted_at")


def _compute_net_changes(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Reduce each key's events to a net change. Aggregation avoids shuffling all events of a hot key to one task.

    ``_deletes`` indicates whether the existing row is deleted. ``_creation`` is the first event that would insert a
    row, and ``_update0``, ``_update1``, etc. are the last events that would overwrite each of the ``columns``.
    """
    operation = F.col("_change.operation")
    sequence = F.col("_at")

    def last_update(name: str) -> Column:
        overwrites = operation.isin("update", "upsert") & F.array_contains(
            "_change.changed", name
        )
        return F.max_by(
            F.struct(sequence, F.col("_change.row")[name].alias("value")),
            F.when(overwrites, sequence),
        )

    return events.groupBy(*keys).agg(
        F.bool_or(operation == "delete").alias("_deletes"),
        F.min_by(
            F.struct(sequence, "_change.*"),
            F.when(operation.isin("insert", "upsert"), sequence),
        ).alias("_creation"),
        *(
            last_update(name).alias(f"_update{index}")
            for index, name in enumerate(columns)
        ),
    )


def _apply_net_changes(
    old_rows: DataFrame,
    net_changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``net_changes`` to ``old_rows`` and return the resulting rows for the changed keys."""
    old, creation = F.col("_old"), F.col("_creation")
    join_condition = all_of(F.col(key) == old[key] for key in keys) & ~F.col("_deletes")
    joined = net_changes.join(
        old_rows.select(F.struct("*").alias("_old")), join_condition, "left"
    )

    def resolve_value(name: str) -> Column:
        if name not in columns:
            return F.col(name) if name in keys else old[name]
        update = F.col(f"_update{columns.index(name)}")
        return (
            F.when(
                old.isNotNull(),
                F.when(update.isNull(), old[name]).otherwise(update["value"]),
            )
            .when(update["_at"] > creation["_at"], update["value"])
            .when(F.array_contains(creation["changed"], name), creation["row"][name])
        )

    remaining = joined.where(old.isNotNull() | creation.isNotNull())
    return remaining.select(
        *(resolve_value(name).alias(name) for name in old_rows.columns)
    )
