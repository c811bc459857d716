"""Insert, update, upsert and delete as DataFrame transformations.

Write the result with ``StoredTable.replace`` or ``append`` to commit it atomically. Key comparisons follow
SQL semantics: a null key never matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_true, require_columns
from tallymill.operators.joins import lookup
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.sizing import with_size_stats
from tallymill.sources.literals import create_literal_df


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one ``source`` row for each key missing from ``target``, as in an insert that ignores conflicts.

    The target is first semi-joined to the source keys. If there are few keys, it is scanned but not shuffled.
    """
    source = with_size_stats(source.dropDuplicates(list(keys)))
    existing_keys = lookup(
        target.select(*keys), source.select(*keys), keys, "left_semi"
    )
    return lookup(source, existing_keys, keys, "left_anti")


def with_sequential_ids(
    df: DataFrame, target: DataFrame, id_column: str, order: Sequence[str]
) -> DataFrame:
    """Assign sequential IDs to ``df``, sorted by ``order`` and starting after the maximum ID in ``target``."""
    return with_global_row_number(
        df.drop(id_column), order, id_column, start=get_max_id(target, id_column) + 1
    )


def get_max_id(target: DataFrame, id_column: str) -> int:
    return target.agg(F.max(id_column)).first()[0] or 0


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    action: str | None = None,
) -> DataFrame:
    """Update existing keys with the columns in ``changes``, including null values, and insert new keys.

    If a key has multiple changes, the latest by ``order`` is applied; without ``order`` they raise an error.
    ``action`` optionally names a column that records whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    latest_changes, columns = _deduplicate_changes(target, changes, keys, order)
    joined = target.withColumn("_stored", F.lit(True)).join(
        latest_changes, list(keys), "full"
    )
    has_change = F.col("_change").isNotNull()
    updates = {
        name: F.when(has_change, F.col("_change")[name]).otherwise(F.col(name))
        for name in columns
    }
    if action:
        updates[action] = (
            F.when(F.isnull("_stored"), "inserted")
            .when(has_change, "updated")
            .otherwise("kept")
        )
    return joined.withColumns(updates).select(
        *dict.fromkeys([*target.columns, *updates])
    )


def update_from(
    target: DataFrame,
    changes: DataFrame | Sequence[Mapping],
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    clear_unmatched: bool = False,
    matched: str | None = None,
) -> DataFrame:
    """Update columns from another DataFrame or a list of dicts of keys and values, without inserting rows.

    Unmatched rows are left unchanged, as in a joined update. With ``clear_unmatched``, their updated columns are
    set to null, as in an update from a correlated subquery. See `upsert` for ``order``. ``matched`` optionally
    names a boolean column that flags the matched rows.
    """
    if not isinstance(changes, DataFrame):
        names = list(changes[0]) if changes else list(keys)
        rows = [[change[name] for name in names] for change in changes]
        changes = create_literal_df(
            target.sparkSession, rows, target.select(*names).schema.toNullable()
        )
    latest_changes, columns = _deduplicate_changes(target, changes, keys, order)
    has_change = F.col("_change").isNotNull()
    updates = {
        name: F.when(
            has_change | F.lit(clear_unmatched), F.col("_change")[name]
        ).otherwise(F.col(name))
        for name in columns
    }
    if matched:
        updates[matched] = has_change
    return lookup(target, latest_changes, keys).withColumns(updates).drop("_change")


def _deduplicate_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return one row per key with its new values in a ``_change`` struct, along with the struct's field names."""
    order_only_columns = set(order) - set(target.columns)
    columns = [
        name
        for name in changes.columns
        if name not in keys and name not in order_only_columns
    ]
    require_columns(target, [*keys, *columns])
    change = F.struct(
        *(
            F.col(name).cast(target.schema[name].dataType).alias(name)
            for name in columns
        )
    )
    if order:
        selected_change = F.max_by(change, F.struct(*order))
    else:
        message = F.concat(
            F.lit("several changes for the key "), F.to_json(F.struct(*keys))
        )
        selected_change = F.when(F.count("*") == 1, F.first(change)).otherwise(
            F.raise_error(message)
        )
    return changes.groupBy(*keys).agg(selected_change.alias("_change")), columns


def update_where(
    target: DataFrame,
    condition: Column,
    values: Mapping[str, object],
    touched: str | None = None,
) -> DataFrame:
    """Set ``values`` (literals or expressions over the original row) on rows where ``condition`` is true.

    ``touched`` optionally names a boolean column that flags those rows. Flags from earlier updates are preserved.
    """
    require_columns(target, values)
    is_match = is_true(condition)
    updates = {
        name: F.when(
            is_match, F.lit(value).cast(target.schema[name].dataType)
        ).otherwise(F.col(name))
        for name, value in values.items()
    }
    if touched:
        updates[touched] = (
            F.col(touched) | is_match if touched in target.columns else is_match
        )
    return target.withColumns(updates)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it is null are kept."""
    return target.where(~is_true(condition))


def delete_keys(
    target: DataFrame, keys_to_delete: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Remove the rows that match a row of ``keys_to_delete`` on all of its columns. See `lookup` for ``salt_by``."""
    return lookup(
        target,
        keys_to_delete.distinct(),
        keys_to_delete.columns,
        "left_anti",
        salt_by=salt_by,
    )
