"""Skew-aware joins that spread hot keys across tasks."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import quoted
from tallymill.operators.sizing import can_broadcast, get_shuffle_partitions

JoinKeys = Sequence[str] | Mapping[str, str]

_MIN_SAMPLED_ROWS = 4
_MIN_PARTITION_COUNT = 100


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return the sample of ``rows`` used to detect hot keys."""
    return rows.sample(0.02, seed=0)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a single value of ``keys`` would fill a shuffle partition. This scans the key columns."""
    return bool(_find_hot_keys(sample_for_skew(rows), keys))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
    salt_by: Column | str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup ``table`` with few rows per key to ``rows``, whose keys may be skewed.

    ``on`` lists the shared join keys, or maps the keys of ``rows`` to those of ``table``. ``how`` is left, inner,
    left_semi or left_anti. The result has the columns of ``rows`` followed by the non-key columns of ``table``.

    Spark broadcasts the table if it is small enough. Otherwise skew is handled in two ways:

    - With ``salt_by``, a column that distinguishes rows sharing a key, hot keys are detected by sampling and salted.
      This costs an extra scan of the keys, so it suits rows read directly from files. For derived rows, apply
      the same transformations to `sample_for_skew` of their input and pass the result as ``sample``.
    - Adaptive query execution splits any remaining skewed partition, but only if both sides come directly from
      a shuffle, which is not true of a table just aggregated by the join key. The join therefore uses
      null-safe equality, which hashes differently from a grouping and forces a separate shuffle of ``table``.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if salt_by is not None and not can_broadcast(table) and not can_broadcast(rows):
        if hot_keys := _find_hot_keys(
            sample_for_skew(rows) if sample is None else sample, list(key_mapping)
        ):
            rows, table = _salt_hot_keys(rows, table, key_mapping, salt_by, hot_keys)
            key_mapping["_salt"] = "_salt"

    aliases = {name: f"_key{index}" for index, name in enumerate(key_mapping.values())}
    table = table.withColumnsRenamed(aliases)
    if not nulls_match:
        table = table.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    condition = " AND ".join(
        f"{quoted(left)} <=> {aliases[right]}" for left, right in key_mapping.items()
    )
    return rows.join(table, F.expr(condition), how).drop("_salt", *aliases.values())


def lookup_exploded(
    exploded_df: DataFrame, table: DataFrame, on: JoinKeys, **salt_options
) -> DataFrame:
    """Run an inner `lookup` on the output of an explode.

    The planner estimates exploded rows at their pre-explode size and might broadcast them. A join hint ensures
    that only ``table`` can be broadcast, and only if it is within the session's broadcast threshold.
    """
    hinted_table = table.hint("broadcast" if can_broadcast(table) else "merge")
    return lookup(exploded_df, hinted_table, on, "inner", **salt_options)


def hashable_row(rows: DataFrame) -> Column:
    """Return a struct of all hashable columns, for use as ``salt_by`` when the rows have no known key."""
    return F.struct(
        *(
            quoted(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def _find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return the hashes of the hot keys in ``sample``, grouped by the number of salts they need.

    A key is hot if it alone fills an average shuffle partition, so hot keys never outnumber partitions.
    Each gets at least four salts per partition that it would fill.
    """
    num_partitions = max(
        get_shuffle_partitions(sample.sparkSession), _MIN_PARTITION_COUNT
    )
    counts = sample.groupBy(F.xxhash64(*keys).alias("hash")).count()
    key_stats = counts.withColumn(
        "filled",
        F.col("count") * num_partitions / counts.select(F.sum("count")).scalar(),
    )
    hot_keys = defaultdict(list)
    for row in key_stats.where(
        f"filled >= 1 AND count >= {_MIN_SAMPLED_ROWS}"
    ).collect():
        hot_keys[4 ** (1 + math.ceil(math.log(row.filled, 4)))].append(row.hash)
    return hot_keys


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key_mapping: Mapping[str, str],
    salt_by: Column | str,
    hot_keys: Mapping[int, list],
) -> tuple[DataFrame, DataFrame]:
    """Spread the rows of each hot key across ``_salt`` values, and replicate its ``table`` rows once per value.

    The join result does not depend on which keys are treated as hot. Salts are hashes rather than random
    numbers, so a retried task sends each row to the same partition.
    """
    cases = (
        f"WHEN _salt IN ({', '.join(f'{key}L' for key in hashes)}) THEN {count}"
        for count, hashes in hot_keys.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    table_keys = (
        F.col(right).try_cast(rows.schema[left].dataType)
        for left, right in key_mapping.items()
    )
    rows, table = rows.withColumn("_salt", F.xxhash64(*key_mapping)), table.withColumn(
        "_salt", F.xxhash64(*table_keys)
    )
    return (
        rows.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts)),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
