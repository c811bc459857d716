"""Deep-merge each entity's JSON objects in order: objects merge by key, and any other value overwrites.

Documents are range-partitioned in merge order, so an entity with a long history is split into runs that are
merged by different tasks. Each run reduces to two objects: a mask with a null wherever the run overwrote a
value, and the merged run itself. Merging these two is equivalent to merging the whole run, so only one such
pair per entity and partition has to be shuffled for the final merge.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.arrow import map_rows_with_udf
from tallymill.functions.json_text import parse, parse_json_object, serialize_json

_RUNS_PER_BATCH = 1000


def deep_merge(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Deep-merge the JSON objects in ``column`` per key, returning ``merged`` and the object count ``merged_count``."""
    run_schema = StructType(
        [
            *df.select(*keys).schema,
            *StructType.fromDDL("objects bigint, effect array<string>"),
        ]
    )
    arrow_schema = to_arrow_schema(run_schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _merge_key_runs(
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        while chunk := list(islice(runs, _RUNS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    runs = (
        df.orderBy(*keys, *order_by)
        .select(*keys, column)
        .mapInArrow(merge_partition, run_schema)
    )
    patches = F.flatten(
        F.sort_array(F.collect_list(F.struct("run", "effect")))["effect"]
    )
    entities = (
        runs.withColumn("run", F.spark_partition_id())
        .groupBy(*keys)
        .agg(F.sum("objects").alias("merged_count"), patches.alias("effects"))
    )
    patches_to_merge = F.when(F.array_size("effects") > 1, F.col("effects"))
    merged = F.coalesce(
        map_rows_with_udf(_merge_texts, "string", patches_to_merge), F.get("effects", 0)
    )
    return entities.select(*keys, "merged_count", merged.alias("merged"))


def _merge_key_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each key's run of sorted rows. Only a partition's first run can continue an earlier one and need a mask."""
    for run_index, (key, run) in enumerate(groupby(rows, lambda row: row[:-1])):
        count, mask, merged = 0, {}, {}
        for row in run:
            if (document := parse_json_object(row[-1])) is not None:
                count += 1
                if run_index == 0:
                    _record_replacements(mask, document)
                _merge_documents(merged, document)
        if count:
            yield *key, count, (
                [serialize_json(mask), serialize_json(merged)]
                if mask
                else [serialize_json(merged)]
            )


def _merge_documents(merged: dict, document: dict) -> dict:
    stack = [(merged, document)]
    while stack:
        target, source = stack.pop()
        for key, value in source.items():
            if isinstance(value, dict) and isinstance(target.get(key), dict):
                stack.append((target[key], value))
            else:
                target[key] = value
    return merged


def _record_replacements(mask: dict, document: dict) -> None:
    stack = [(mask, document)]
    while stack:
        current_mask, members = stack.pop()
        for key, value in members.items():
            if not isinstance(value, dict):
                current_mask[key] = None
            elif (child_mask := current_mask.setdefault(key, {})) is not None:
                stack.append((child_mask, value))


def _merge_texts(texts: list[str] | None) -> str | None:
    return (
        None
        if texts is None
        else serialize_json(reduce(_merge_documents, map(parse, texts)))
    )
