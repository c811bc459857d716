"""Read and write text files as numbered lines, parallelizing each file across tasks.

A file is either a regular file or a *split file*: a directory ``file_name=<name>`` whose part files are
concatenated in name order. `write_lines` produces split files and `read_lines` reads both kinds.
"""

import os
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup
from tallymill.operators.sizing import with_size_stats
from tallymill.sources.filesystem import Location
from tallymill.sources.scratch import materialize

_GLOB_CHARACTERS = frozenset("*?[{")


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read UTF-8 files, directories or globs as ``file_name``, ``line_id`` (1-based) and ``line_text``.

    File names are relative to the deepest common directory of ``paths``. The input is scanned once, in
    parallel splits; ``parse`` may add or replace columns during that scan, but must preserve every row.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("paths must be a non-empty list")
    text_df = spark.read.text(
        [str(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _seq",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    materialized_df = materialize(parse(lines_df) if parse else lines_df, "lines")

    file_window = Window.partitionBy("file_name").orderBy(
        F.length("_path"), "_path", "_split"
    )
    split_offsets_df = (
        materialized_df.groupBy("_path", "_split")
        .agg(F.max("_seq").alias("_last"), F.count("*").alias("_lines"))
        .withColumn(
            "file_name",
            _relative_file_name(F.col("_path"), _common_path_depth(spark, paths)),
        )
        .withColumn("_shift", F.sum("_lines").over(file_window) - F.col("_last"))
        .drop("_last", "_lines")
    )
    joined_df = lookup(
        materialized_df, with_size_stats(split_offsets_df), ["_path", "_split"], "inner"
    )
    data_columns = materialized_df.drop("_path", "_split", "_seq").columns
    return joined_df.select(
        "file_name", F.expr("_seq + _shift AS line_id"), *data_columns
    )


def write_lines(lines_df: DataFrame, path: str, order: str = "line_id") -> None:
    """Write ``line_text``, sorted by ``order``, to one split file per ``file_name`` in the new directory ``path``."""
    lines_df.orderBy("file_name", order).select(
        "file_name", "line_text"
    ).write.partitionBy("file_name").text(path)


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's readers, and therefore `read_lines`, skip the file at this relative path."""
    return any(
        part.startswith(".") or (part.startswith("_") and "=" not in part)
        for part in relative_path.split("/")
    )


def is_part_of_split_file(relative_path: str) -> bool:
    return any(
        part.startswith("file_name=") for part in relative_path.split("/")[-2:-1]
    )


def _common_path_depth(spark: SparkSession, paths: Sequence[str]) -> int:
    common_prefix = os.path.commonprefix(
        [Location(spark, path).parts for path in paths]
    )
    return len(list(takewhile(_GLOB_CHARACTERS.isdisjoint, common_prefix)))


def _relative_file_name(uri: Column, depth: int) -> Column:
    path = _percent_decode(F.regexp_replace(uri, "^[^/]*(//[^/]*)?/", ""))
    split_file_name = _percent_decode(
        F.regexp_extract(path, "(?:^|/)file_name=([^/]+)/[^/]+$", 1)
    )
    relative_path = F.regexp_replace(path, f"^(?:[^/]+/){{0,{depth}}}", "")
    return F.when(split_file_name != "", split_file_name).otherwise(relative_path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
