"""Helpers for building small test tables and comparing results."""

import math
import threading
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

# Disable auto-broadcast joins and partition coalescing, and use a non-UTC time zone with a half-hour offset.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def session_settings(spark, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_tables(folder: Path, tables: Mapping[str, list[dict]], like: str) -> str:
    """Write Parquet tables using the schemas of those in the ``like`` directory. Missing columns are null."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_text(path: Path, lines: Iterable[str], end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def read_part_file_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def parquet_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


class Record(dict):
    __getattr__ = dict.__getitem__


class Tables:
    """Lazily load a directory's Parquet tables as lists of records, e.g. ``tables.stakes[0].ship_id``."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list[Record]:
        rows = [
            Record(row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    def lines(self, kind: str) -> list[Record]:
        return sorted(
            (line for line in self.list_lines if line.list_kind == kind),
            key=lambda line: line.line_id,
        )


def group_by_key(items: Iterable, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def run_sql(sql: str, folder: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(folder).glob("*.parquet"):
        if file.stem in sql:
            # Load through Arrow, since DuckDB would otherwise rely on Parquet statistics, which exclude NaN.
            connection.register(file.stem, pq.read_table(file))
    return connection.sql(sql).arrow().read_all()


def normalize_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to nested tuples for comparison across engines. Timestamp columns become epoch microseconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
            for column in result
        )
        result = zip(*(column.to_pylist() for column in columns))
    return [_normalize_value(row) for row in result]


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11e}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected) -> None:
    actual, expected = Counter(normalize_rows(actual)), Counter(
        normalize_rows(expected)
    )
    unexpected, missing = (
        sorted(map(repr, rows)) for rows in (actual - expected, expected - actual)
    )
    if unexpected or missing:
        diff = {"surplus": unexpected, "missing": missing}
        raise AssertionError(
            "\n".join(
                f"{len(rows)} {label}: {rows[:3]!s:.400}"
                for label, rows in diff.items()
            )
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames():
    """Capture every DataFrame written as Parquet within the context, keyed by the writing thread's ID."""
    dfs_by_thread = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        dfs_by_thread[threading.get_ident()].append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield dfs_by_thread
