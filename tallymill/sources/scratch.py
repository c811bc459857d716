"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import WIDE_ROW_CONFIG, defaults
from tallymill.sources.filesystem import Location

# Shuffle files are not needed once the result is materialized, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_dirs: dict[str, str] = {}
_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session in a single process may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _app_scratch_dirs:
            scratch_dir = (
                Location(spark, get_checkpoint_dir(spark))
                / f"tallymill-{uuid.uuid4().hex}"
            )
            scratch_dir.make_temporary_folder()
            _app_scratch_dirs[app_id] = str(scratch_dir)
    path = f"{_app_scratch_dirs[app_id]}/{label}-{uuid.uuid4().hex[:12]}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that the current thread created inside this context."""
    paths: list[str] = []
    token = _scoped_scratch_paths.set(paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            Location(spark, path).remove()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to scratch space as Parquet and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but also supports column pruning and gives the optimizer
    accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, label)
    with defaults(df.sparkSession, WIDE_ROW_CONFIG | _SHUFFLE_CLEANUP_CONFIG):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
