"""Versioned Parquet tables with atomic commits, which a job can safely overwrite while reading them."""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.session import WIDE_ROW_CONFIG, defaults
from tallymill.sources.buckets import Buckets
from tallymill.sources.filesystem import Location
from tallymill.sources.scratch import new_scratch_path

_VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8})\.(?:full|append|since(?P<since>\d{8}))"
)
_COMMITTED = "_COMMITTED"
_SCHEMA = "_SCHEMA"
_BUCKETS = "_BUCKETS"
_NOTE = "_NOTE"

Validator = Callable[[DataFrame], None]


class StoredTable:
    """A directory of versioned Parquet datasets, such as ``00000003.full`` and ``00000004.append``.

    The table consists of the latest full snapshot plus subsequent appends. A compacted version such as
    ``00000012.since00000004`` replaces the appends from version 4 onward. Writes are atomic: each goes to a new
    subdirectory and only becomes visible once its commit marker exists. Concurrent writers are not supported.

    ``initial`` provides the table's initial rows, so an existing table can be adopted without copying it.

    ``merge_every`` enables tiered compaction, merging that many appends of similar age into one, so both the
    number of live directories and write amplification grow logarithmically with the number of appends. With
    ``keep_superseded``, this instance deletes the versions it wrote that many writes after they were superseded;
    readers must finish by then. Nothing else is ever deleted; `superseded` lists what a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame | None = None,
        *,
        merge_every: int | None = None,
        keep_superseded: int | None = None,
    ):
        if merge_every is not None and merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.spark = spark
        self.path = str(path)
        self._folder = Location(spark, self.path)
        self._initial = initial
        self._merge_every = merge_every
        self._keep_superseded = keep_superseded
        self._written: dict[str, StructType] = {}
        self._superseded_at: dict[str, int] = {}

    def exists(self) -> bool:
        return self._initial is not None or bool(self.live_versions())

    def live_versions(self) -> list[str]:
        """Return the versions that make up the table, oldest first, without accessing superseded ones."""
        live, covered_from = [], math.inf
        for version in reversed(self._versions()):
            first_write, last_write = _span(version)
            if (
                last_write < covered_from
                and (self._folder / f"{version}/{_COMMITTED}").exists()
            ):
                live.append(version)
                covered_from = first_write
        return live[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions and failed writes."""
        live = self.live_versions()
        latest_version = max(live, default="")
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if name < latest_version and name not in live
        ]

    def read(self) -> DataFrame:
        live = self.live_versions()
        if not live:
            if self._initial is None:
                raise FileNotFoundError(f"no table at {self.path}")
            return self._initial
        if self._initial is None or live[0].endswith("full"):
            return self._read_versions(live)
        return self._initial.unionByName(self._read_versions(live))

    def replace(
        self,
        df: DataFrame,
        *,
        check: Validator | None = None,
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        options: Mapping[str, str] | None = None,
        note: object = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data.

        ``check`` validates the written data before the commit and can raise to abort it. ``note`` is optional
        JSON-serializable commit metadata, or a callable that returns it and is invoked after the data is written.
        A table written with ``buckets`` is read as a bucketed table until the next append.
        """
        if buckets and partition_by:
            raise ValueError("a table is either partitioned or bucketed")
        return self._write(
            df, "full", check, partition_by, options or {}, note, buckets
        )

    def note(self) -> object:
        """Return the commit metadata of the latest write, or None if it has none."""
        files = [
            self._folder / f"{version}/{_NOTE}" for version in self.live_versions()[-1:]
        ]
        return json.loads(files[0].read_text()) if files and files[0].exists() else None

    def append(self, df: DataFrame, *, check: Validator | None = None) -> DataFrame:
        """Append ``df``, which must match the table's schema, and return the written data."""
        if self._merge_every:
            self._merge_appends(self._merge_every)
        return self._write(df, "append", check, (), {})

    def last_write(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max((_span(version)[1] for version in self.live_versions()), default=0)

    def appended_after(self, write_no: int) -> DataFrame | None:
        """Return the rows appended after ``write_no``, plus any older rows compacted together with them.

        Returns None if the table has been overwritten since that write.
        """
        newer_versions = [
            version for version in self.live_versions() if _span(version)[1] > write_no
        ]
        if any(version.endswith("full") for version in newer_versions):
            return None
        return (
            self._read_versions(newer_versions)
            if newer_versions
            else self.read().limit(0)
        )

    def _merge_appends(self, merge_factor: int) -> None:
        def get_tier(version: str) -> int:
            first_write, last_write = _span(version)
            return int(math.log(last_write - first_write + 1, merge_factor))

        while True:
            candidates = [
                version
                for version in self.live_versions()
                if not version.endswith("full")
            ][-merge_factor:]
            if len(candidates) < merge_factor or get_tier(candidates[0]) > get_tier(
                candidates[-1]
            ):
                return
            self._write(
                self._read_versions(candidates).hint("rebalance"),
                f"since{_span(candidates[0])[0]:08d}",
                None,
                (),
                {},
            )

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._folder.child_names()
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _read_versions(self, versions: Sequence[str]) -> DataFrame:
        schema = self._written.get(versions[0])
        if (
            not schema
            and (schema_file := self._folder / f"{versions[0]}/{_SCHEMA}").exists()
        ):
            schema = StructType.fromJson(json.loads(schema_file.read_text()))
        if (
            len(versions) == 1
            and (buckets_file := self._folder / f"{versions[0]}/{_BUCKETS}").exists()
        ):
            return Buckets(**json.loads(buckets_file.read_text())).read(
                self.spark, f"{self.path}/{versions[0]}", schema
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.path}/{version}" for version in versions))

    def _write(
        self,
        df: DataFrame,
        version_suffix: str,
        check: Validator | None,
        partition_by: Sequence[str],
        options: Mapping[str, str],
        note: object = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        last_write = max(
            (int(name.partition(".")[0]) for name in self._versions()), default=0
        )
        version = f"{last_write + 1:08d}.{version_suffix}"
        with defaults(self.spark, WIDE_ROW_CONFIG):
            if buckets:
                buckets.write(df, f"{self.path}/{version}", options)
                (self._folder / f"{version}/{_BUCKETS}").create(
                    json.dumps(asdict(buckets))
                )
            else:
                df.write.options(**options).parquet(
                    f"{self.path}/{version}", partitionBy=list(partition_by)
                )
        if partition_by or buckets:
            # Save the schema: partition directory names are untyped, and an empty write leaves no file to infer from.
            (self._folder / f"{version}/{_SCHEMA}").create(df.schema.json())
        if note is not None:
            (self._folder / f"{version}/{_NOTE}").create(
                json.dumps(note() if callable(note) else note)
            )
        self._written[version] = df.schema
        written_df = self._read_versions([version])
        if check:
            check(written_df)
        (self._folder / f"{version}/{_COMMITTED}").create()
        if self._keep_superseded is not None:
            self._remove_own_superseded(last_write + 1)
        return written_df

    def _remove_own_superseded(self, current_write: int) -> None:
        for version in self._written.keys() - self.live_versions():
            if (
                current_write - self._superseded_at.setdefault(version, current_write)
                >= self._keep_superseded
            ):
                (self._folder / version).remove()
                del self._written[version], self._superseded_at[version]


def _span(version: str) -> tuple[int, int]:
    """Return the first and last write numbers that a version covers."""
    match = _VERSION_PATTERN.fullmatch(version)
    return (
        0 if version.endswith("full") else int(match["since"] or match["number"])
    ), int(match["number"])


def create_scratch_table(
    spark: SparkSession, label: str, initial: DataFrame | None = None
) -> StoredTable:
    """Create a temporary `StoredTable` that is deleted when the application exits."""
    return StoredTable(spark, new_scratch_path(spark, label), initial)
