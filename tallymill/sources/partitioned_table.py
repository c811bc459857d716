"""Integer-partitioned Parquet tables with atomic partition overwrites and partition pruning on read."""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tallymill.session import WIDE_ROW_CONFIG, defaults
from tallymill.sources.filesystem import Location
from tallymill.sources.literals import create_literal_df

PARTITION_COLUMN = "part_no"

_WRITE_DIR_PATTERN = re.compile(r"write_no=(\d+)")

# Spark's default Parquet timestamp type (INT96) has no statistics for row group skipping.
_TIMESTAMP_MICROS_CONFIG = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class PartitionedTable:
    """Partition directories such as ``write_no=3/part_no=15``, plus a manifest mapping each partition to its write.

    Spark's dynamic partition overwrite swaps directories one at a time and cannot empty a partition, so a failure
    would leave a partially applied batch. Instead, each batch writes its partitions alongside the old ones and
    then atomically commits a new manifest. Batches never delete data; `superseded` lists the directories that a
    retention policy may remove.

    Like Spark's file index, the manifest is held on the driver, so partitions should number in the thousands
    rather than the millions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._folder = Location(spark, self.path)
        # Maps each write made by this instance to the instance's latest write whose manifest still referenced it.
        self._own_writes: dict[int, int] = {}

    def exists(self) -> bool:
        return self._latest_commit() is not None

    def create(
        self,
        schema: StructType,
        partition_expr: str,
        keys: Sequence[str],
        ranged: Sequence[str] = (),
    ) -> None:
        """Create an empty table. ``partition_expr`` is a SQL expression for a row's ``part_no`` (integer or null).

        ``keys`` is the primary key. ``ranged`` lists the integer or timestamp columns to collect min/max
        statistics for (see `extents`).
        """
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")
        table_schema = StructType(
            [field for field in schema.toNullable() if field.name != PARTITION_COLUMN]
        ).add(PARTITION_COLUMN, "long")
        metadata = {
            "schema": table_schema.jsonValue(),
            "part": partition_expr,
            "keys": list(keys),
            "ranged": list(ranged),
        }
        self._commit(self._next_write(), metadata | {"batches": {}, "parts": []})

    def keys(self) -> list[str]:
        return self._state()["keys"]

    def last_batch(self, feed: str = "") -> int:
        """Return the latest committed batch ID, or -1 if there is none. Batch IDs are tracked per ``feed``."""
        return self._state()["batches"].get(feed, -1)

    def parts(self) -> DataFrame:
        """Return the ``part_no``, last writing ``batch`` and ``n_rows`` of each non-empty partition."""
        rows = (
            (entry[PARTITION_COLUMN], entry["batch"], entry["n_rows"])
            for entry in self._state()["parts"]
        )
        return create_literal_df(
            self.spark, rows, f"{PARTITION_COLUMN} bigint, batch bigint, n_rows bigint"
        )

    def extents(self, column: str) -> dict[int | None, tuple[int, int]]:
        """Return the (min, max) of a ``ranged`` column per partition, converted with `as_integer`.

        Partitions in which the column is entirely null are omitted.
        """
        extents = {
            entry[PARTITION_COLUMN]: tuple(entry["extents"][column])
            for entry in self._state()["parts"]
        }
        return {
            partition_id: extent
            for partition_id, extent in extents.items()
            if None not in extent
        }

    def with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            PARTITION_COLUMN, F.expr(self._state()["part"]).cast("bigint")
        )

    def read(self, partition_ids: Collection[int | None] | None = None) -> DataFrame:
        """Read the given partitions, listing only their directories, or the whole table by default.

        ``part_no`` is a partition column, so Spark can prune further based on filters and joins.
        """
        manifest = self._state()
        selected = [
            entry
            for entry in manifest["parts"]
            if partition_ids is None or entry[PARTITION_COLUMN] in partition_ids
        ]
        return self._scan(manifest, [self._folder_of(entry) for entry in selected])

    def replace_parts(
        self,
        partition_ids: Collection[int | None],
        df: DataFrame,
        batch_id: int,
        feed: str = "",
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, leaving all other partitions untouched.

        ``df`` must already have the partition column (see `with_part`).
        """
        manifest = self._state()
        write_no = self._next_write()
        path = f"{self.path}/write_no={write_no}"
        with defaults(df.sparkSession, WIDE_ROW_CONFIG | _TIMESTAMP_MICROS_CONFIG):
            df.to(StructType.fromJson(manifest["schema"])).write.parquet(
                path, partitionBy=PARTITION_COLUMN
            )
        written_df = self._scan(manifest, [path])
        stats_columns = {
            name: as_integer(written_df, name) for name in manifest["ranged"]
        }
        extents = F.struct(
            *(
                F.array(F.min(col), F.max(col)).alias(name)
                for name, col in stats_columns.items()
            )
        )
        partition_stats = (
            written_df.groupBy(PARTITION_COLUMN)
            .agg(F.count("*").alias("n_rows"), extents.alias("extents"))
            .collect()
        )
        new_entries = [
            row.asDict(recursive=True) | {"write_no": write_no, "batch": batch_id}
            for row in partition_stats
        ]
        if unexpected_ids := [
            entry[PARTITION_COLUMN]
            for entry in new_entries
            if entry[PARTITION_COLUMN] not in partition_ids
        ]:
            raise ValueError(
                f"rows belong to parts that are not being replaced, such as {unexpected_ids[0]}"
            )
        unchanged_entries = [
            entry
            for entry in manifest["parts"]
            if entry[PARTITION_COLUMN] not in partition_ids
        ]
        self._commit(
            write_no,
            manifest
            | {
                "batches": manifest["batches"] | {feed: batch_id},
                "parts": unchanged_entries + new_entries,
            },
        )
        live_writes = {write_no, *(entry["write_no"] for entry in unchanged_entries)}
        self._own_writes |= dict.fromkeys(
            live_writes & {write_no, *self._own_writes}, write_no
        )

    def superseded(self) -> list[str]:
        """Return the directories of overwritten partitions and failed batches."""
        live_paths = set(map(self._folder_of, self._state()["parts"]))
        latest_commit = self._latest_commit()
        write_dirs = (
            f"write_no={write_no}"
            for write_no in self._writes()
            if write_no < latest_commit
        )
        paths = (
            f"{self.path}/{write_dir}/{name}"
            for write_dir in write_dirs
            for name in (self._folder / write_dir).child_names()
        )
        return [
            path
            for path in paths
            if path.rpartition("/")[2].startswith(PARTITION_COLUMN)
            and path not in live_paths
        ]

    def remove_own_superseded(self, keep_writes: int) -> None:
        """Delete writes made by this instance that were fully superseded at least ``keep_writes`` writes ago."""
        latest_write = max(self._own_writes, default=0)
        for write_no, last_referenced in list(self._own_writes.items()):
            if latest_write - last_referenced > keep_writes:
                (self._folder / f"write_no={write_no}").remove()
                del self._own_writes[write_no]

    def _scan(self, manifest: dict, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("write_no")
        )

    def _folder_of(self, entry: dict) -> str:
        value = (
            "__HIVE_DEFAULT_PARTITION__"
            if entry[PARTITION_COLUMN] is None
            else entry[PARTITION_COLUMN]
        )
        return f"{self.path}/write_no={entry['write_no']}/{PARTITION_COLUMN}={value}"

    def _writes(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_WRITE_DIR_PATTERN.fullmatch, self._folder.child_names())
            if match
        )

    def _next_write(self) -> int:
        return max(self._writes(), default=-1) + 1

    def _latest_commit(self) -> int | None:
        newest_first = reversed(self._writes())
        return next(
            (
                n
                for n in newest_first
                if (self._folder / f"write_no={n}/_COMMITTED").exists()
            ),
            None,
        )

    def _state(self) -> dict:
        if (write_no := self._latest_commit()) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return json.loads((self._folder / f"write_no={write_no}/_PARTS").read_text())

    def _commit(self, write_no: int, manifest: dict) -> None:
        (self._folder / f"write_no={write_no}/_PARTS").create(json.dumps(manifest))
        (self._folder / f"write_no={write_no}/_COMMITTED").create()


def as_integer(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, or return an integer column unchanged."""
    return (
        F.unix_micros(column)
        if df.schema[column].dataType == TimestampType()
        else F.col(column)
    )


def collect_partition_ids(df: DataFrame) -> set[int | None]:
    return {
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    }
