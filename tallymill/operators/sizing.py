"""Size estimates and size-based broadcast and partitioning decisions."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import materialize

_SMALL_INPUT_BYTES = 10 * 2**20
_MIN_TASK_BYTES = 2**18
_MAX_TASK_BYTES = 2**27
_MAX_SKETCHES = 10_000


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the files and literal tables that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_size_stats(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` so that the planner has accurate size statistics for it.

    The planner estimates an aggregate to be about as large as its input, so it would shuffle a whole table
    to join a ten-row summary. Once materialized, the summary is broadcast if it is small and shuffle-joined
    otherwise. Summaries of small inputs are not worth materializing and are returned unchanged.
    """
    return (
        summary
        if estimate_input_bytes(summary) <= _SMALL_INPUT_BYTES
        else materialize(summary, "summary")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with few files across cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_input_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes < num_cores * _MAX_TASK_BYTES
        and max(len(df.inputFiles()), 1) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of ``df``, because a single task has to merge one sketch per partition."""
    return df.coalesce(_MAX_SKETCHES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
