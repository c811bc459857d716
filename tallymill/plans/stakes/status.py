"""Compute the live status of each chain at a *tick*, a timestamp in epoch seconds.

During a trial, a quota of the running stakes counts as active. The quota grows with elapsed time and is
allocated to classes in a fixed priority order. Between trials, the status counts pending stakes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR

# Trial start hours (UTC), trial duration, and the order in which classes become active.
TRIAL_START_HOURS = (3, 10, 17)
TRIAL_HOURS = 6
CLASS_ORDER = ("Daemon", "Destroyer", "Delusionist", "Dungeon")

GROUP_COLUMNS = ["chain_id", "stake_name", "class_field"]
PERIOD_COLUMNS = ["start_time", "end_time"]


def count_stakes(stakes: DataFrame) -> DataFrame:
    """Count stakes with a non-null name per group and period, in the ``named`` column.

    The status depends only on these counts. Supports streaming DataFrames.
    """
    return (
        stakes.where("chain_id IS NOT NULL")
        .groupBy(*GROUP_COLUMNS, *PERIOD_COLUMNS)
        .agg(F.count("stake_name").alias("named"))
    )


def compute_status_at_ticks(counts: DataFrame, ticks: int | range) -> DataFrame:
    """Compute ``stage``, ``position``, ``total`` and ``active`` per tick and group from `count_stakes` output."""
    ticks = range(ticks, ticks + 1) if isinstance(ticks, int) else ticks
    if not ticks or ticks.step < 1:
        raise ValueError("ticks must be a time or an ascending range of times")

    # Each window partition holds the aggregated entries of one status message, not individual stakes.
    chain_window = Window.partitionBy("tick", "chain_id")
    class_priority = F.nullif(
        F.array_position(F.lit(list(CLASS_ORDER)), F.col("class_field")), F.lit(0)
    )
    priority_window = chain_window.orderBy(
        *map(F.asc_nulls_last, [class_priority, "stake_name", "class_field"])
    )
    chain_total = F.sum("total").over(chain_window)
    elapsed = F.col("tick").cast("double") - F.min("started").over(chain_window)
    quota = (
        F.floor(
            F.least(
                chain_total * (elapsed / TRIAL_HOURS / SECONDS_PER_HOUR), chain_total
            )
        )
        + 1
    )
    remaining_quota = quota - (F.sum("total").over(priority_window) - F.col("total"))
    return _aggregate_groups_per_tick(counts, ticks).select(
        "tick",
        *GROUP_COLUMNS,
        F.when(F.col("chain_id") == 0, "97").otherwise("98").alias("chain_label"),
        F.when(_is_in_trial(), "current").otherwise("next").alias("stage"),
        "total",
        F.when(_is_in_trial(), F.least("total", F.greatest(remaining_quota, F.lit(0))))
        .otherwise(0)
        .alias("active"),
        F.row_number().over(priority_window).alias("position"),
    )


def _is_in_trial() -> Column:
    hours = [
        start + offset for start in TRIAL_START_HOURS for offset in range(TRIAL_HOURS)
    ]
    return F.floor(F.pmod("tick", SECONDS_PER_DAY) / SECONDS_PER_HOUR).isin(hours)


def _aggregate_groups_per_tick(counts: DataFrame, ticks: range) -> DataFrame:
    """Aggregate ``total`` and earliest start per tick and group: running stakes during a trial, else pending ones."""
    # Pre-aggregate periods that round to the same start and end ticks before exploding to one row per tick.
    tick_bounds = _ceil_to_tick("start_time", ticks).alias("from_tick"), _ceil_to_tick(
        "end_time", ticks
    ).alias("to_tick")
    intervals = (
        counts.where(f"end_time > {ticks[0]} OR start_time > {ticks[0]}")
        .groupBy(*GROUP_COLUMNS, *tick_bounds)
        .agg(F.sum("named").alias("named"), F.min("start_time").alias("started"))
    )
    is_running = F.expr("from_tick <= tick AND tick < to_tick")
    is_pending = F.expr("tick < from_tick")
    return (
        intervals.withColumn(
            "tick",
            F.expr(f"explode(sequence({ticks[0]}L, {ticks[-1]}L, {ticks.step}L))"),
        )
        .where(F.when(_is_in_trial(), is_running).otherwise(is_pending))
        .withColumn("class_field", F.when(_is_in_trial(), F.col("class_field")))
        .groupBy("tick", *GROUP_COLUMNS)
        .agg(F.sum("named").alias("total"), F.min("started").alias("started"))
    )


def _ceil_to_tick(time_column: str, ticks: range) -> Column:
    """Return the first tick at or after ``time_column``, capped at one step past the last tick."""
    start = ticks[0]
    end = ticks[-1] + ticks.step
    step = ticks.step
    return F.expr(f"""
        CASE WHEN {time_column} <= {start} THEN {start} WHEN {time_column} >= {end} THEN {end}
             ELSE {time_column} + pmod({start} - {time_column}, {step}) END""")


def status_messages(status: DataFrame) -> DataFrame:
    """Build one JSON ``message`` for each tick and chain present in ``status``."""
    entry = F.struct(F.col("stake_name").alias("name"), "total", "active")
    data = F.sort_array(F.collect_list(F.struct("position", entry.alias("entry"))))[
        "entry"
    ]
    message = F.struct(
        "stage",
        F.col("tick").alias("timestamp"),
        F.col("chain_label").alias("chainid"),
        "data",
    )
    return (
        status.groupBy("tick", "chain_id", "chain_label", "stage")
        .agg(data.alias("data"))
        .select(
            "tick",
            "chain_id",
            F.to_json(message, {"ignoreNullFields": "false"}).alias("message"),
        )
    )
