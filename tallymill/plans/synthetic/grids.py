"""Backfill time series up to the current time with synthetic values, so that dashboards on test data have no gaps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.invented import Draws
from tallymill.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_index
from tallymill.operators.sequences import explode_sequence
from tallymill.sources.stored_table import StoredTable

STEP_SECONDS = {"hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}
NEW_SERIES_BACKFILL_DAYS = 15
MAX_GENERATED_VALUE = 50


def extend_grid(
    grid: StoredTable,
    events: DataFrame,
    series_column: str,
    time_column: str,
    now: datetime,
    step: str = "hour",
    seed: int = 0,
) -> DataFrame:
    """Append one row per series and UTC hour or day after the series' last step, up to and including ``now``.

    The last step is the later of the series' latest time in ``events`` and its latest row in ``grid``, so
    reruns are idempotent. A series with neither starts 15 days before ``now``. Returns the appended rows.
    """
    if step not in STEP_SECONDS or now.tzinfo is None:
        raise ValueError(
            f"step must be one of {sorted(STEP_SECONDS)}, and now must have a time zone"
        )
    step_seconds = STEP_SECONDS[step]
    current_step = int(now.timestamp()) // step_seconds
    existing_steps = events.where(F.isnotnull(series_column)).select(
        series_column, period_index(time_column, step_seconds).alias("last")
    )
    if grid.exists():
        stored_step = F.expr(
            f"floor((bigint(unix_date(grid_date)) * {SECONDS_PER_DAY} + grid_hour * {SECONDS_PER_HOUR}) / {step_seconds})"
        )
        existing_steps = existing_steps.union(
            grid.read().select(series_column, stored_step)
        )

    first_step = F.coalesce(
        F.col("last") + 1,
        F.lit(
            current_step - NEW_SERIES_BACKFILL_DAYS * SECONDS_PER_DAY // step_seconds
        ),
    )
    new_steps = explode_sequence(
        existing_steps.groupBy(series_column).agg(F.max("last").alias("last")),
        first_step,
        F.lit(current_step),
        "step",
    )
    new_rows = new_steps.select(
        series_column,
        F.expr(
            f"date_from_unix_date(int(floor(step * {step_seconds} / {SECONDS_PER_DAY}))) AS grid_date"
        ),
        F.expr(
            f"int(pmod(step * {step_seconds // SECONDS_PER_HOUR}, 24)) AS grid_hour"
        ),
        Draws(seed, series_column, "step")
        .integer(0, MAX_GENERATED_VALUE)
        .cast("int")
        .alias("success"),
    )
    return grid.append(new_rows)
