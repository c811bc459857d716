"""Convert between epoch seconds and local time at a fixed UTC offset, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_MIN_EPOCH_SECONDS = (datetime.min - _EPOCH).days * SECONDS_PER_DAY
_MAX_EPOCH_SECONDS = (
    (datetime.max - _EPOCH).days * SECONDS_PER_DAY + SECONDS_PER_DAY - 1
)


def offset_seconds(offset: str) -> int:
    """Convert a UTC offset such as ``+08:00`` to seconds."""
    return int(datetime.strptime(offset, "%z").utcoffset().total_seconds())


def null_if_out_of_range(epoch_seconds: Column, offset: str) -> Column:
    """Return ``epoch_seconds``, or null if its local year at ``offset`` is outside the range 1 to 9999."""
    shift = offset_seconds(offset)
    return F.when(
        epoch_seconds.between(_MIN_EPOCH_SECONDS - shift, _MAX_EPOCH_SECONDS - shift),
        epoch_seconds,
    )


def to_local_timestamp(epoch_seconds: Column, offset: str = "+00:00") -> Column:
    """Convert epoch seconds to a local TIMESTAMP_NTZ at ``offset``, or null outside the years 1 to 9999."""
    local_seconds = null_if_out_of_range(epoch_seconds, offset) + offset_seconds(offset)
    return F.timestamp_add(
        "SECOND", local_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def local_text(epoch_seconds: Column, offset: str) -> Column:
    """Format epoch seconds as local time in ``yyyy-MM-dd HH:mm:ss`` format."""
    return to_local_timestamp(epoch_seconds, offset).cast("string")


def parse_local_time(text: Column, offset: str) -> Column:
    """Parse a string in `local_text` format to epoch seconds, or null if it is malformed."""
    return F.unix_seconds(
        F.try_to_timestamp(
            F.concat(text, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX")
        )
    )


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
