"""Epoch and local-day helpers.

Readings carry fractional Unix seconds.  The curated table stores the event
time as a wall-clock ``timestamp_ntz`` in the fleet's local zone (Tokyo, UTC+9
with no daylight saving) and is partitioned by that local date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "Asia/Tokyo"

# Epochs that map to years 1 to 9999: [0001-01-01, 9999-12-31 15:00) UTC, so
# that the local wall clock stays within year 9999.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402214400

# Hot-table retention: three days, in seconds.
RETENTION_S = 259200


def epoch_in_range(ts: Column) -> Column:
    """Not NaN and within the convertible epoch range."""
    return (~F.isnan(ts)) & (ts >= F.lit(MIN_EPOCH)) & (ts < F.lit(MAX_EPOCH))


def epoch_to_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Fractional epoch seconds to a wall-clock timestamp_ntz in ``tz``.

    Sub-microsecond digits are truncated, as Spark's numeric cast does.  The
    result does not depend on the session's time zone.
    Null when the epoch is out of range.
    """
    instant = F.when(epoch_in_range(ts), ts).try_cast("timestamp")
    return instant_to_local(instant, tz)


def instant_to_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """A timestamp (instant) as a wall-clock timestamp_ntz in ``tz``."""
    # Counted from the epoch rather than cast, which would go by the session's
    # clock and so merge the two hours in which that clock is set back.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def parse_day(date: str) -> tuple[int, int, int]:
    """Validate 'YYYY-MM-DD' as a real calendar date; raise ValueError otherwise."""
    import datetime as _dt

    if not isinstance(date, str) or len(date) != 10:
        raise ValueError(f"not a YYYY-MM-DD date: {date!r}")
    d = _dt.date.fromisoformat(date)
    return d.year, d.month, d.day


def day_filter(date: str) -> Column:
    """Predicate on the integer partition columns selecting one local day."""
    y, m, d = parse_day(date)
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)


# Offset of the fleet's local zone from UTC, in seconds (Tokyo: UTC+9, no
# daylight saving).
LOCAL_OFFSET_S = 9 * 3600


def local_midnight_epoch(date: str) -> int:
    """Unix seconds of local midnight starting ``date`` ('YYYY-MM-DD')."""
    import datetime as _dt

    y, m, d = parse_day(date)
    return (_dt.date(y, m, d) - _dt.date(1970, 1, 1)).days * 86400 - LOCAL_OFFSET_S


def wall_micros(t: Column) -> Column:
    """A wall-clock timestamp_ntz as microseconds since 1970-01-01 of the same clock,
    whatever the session's time zone."""
    days = F.unix_date(F.to_date(t)).cast("bigint")
    minutes = (days * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def from_wall_micros(micros: Column) -> Column:
    """The timestamp_ntz that ``wall_micros`` counted."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
