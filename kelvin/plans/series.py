"""Each device's readings over time: an even hourly series, and readings that stand out.

Both look at a reading's neighbours in time. A device may hold a third of all rows, so
neighbours are found per device and day, or per device and window length, never in one
group per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvin.functions.timefmt import from_wall_micros, wall_micros
from kelvin.operators import curate as C
from kelvin.session import load

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
# Sums are exact: rounding errors would otherwise depend on the order of the rows.
EXACT = "decimal(24,14)"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid reading per device and event time, with ``at`` in microseconds."""
    stored = load(spark, data_dir, "telemetry_history").select("device_id", "event_time", "timestamp", "temperature")
    valid = stored.where(C.in_temperature_range(F.col("temperature")))
    return C.dedup_readings(valid).select("device_id", wall_micros(F.col("event_time")).alias("at"), "temperature")


def hourly_device_series(spark: SparkSession, data_dir: str, max_gap_s: int = 21600) -> DataFrame:
    """Each device's temperature at every full hour.

    An hour without a reading gets the value on the line between the readings before
    and after it, if these are at most ``max_gap_s`` seconds apart; hours in longer
    gaps have no row."""
    readings = _readings(spark, data_dir)
    point = F.struct("at", "temperature")
    by_day = Window.partitionBy("device_id", F.floor(F.col("at") / DAY)).orderBy("at")
    within = readings.select("device_id", point.alias("a"), F.lead(point).over(by_day).alias("b"))
    days = readings.groupBy("device_id", F.floor(F.col("at") / DAY).alias("day")).agg(
        F.min_by(point, "at").alias("first"), F.max_by(point, "at").alias("last"))
    across = days.select(
        "device_id", F.col("last").alias("a"),
        F.lead("first").over(Window.partitionBy("device_id").orderBy("day")).alias("b"))
    pairs = within.unionByName(across).select("device_id", "a.*", F.col("b.at").alias("next_at"), F.col("b.temperature").alias("next"))

    # Full hours strictly between the two readings; most pairs have none.
    first, last = F.floor(F.col("at") / HOUR) + 1, F.ceil(F.col("next_at") / HOUR) - 1
    near = (F.col("next_at") - F.col("at") <= max_gap_s * 1_000_000) & (first <= last)
    gaps = pairs.where(near).withColumn("hour", F.explode(F.sequence(first, last)))
    part = (F.col("hour") * HOUR - F.col("at")) / (F.col("next_at") - F.col("at"))
    value = F.col("temperature") + (F.col("next") - F.col("temperature")) * part
    inside = F.greatest(F.least("temperature", "next"), F.least(F.greatest("temperature", "next"), value))
    filled = gaps.select("device_id", (F.col("hour") * HOUR).alias("at"), inside.alias("temperature"))
    measured = readings.where(F.col("at") % HOUR == 0)
    return measured.unionByName(filled).select("device_id", from_wall_micros(F.col("at")).alias("hour"), "temperature")


HOURLY_DEVICE_SERIES_SQL = """
WITH readings AS (
  SELECT device_id, event_time AS t, temperature AS v FROM telemetry_history
  WHERE temperature > -50 AND temperature < 100
  QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY "timestamp" DESC, temperature DESC) = 1),
pairs AS (
  SELECT *, lead(t) OVER w AS t2, lead(v) OVER w AS v2 FROM readings WINDOW w AS (PARTITION BY device_id ORDER BY t)),
filled AS (
  SELECT device_id, t, v, t2, v2,
         unnest(generate_series(date_trunc('hour', t) + INTERVAL 1 HOUR, t2, INTERVAL 1 HOUR)) AS hour
  FROM pairs WHERE date_diff('microsecond', t, t2) <= 21600000000)
SELECT device_id, t AS hour, v AS temperature FROM readings WHERE t = date_trunc('hour', t)
UNION ALL
SELECT device_id, hour,
       v + (v2 - v) * (date_diff('microsecond', t, hour) / date_diff('microsecond', t, t2)) AS temperature
FROM filled WHERE hour < t2
"""


def unusual_readings(spark: SparkSession, data_dir: str, window_s: int = 604800, min_readings: int = 10,
                     delta: float = 5) -> DataFrame:
    """Readings more than ``delta`` degrees off the device's mean over the ``window_s``
    seconds before them, where these hold at least ``min_readings`` readings.

    Time is cut into blocks of the window's length and each block also gets the
    readings of the one before, so it holds the whole past of its own readings. Sums
    over the window are differences of running totals, so that a row costs the same
    however many readings the window holds."""
    window_us = window_s * 1_000_000
    block = F.floor(F.col("at") / window_us)
    copies = _readings(spark, data_dir).withColumn("value", F.col("temperature").cast(EXACT)).select(
        "*", F.explode(F.array(block, block + 1)).alias("block"))
    in_block = Window.partitionBy("device_id", "block").orderBy("at")

    def past(total: Column) -> Column:
        until = total.over(in_block.rangeBetween(Window.unboundedPreceding, -1))
        too_old = total.over(in_block.rangeBetween(Window.unboundedPreceding, -window_us - 1))
        return F.coalesce(until, F.lit(0)) - F.coalesce(too_old, F.lit(0))

    seen = copies.select("*", past(F.count("value")).alias("past_readings"), past(F.sum("value")).alias("total"))
    own = seen.where((F.col("block") == block) & (F.col("past_readings") >= max(min_readings, 1)))
    mean = F.col("total").cast("decimal(34,14)") / F.col("past_readings").cast("decimal(10,0)")
    off = own.withColumn("mean", mean).withColumn("deviation", F.round(F.col("value") - F.col("mean"), 4).cast("double"))
    return off.where(F.abs("deviation") > delta).select(
        "device_id", from_wall_micros(F.col("at")).alias("event_time"), "temperature",
        F.col("mean").cast("double").alias("expected"), "deviation", "past_readings")


UNUSUAL_READINGS_SQL = """
WITH readings AS (
  SELECT device_id, event_time, temperature, temperature::DECIMAL(24,14) AS v FROM telemetry_history
  WHERE temperature > -50 AND temperature < 100
  QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY "timestamp" DESC, temperature DESC) = 1),
past AS (
  SELECT *, sum(v) OVER w AS total, count(*) OVER w AS past_readings FROM readings
  WINDOW w AS (PARTITION BY device_id ORDER BY event_time
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT device_id, event_time, temperature, total / past_readings AS expected,
       round(((v * past_readings - total) * 10000)::DOUBLE / past_readings) / 10000 AS deviation, past_readings
FROM past WHERE past_readings >= 10 AND abs(deviation) > 5
"""
