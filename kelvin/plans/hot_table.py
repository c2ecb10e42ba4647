"""Jobs over the keyed hot table (``hot_items``): one item per
(device_id, event_ts), with exact decimals, the raw payload and an expiry.

The stored hot table is partitioned by the UTC day of ``event_ts``
(``ts_day``), so an item's key decides its partition and an upsert or a
retention sweep rewrites only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import timefmt
from kelvin.operators import curate as C
from kelvin.operators import hot as H
from kelvin.session import load, run_dir
from kelvin.tables import keyed

PART = "ts_day"
DEFAULT_NOW = 1760918400  # 2025-10-20 00:00:00 UTC
REPORT_NOW = 1760756400  # 2025-10-18 03:00:00 UTC, within the default date's retention
RESTORE_NOW = 1761922800  # 2025-10-31 15:00:00 UTC
STALE_NOW = 1761868800  # 2025-10-31 00:00:00 UTC
STALE_THRESHOLD_S = 21600
DEFAULT_DATE = "2025-10-15"
DEFAULT_DEVICE = "sensor-1"


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "hot_items")


def ts_day(event_ts: Column) -> Column:
    """UTC day number of an event_ts in seconds.  Larger values up to the same
    bound in milliseconds go to the day they name as such, so that they do not
    pile up in one partition; what is left, out of any range, gets -1."""
    seconds = (event_ts >= F.lit(timefmt.MIN_EPOCH)) & (event_ts < F.lit(timefmt.MAX_EPOCH))
    millis = (event_ts >= F.lit(timefmt.MAX_EPOCH)) & (event_ts < F.lit(timefmt.MAX_EPOCH * 1000))
    day = F.when(seconds, F.floor(event_ts / F.lit(86400))).when(millis, F.floor(event_ts / F.lit(86400000)))
    return F.coalesce(day.cast("bigint"), F.lit(-1).cast("bigint"))


def write_hot_table(df: DataFrame, path: str) -> None:
    """Store items as a hot table (overwriting the partitions they fall in)."""
    keyed.overwrite_partitions(df.select(*H.ITEM_COLUMNS).withColumn(PART, ts_day(F.col("event_ts"))), path, PART)


def read_hot_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*H.ITEM_COLUMNS)


def upsert_items(spark: SparkSession, new_items: DataFrame, path: str) -> None:
    """Last write wins per (device_id, event_ts): greatest seq among the new
    items, which replace an existing item whole."""
    keyed.upsert(spark, new_items.select(*H.ITEM_COLUMNS), path, ["device_id", "event_ts"],
                 [F.col("seq").desc()], PART, ts_day(F.col("event_ts")))


def sweep_expired(spark: SparkSession, path: str, now: int) -> None:
    """Rewrite the stored hot table without the items expired at ``now``."""
    keyed.delete_where(spark, path, PART, ~H.not_expired(now), "hot-sweep")


def upsert_hot_items(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every stream record into the current hot table and return the table.

    The current table is stored first (under ``table``, default a run folder),
    then the stream's accepted items are upserted into it.
    """
    path = table or run_dir(spark, "hot-table")
    write_hot_table(items(spark, data_dir), path)
    records = load(spark, data_dir, "sensor_records")
    new_items = H.shape_items(H.classify(records))
    upsert_items(spark, new_items, path)
    return read_hot_table(spark, path)


def restore_hot_table(spark: SparkSession, data_dir: str, now: int = RESTORE_NOW,
                      table: str | None = None) -> DataFrame:
    """Rebuild the hot table from the raw archive, which outlives the stream.

    The last record in the archive (file, line, place on the line) wins its
    key.  Items expired at ``now`` are left out."""
    lines = load(spark, data_dir, "archive_lines")
    framed = C.frame_lines(lines, "value", ["object_key", "line_no"]).filter(~F.col("malformed"))
    records = framed.select(F.struct("object_key", "line_no", "position").alias("place"),
                            F.col("record").alias("payload"), F.lit("ok").alias("status"))
    live = H.shape_items(H.classify_payloads(records), "place").filter(H.not_expired(now))
    path = table or run_dir(spark, "hot-table")
    write_hot_table(H.last_write_wins(live).withColumn("seq", F.lit(None).cast("bigint")), path)
    return read_hot_table(spark, path).drop("seq")


def expire_items(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW, table: str | None = None) -> DataFrame:
    """Store the hot table, sweep items expired at ``now``, return what is left."""
    path = table or run_dir(spark, "hot-table")
    write_hot_table(items(spark, data_dir), path)
    sweep_expired(spark, path, now)
    return read_hot_table(spark, path)


EXPIRE_ITEMS_SQL = """
SELECT * FROM hot_items WHERE expires_at IS NULL OR expires_at > 1760918400
"""


def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.latest_per_device(items(spark, data_dir))


LATEST_PER_DEVICE_SQL = """
SELECT device_id, event_ts, temperature, raw, expires_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC) AS rn FROM hot_items)
WHERE rn = 1
"""


def store_by_device(items: DataFrame, name: str, path: str, buckets: int = 256) -> None:
    """Store items as the catalog table ``name``, bucketed by device and sorted by time,
    so that the history of one device is read from one bucket.

    Rows of a bucket are brought together first; adaptive execution deals a bucket that
    is much larger than others, as of a busy device, to several tasks."""
    bucket = F.pmod(F.hash("device_id"), F.lit(buckets))
    (
        items.select(*H.ITEM_COLUMNS).withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
        .write.mode("overwrite").option("path", path).bucketBy(buckets, "device_id").sortBy("event_ts").saveAsTable(name)
    )


def device_history(spark: SparkSession, data_dir: str, device_id: str = DEFAULT_DEVICE,
                   start=None, end=None) -> DataFrame:
    return H.device_history(items(spark, data_dir), device_id, start, end).select(
        "event_ts", "temperature", "raw", "expires_at", "seq")


DEVICE_HISTORY_SQL = """
SELECT event_ts, temperature, raw, expires_at, seq FROM hot_items
WHERE device_id = 'sensor-1' ORDER BY event_ts
"""


def current_device_status(spark: SparkSession, data_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    live = items(spark, data_dir).filter(H.not_expired(now))
    return H.latest_per_device(live).select("device_id", "event_ts", "temperature", "expires_at")


CURRENT_DEVICE_STATUS_SQL = """
SELECT device_id, event_ts, temperature, expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC) AS rn FROM hot_items
  WHERE expires_at IS NULL OR expires_at > 1760918400)
WHERE rn = 1
"""


def stale_devices(spark: SparkSession, data_dir: str, now: int = STALE_NOW,
                  threshold_s: int = STALE_THRESHOLD_S) -> DataFrame:
    """Devices silent for more than ``threshold_s`` at ``now``."""
    # One integer digit less keeps all 18 decimals in the difference.
    exact = "decimal(37,18)"
    last = items(spark, data_dir).groupBy("device_id").agg(F.max("event_ts").alias("last_event_ts"))
    silent = (F.lit(now).cast(exact) - F.col("last_event_ts").cast(exact)).cast(H.DECIMAL)
    return last.select("device_id", "last_event_ts", silent.alias("silent_s")).filter(
        F.col("silent_s") > F.lit(threshold_s))


STALE_DEVICES_SQL = """
SELECT device_id, last_event_ts, CAST(1761868800 - last_event_ts AS DECIMAL(38,18)) AS silent_s FROM (
  SELECT device_id, max(event_ts) AS last_event_ts FROM hot_items GROUP BY device_id)
WHERE 1761868800 - last_event_ts > 21600
"""


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.item_document(items(spark, data_dir))


def expiry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per UTC hour of expiry (null expiry counted under null, and so is
    one later than any timestamp, such as that of a nanosecond epoch)."""
    known = F.abs("expires_at") < F.lit(9_000_000_000_000)
    hour = F.date_trunc("hour", F.timestamp_seconds(F.when(known, F.col("expires_at"))))
    return items(spark, data_dir).groupBy(hour.alias("expiry_hour")).agg(F.count(F.lit(1)).alias("items"))


EXPIRY_SCHEDULE_SQL = """
SELECT date_trunc('hour', make_timestamp(expires_at * 1000000)) AS expiry_hour, count(*)::BIGINT AS items
FROM hot_items GROUP BY ALL
"""


def hot_daily_device_report(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                            now: int = REPORT_NOW) -> DataFrame:
    """Mean temperature per device on one Tokyo day over unexpired items.

    The day is checked as an event_ts range ([local midnight, next local
    midnight) in Unix seconds), so the filter needs no time conversion and
    is pushed to the scan.
    """
    start = timefmt.local_midnight_epoch(date)
    lo = F.lit(start).cast(H.DECIMAL)
    hi = F.lit(start + 86400).cast(H.DECIMAL)
    day = items(spark, data_dir).filter(
        H.not_expired(now) & F.col("temperature").isNotNull()
        & (F.col("event_ts") >= lo) & (F.col("event_ts") < hi)
    )
    # Means too large for an exact decimal are taken in double precision.
    mean = F.coalesce(F.try_avg("temperature").cast("double"), F.avg(F.col("temperature").cast("double")))
    return day.groupBy("device_id").agg(
        mean.alias("avg_temp"),
        F.count(F.lit(1)).alias("items"),
    )
