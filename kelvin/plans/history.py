"""Jobs over the curated history table (``telemetry_history``): readings
already written by earlier curation runs, partitioned by Tokyo day.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from kelvin.functions import codec, timefmt
from kelvin.operators import curate as C
from kelvin.operators import reports as R
from kelvin.session import load, run_dir
from kelvin.sources import files

DAY = ["year", "month", "day"]
DEFAULT_DATE = "2025-10-15"

# Relative error of the distinct-count sketch; well inside a 5% bound.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error about 1/10000 of the group.
PERCENTILE_ACCURACY = 10000


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_history")


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (device_id, event_time): greatest timestamp, then temperature.

    The window is keyed on (device, event time), so the shuffle spreads even
    a very busy device over many keys; the ``row_number() == 1`` filter is
    planned as a partial top-1 before the shuffle.
    """
    return C.dedup_readings(history(spark, data_dir)).select(*C.CURATED_COLUMNS)


DEDUP_HISTORY_SQL = """
SELECT device_id, temperature, "timestamp", event_time, year, month, day FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, event_time
                               ORDER BY "timestamp" DESC, temperature DESC) AS rn
  FROM telemetry_history) WHERE rn = 1
"""


def normalized_id(c):
    """Device id without surrounding Unicode white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that differ only in case or surrounding white space.

    First aggregate per exact id (map-side combined), then per normalized id:
    the second shuffle carries one row per distinct spelling only.
    """
    per_id = history(spark, data_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(normalized_id(F.col("device_id")).alias("normalized_id"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.min_by("device_id", F.struct((-F.col("n")).alias("neg_n"), F.col("device_id"))).alias("main_id"),
        )
        .filter(F.col("variants") >= 2)
        .select("normalized_id", "variants", F.col("rows").cast("bigint"), "main_id")
    )


def unify_device_ids(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the history so that each device has one id, and return the result.

    Ids that differ in case or outer white space become the spelling with the most rows.
    Readings that are then stored twice are reduced to one. The table, with all its
    columns, is written to ``target`` (a run folder by default).

    Only spellings that lose are looked up, so the join leaves most rows as they are."""
    h = history(spark, data_dir)
    spellings = h.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    main = F.min_by("device_id", F.struct(-F.col("n"), F.col("device_id")))
    devices = spellings.groupBy(normalized_id(F.col("device_id"))).agg(
        F.collect_list("device_id").alias("ids"), main.alias("main_id"))
    renamed = devices.select(F.explode("ids").alias("device_id"), "main_id").where("device_id != main_id")
    extra = [c for c in h.columns if c not in C.CURATED_COLUMNS]
    unified = h.join(renamed, "device_id", "left").withColumn("device_id", F.coalesce("main_id", "device_id"))
    rows = C.dedup_readings(unified.drop("main_id"), tiebreak=extra).transform(C.with_date_parts)
    path = target or f"{run_dir(spark, 'unified')}/device_telemetry"
    files.write_curated(rows.select(*h.columns), path)
    return files.scan_curated(spark, path, h.schema).select(*C.CURATED_COLUMNS)


UNIFY_DEVICE_IDS_SQL = """
WITH spellings AS (
  SELECT device_id, lower(regexp_replace(device_id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS device, count(*) AS n
  FROM telemetry_history GROUP BY device_id),
names AS (SELECT device_id, first_value(device_id) OVER (PARTITION BY device ORDER BY n DESC, device_id) AS main_id
          FROM spellings)
SELECT main_id AS device_id, temperature, "timestamp", event_time, year(event_time)::INT AS year,
       month(event_time)::INT AS month, day(event_time)::INT AS day
FROM telemetry_history JOIN names USING (device_id)
QUALIFY row_number() OVER (PARTITION BY main_id, event_time ORDER BY "timestamp" DESC, temperature DESC) = 1
"""


def daily_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p05 / p50 / p95 temperature per device and day, from a mergeable sketch."""
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        history(spark, data_dir)
        .groupBy("device_id", *DAY)
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("device_id", *DAY, "readings",
                F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def curated_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct devices and event-time span per stored day partition."""
    return history(spark, data_dir).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device_id").alias("devices"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


CURATED_DAY_COUNTS_SQL = """
SELECT year, month, day, count(*)::BIGINT AS rows, count(DISTINCT device_id)::BIGINT AS devices,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM telemetry_history GROUP BY year, month, day
"""


def scan_curated_day(spark: SparkSession, path: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Stored rows of one day, selected by partition values (pruned scan).

    ``path`` is a curated table folder or file; an invalid date raises before
    any job runs.
    """
    timefmt.parse_day(date)
    return R.filter_day(files.scan_curated(spark, path), date)


def scan_history_day(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return scan_curated_day(spark, f"{data_dir.rstrip('/')}/telemetry_history.parquet", date)


SCAN_CURATED_DAY_SQL = """
SELECT * FROM telemetry_history WHERE year = 2025 AND month = 10 AND day = 15
"""


def daily_device_report(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                        export_to: str | None = None) -> DataFrame:
    """Mean temperature per device on one day, ordered by device id; the
    report is also exported as CSV with a header to a new folder under
    ``export_to`` (default: a run folder under the shared folder)."""
    report = R.daily_avg_temperature(scan_history_day(spark, data_dir, date), date).transform(R.order_by_device)
    files.export_csv(report, export_to or run_dir(spark, "daily-report"))
    return report


DAILY_DEVICE_REPORT_SQL = """
SELECT device_id, avg(temperature) AS avg_temp FROM telemetry_history
WHERE year = 2025 AND month = 10 AND day = 15 GROUP BY device_id ORDER BY device_id
"""


def daily_report_hottest(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    return R.daily_avg_temperature(scan_history_day(spark, data_dir, date), date).transform(R.order_by_avg_temp)


DAILY_REPORT_HOTTEST_SQL = """
SELECT device_id, avg(temperature) AS avg_temp FROM telemetry_history
WHERE year = 2025 AND month = 10 AND day = 15 GROUP BY device_id ORDER BY avg_temp DESC, device_id
"""


def daily_device_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_day_averages(history(spark, data_dir))


DAILY_DEVICE_AVERAGES_SQL = """
SELECT device_id, year, month, day, avg(temperature) AS avg_temp, count(*)::BIGINT AS readings
FROM telemetry_history GROUP BY device_id, year, month, day
"""


def device_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir).groupBy("device_id", *DAY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("event_time").alias("distinct_times"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )


DEVICE_DAY_SUMMARY_SQL = """
SELECT device_id, year, month, day, count(*)::BIGINT AS readings,
       count(DISTINCT event_time)::BIGINT AS distinct_times,
       min(event_time) AS first_event, max(event_time) AS last_event,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM telemetry_history GROUP BY device_id, year, month, day
"""


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct devices per day: a fixed-size sketch per group,
    so a day with a hot device costs no more memory than any other."""
    return history(spark, data_dir).groupBy(*DAY).agg(
        F.approx_count_distinct("device_id", DISTINCT_RSD).alias("devices"),
        F.count(F.lit(1)).alias("readings"),
    )


def cross_run_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: groups of rows sharing (device_id, event_time), their extra
    rows, and how many of those extras are exact copies of another row.

    Exact copies are counted by first collapsing identical rows (one
    aggregation over all columns), then counting per key: a key with n rows
    in k distinct forms has n - 1 extra rows, n - k of them exact copies.
    """
    h = history(spark, data_dir)
    forms = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = forms.groupBy(*DAY, "device_id", "event_time").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("k")
    )
    return (
        per_key.filter(F.col("n") >= 2)
        .groupBy(*DAY)
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
            F.sum(F.col("n") - F.col("k")).cast("bigint").alias("identical_rows"),
        )
    )


CROSS_RUN_DUPLICATES_SQL = """
WITH forms AS (
  SELECT device_id, temperature, "timestamp", event_time, humidity, firmware, year, month, day,
         count(*) AS c
  FROM telemetry_history GROUP BY ALL),
per_key AS (
  SELECT year, month, day, device_id, event_time, sum(c) AS n, count(*) AS k
  FROM forms GROUP BY year, month, day, device_id, event_time)
SELECT year, month, day, count(*)::BIGINT AS groups, sum(n - 1)::BIGINT AS extra_rows,
       sum(n - k)::BIGINT AS identical_rows
FROM per_key WHERE n >= 2 GROUP BY year, month, day
"""


def utc_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: rows whose UTC date differs from the partition date,
    and rows whose partition differs from the date of event_time."""
    micros = (F.col("timestamp") * F.lit(1_000_000)).cast("bigint")
    utc_date = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    part_date = F.make_date("year", "month", "day")
    return history(spark, data_dir).groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(utc_date != part_date).alias("utc_other_day"),
        F.count_if(F.to_date("event_time") != part_date).alias("misfiled"),
    )


UTC_DAY_MISMATCH_SQL = """
SELECT year, month, day, count(*)::BIGINT AS rows,
  count_if(CAST(make_timestamp(trunc("timestamp" * 1e6)::BIGINT) AS DATE) <> make_date(year, month, day))::BIGINT
    AS utc_other_day,
  count_if(CAST(event_time AS DATE) <> make_date(year, month, day))::BIGINT AS misfiled
FROM telemetry_history GROUP BY year, month, day
"""


def device_outages(spark: SparkSession, data_dir: str, threshold_s: int = 21600) -> DataFrame:
    """Periods of more than ``threshold_s`` seconds in which a device sent nothing.

    Gaps within a day are found per device and day, those across days from each
    day's first and last reading, so even the busiest device is spread over
    many tasks.
    """
    readings = history(spark, data_dir).select("device_id", "event_time", F.to_date("event_time").alias("date"))
    within = readings.select(
        "device_id",
        F.lag("event_time").over(Window.partitionBy("device_id", "date").orderBy("event_time")).alias("last_before"),
        F.col("event_time").alias("first_after"),
    )
    days = readings.groupBy("device_id", "date").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    across = days.select(
        "device_id",
        F.lag("last").over(Window.partitionBy("device_id").orderBy("date")).alias("last_before"),
        F.col("first").alias("first_after"),
    )
    silence = F.col("first_after") - F.col("last_before")
    units = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.extract(F.lit(u), silence) * F.lit(n) for u, n in units.items()), F.lit(0))
    gaps = within.unionByName(across).withColumn("silent_s", seconds.cast("double"))
    return gaps.filter(F.col("silent_s") > threshold_s)


DEVICE_OUTAGES_SQL = """
SELECT device_id, last_before, event_time AS first_after,
  date_diff('microsecond', last_before, event_time) / 1e6 AS silent_s
FROM (
  SELECT device_id, event_time, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS last_before
  FROM (SELECT DISTINCT device_id, event_time FROM telemetry_history))
WHERE date_diff('microsecond', last_before, event_time) > 21600000000
"""


def envelopes(readings: DataFrame, key: str = "device_id") -> DataFrame:
    """Readings as stream envelopes: partition_key, base64 JSON ``data``, and the
    ``seq`` and ``arrival_ts`` that the stream gives them, by which consumers tell the
    last write.

    Doubles are written by the JSON writer in their shortest round-trip
    form, so decoding gives back the exact values.
    """
    payload = F.to_json(F.struct("device_id", "temperature", "timestamp"))
    return readings.select(
        F.col(key).alias("partition_key"),
        codec.encode_text(payload).alias("data"),
        F.monotonically_increasing_id().alias("seq"),
        F.current_timestamp().alias("arrival_ts"),
    )


def publish_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Serialise every curated reading as an envelope and append the
    envelopes to the stream folder ``target`` (a run folder by default);
    returns the envelopes as published."""
    from kelvin.sources import stream

    out = target or run_dir(spark, "published")
    stream.emit(envelopes(history(spark, data_dir)), out)
    return stream.read_envelopes(spark, out).select("partition_key", "data")
