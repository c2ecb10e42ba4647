"""Batch jobs over delivered stream records (``sensor_records``): one row per
delivered envelope, with base64 JSON ``data``.

Envelopes delivered twice are identical in every column, so "count once"
means one row per ``seq``; a producer resend is a new ``seq`` and counts
again.  Dropping repeats shuffles on ``seq``, which is uniformly spread
whatever the device mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import codec, timefmt
from kelvin.functions import json_records as J
from kelvin.functions.rows import keep
from kelvin.operators import curate as C
from kelvin.operators import hot as H
from kelvin.session import load, run_dir
from kelvin.sources import files, stream

PERCENTILE_ACCURACY = 10000


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_records")


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seq (repeated envelopes are copies)."""
    return records(spark, data_dir).dropDuplicates(["seq"])


def decode_stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    d = H.decode_envelopes(records(spark, data_dir))
    return d.select("seq", "partition_key", "arrival_ts", "payload", "status")


def _field_text(n: str):
    return F.when(~J.is_missing(n), F.col(f"_{n}_s"))


def parse_stream_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's three fields as text, or a parse error."""
    names = ["device_id", "temperature", "timestamp"]
    payloads = H.parse_payloads(H.decode_envelopes(records(spark, data_dir)))
    p = J.with_field_forms(payloads, "fields", names, spelled=tuple(names))
    return p.select(
        "seq",
        (~F.col("is_object")).alias("parse_error"),
        *[_field_text(n).alias(n) for n in names],
    )


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.classify(records(spark, data_dir)).select("seq", "shard_id", "outcome", "reason")


def accepted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.shape_items(H.classify(records(spark, data_dir))).select(
        "seq", "device_id", "event_ts", "temperature", "raw", "expires_at")


def _local_date(ts):
    return F.to_date(timefmt.instant_to_local(ts))


def expired_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Tokyo arrival day: accepted records whose item had already expired
    when it arrived (expires_at <= arrival second)."""
    c = H.classify(distinct_records(spark, data_dir))
    acc = keep(c, F.col("outcome") == "accepted").select(
        "arrival_ts", H.expires_at(F.col("event_ts")).alias("expires_at"))
    arrival_s = F.unix_seconds("arrival_ts")
    return (
        acc.groupBy(_local_date(F.col("arrival_ts")).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if(F.col("expires_at") <= arrival_s).alias("expired"),
        )
        .withColumn("share", F.col("expired") / F.col("accepted"))
    )


def _timed_objects(df: DataFrame) -> DataFrame:
    """Records that are JSON objects with a convertible, in-range timestamp:
    adds ``ts`` (double) and ``event_date`` (Tokyo date)."""
    p = J.with_field_forms(H.parse_payloads(H.decode_envelopes(df)), "fields", ["timestamp"])
    t = p.withColumn("ts", J.numeric_double("timestamp"))
    t = keep(t, F.col("is_object") & F.col("ts").isNotNull() & timefmt.epoch_in_range(F.col("ts")))
    return t.withColumn("event_date", F.to_date(timefmt.epoch_to_local(F.col("ts"))))


def late_day_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Tokyo event day: readings, those arriving after the day ended, and
    the largest lateness in days."""
    t = _timed_objects(distinct_records(spark, data_dir))
    days_late = F.datediff(_local_date(F.col("arrival_ts")), F.col("event_date"))
    return t.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(days_late > 0).alias("late"),
        F.coalesce(F.max(F.when(days_late > 0, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def partition_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload device differs from the producer's key."""
    p = J.with_field_forms(H.parse_payloads(H.decode_envelopes(distinct_records(spark, data_dir))),
                           "fields", ["device_id"])
    p = p.withColumn("device_id", F.when(F.col("is_object"), J.device_text_any("device_id")))
    hit = F.col("device_id").isNotNull() & (F.col("device_id") != F.col("partition_key"))
    return keep(p.select("seq", "partition_key", "device_id", "arrival_ts"), hit)


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent under several seq values, per producer key."""
    sends = (
        distinct_records(spark, data_dir)
        .groupBy("partition_key", "data")
        .agg(F.count(F.lit(1)).alias("sends"))
        .filter(F.col("sends") >= 2)
    )
    return sends.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum(F.col("sends") - 1).cast("bigint").alias("extra_sends"),
        F.max("sends").cast("bigint").alias("max_sends"),
    )


RESEND_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, partition_key, data FROM sensor_records),
s AS (SELECT partition_key, data, count(*) AS sends FROM r GROUP BY ALL HAVING count(*) >= 2)
SELECT partition_key, count(*)::BIGINT AS payloads, sum(sends - 1)::BIGINT AS extra_sends,
       max(sends)::BIGINT AS max_sends
FROM s GROUP BY partition_key
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay quantiles per Tokyo event day (repeats kept)."""
    t = _timed_objects(records(spark, data_dir))
    delay = F.unix_micros("arrival_ts") / F.lit(1e6) - F.col("ts")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return t.groupBy("event_date").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "event_date", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"))


def stream_readings(envelopes: DataFrame) -> DataFrame:
    """Envelopes as typed readings for the cold path.

    The decoded payload is one record: text that is not exactly one JSON
    value is malformed.  Adds ``reason`` (null when valid) and ``valid``.
    """
    return payload_readings(H.decode_envelopes(envelopes))


def payload_readings(d: DataFrame) -> DataFrame:
    """``stream_readings`` of records whose text is in ``payload`` already; ``status``
    is ``ok`` where decoding it went well."""
    recs = J.json_records(F.col("payload"))
    first = F.get(recs, 0)
    one = F.coalesce((F.size(recs) == 1) & ~first["malformed"], F.lit(False))
    framed = d.withColumn("record", F.when(one, first["record"]).otherwise(F.col("payload"))) \
              .withColumn("malformed", ~one)
    typed = C.type_readings(framed)
    reason = F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("reason"))
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def curation_columns(typed: DataFrame) -> DataFrame:
    """What curated rows and dead letters need of ``payload_readings``, with the text of
    rejected records only: a fraction of the whole rows, for keeping in memory."""
    text = F.when(~F.col("valid"), F.col("record"))
    return typed.select("seq", "device_id", "temperature", "timestamp", "reason", "valid", text.alias("record"))


def stream_dead_letter_counts_batch(envelopes: DataFrame) -> DataFrame:
    """Rejected records per UTC arrival hour and reason."""
    r = keep(stream_readings(envelopes), ~F.col("valid"))
    return r.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("records"))


def hourly_throughput_batch(envelopes: DataFrame) -> DataFrame:
    """Per-batch partials: records and payload bytes per shard, minute and key."""
    raw = codec.decoded_bytes(F.col("data"))
    nbytes = F.coalesce(F.octet_length(raw), F.octet_length("data"))
    return envelopes.groupBy(
        "shard_id", F.date_trunc("minute", "arrival_ts").alias("minute_start"), "partition_key"
    ).agg(F.count(F.lit(1)).alias("records"), F.sum(nbytes).alias("payload_bytes"))


def hourly_throughput_final(partials: DataFrame) -> DataFrame:
    return partials.groupBy("shard_id", "minute_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("payload_bytes").cast("bigint").alias("payload_bytes"),
        F.count_distinct("partition_key").alias("distinct_keys"),
    )


def stream_to_curated_batch(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated readings, dead letters) of a set of envelopes."""
    typed = stream_readings(envelopes)
    return C.curate(typed), C.dead_letters(typed, keep=["seq"])


def stream_to_curated(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archive every record by arrival hour, curate the archived payloads,
    write curated Parquet by Tokyo day and dead letters as JSON; return the
    curated table read back."""
    base = target or run_dir(spark, "stream-to-curated")
    env = records(spark, data_dir)
    stream.write_archive_batch(stream.archive_rows(env), f"{base}/archive")
    typed = curation_columns(payload_readings(stream.read_archived_payloads(spark, [f"{base}/archive"]))).persist()
    try:
        files.write_curated(C.curate(typed), f"{base}/curated")
        files.write_dead_letters(C.dead_letters(typed, keep=["seq"]), f"{base}/dead_letters")
    finally:
        typed.unpersist()
    return files.scan_curated(spark, f"{base}/curated").select(*C.CURATED_COLUMNS)


def hot_cold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: what the hot path and the cold path keep from the same stream.

    Both sides read each delivered record once (repeats dropped by seq).
    Hot side: accepted records, distinct (device_id, event_ts) items, and
    how many of those the cold rules would not keep: no temperature, a
    temperature outside (-50, 100), or an epoch that is not a plausible time
    (for example milliseconds).  Cold side: curated rows (one per device and
    microsecond event time) and dead letters that carry a device id.  The
    two per-device aggregates are joined on the device id, so the join moves
    one row per device and side, not the records.
    """
    env = distinct_records(spark, data_dir)
    items = H.shape_items(H.classify(env))
    t = F.col("temperature").cast("double")
    ts = F.col("event_ts").cast("double")
    hot = (
        items.groupBy("device_id", "event_ts")
        .agg(F.max_by(F.struct("temperature"), F.col("seq")).alias("w"))
        .select("device_id", "event_ts", F.col("w.temperature").alias("temperature"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("hot_items"),
            F.count_if(F.col("temperature").isNull()).alias("hot_without_temperature"),
            F.count_if(F.col("temperature").isNotNull() & ~C.in_temperature_range(t)).alias("hot_out_of_range"),
            F.count_if(~timefmt.epoch_in_range(ts)).alias("hot_bad_time"),
        )
    )
    curated, dead = stream_to_curated_batch(env)
    cold = curated.groupBy("device_id").agg(F.count(F.lit(1)).alias("cold_rows"))
    cold_dead = keep(dead, F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("cold_dead_letters"))
    out = hot.join(cold, "device_id", "full_outer").join(cold_dead, "device_id", "full_outer")
    counts = ["hot_items", "hot_without_temperature", "hot_out_of_range", "hot_bad_time",
              "cold_rows", "cold_dead_letters"]
    return out.select("device_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
