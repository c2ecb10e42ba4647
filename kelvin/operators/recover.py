"""Readings that curation loses only by the form of their timestamp.

Some producers send ISO date text or milliseconds where Unix seconds belong.  Such a
timestamp tells its fault by itself, so the reading can be repaired, unless the same
device has a valid one for that time already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.functions import json_records as J
from kelvin.functions import timefmt
from kelvin.functions.rows import keep
from kelvin.operators import curate as C

ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
RECOVERED_COLUMNS = [*C.CURATED_COLUMNS, "fault"]


def recover_times(records: DataFrame) -> DataFrame:
    """Repaired readings of framed ``records``, one per device and event time.

    ``fault`` is ``iso_text`` or ``milliseconds``.  Of several repaired readings the
    warmest one stays, then the one sent as text.  Valid readings take part in the same
    grouping and win, so their times need no join."""
    names = ["device_id", "temperature", "timestamp"]
    whole = keep(records, ~F.col("malformed") & J.is_object(F.col("record"))).select("record")
    forms = J.with_field_forms(whole.withColumn("_f", J.core_fields(F.col("record"))), "_f", names, "record")
    sent = forms.select(
        J.device_text("device_id").alias("device_id"),
        J.numeric_double("temperature").alias("temperature"),
        J.numeric_double("timestamp").alias("number"),
        J.numeric_decimal("timestamp").alias("exact"),
        F.when(F.col("_timestamp_t") == "string", F.col("_timestamp_s")).alias("text"),
    )
    instant = F.when(F.col("text").rlike(ISO_SECONDS), F.col("text")).try_cast("timestamp")
    in_ms = (F.col("number") >= timefmt.MAX_EPOCH) & (F.col("number") < timefmt.MAX_EPOCH * 1000)
    # Fifteen digits before the point and eighteen after it stay exact times 1000.
    micros = F.floor(F.when(in_ms, F.col("exact")).try_cast("decimal(33,18)") * F.lit(1000).cast("decimal(4,0)")).cast("bigint")
    timed = sent.withColumns({"iso": F.unix_micros(instant), "ms": micros, "plain": timefmt.epoch_in_range(F.col("number"))})
    timestamp = F.when(F.col("plain"), F.col("number")).otherwise(F.coalesce(F.col("iso") / 1e6, F.col("number") / 1000))
    repaired = timefmt.instant_to_local(F.timestamp_micros(F.coalesce("iso", "ms")))
    timed = timed.select(
        "device_id",
        "temperature",
        timestamp.alias("timestamp"),
        F.when(F.col("plain"), timefmt.epoch_to_local(F.col("number"))).when(timefmt.epoch_in_range(timestamp), repaired).alias("event_time"),
        F.coalesce("plain", F.lit(False)).alias("plain"),
        F.col("iso").isNotNull().alias("iso"),
    )
    usable = F.col("device_id").isNotNull() & F.col("event_time").isNotNull() & C.in_temperature_range(F.col("temperature"))
    best = F.max(F.struct("plain", "temperature", "iso", "timestamp")).alias("best")
    found = keep(timed, usable).groupBy("device_id", "event_time").agg(best).where(~F.col("best.plain"))
    fault = F.when(F.col("best.iso"), "iso_text").otherwise("milliseconds").alias("fault")
    return found.select("device_id", "best.temperature", "best.timestamp", "event_time", fault).transform(C.with_date_parts).select(*RECOVERED_COLUMNS)
