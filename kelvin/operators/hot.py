"""Hot path: stream records to the keyed, expiring table of recent readings.

Per record (checks in this order, the first that fires decides):

* ``failed / bad_base64``  data is not strict base64;
* ``failed / bad_utf8``    the bytes are not UTF-8;
* ``failed / bad_json``    the text is not one JSON object (empty included);
* ``skipped / missing_key`` device_id or timestamp absent or JSON null;
* ``failed / bad_number``  timestamp, or a non-null temperature, is not a JSON
  number or numeric text, is NaN or infinite, or has 20+ integer digits;
* ``accepted``             otherwise.  No range check on temperature.

Accepted records become items keyed by (device_id, event_ts); for a key the
item with the greatest sequence number wins and replaces the whole item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from kelvin.functions import codec
from kelvin.functions import json_records as J
from kelvin.functions import timefmt
from kelvin.functions.rows import keep

ITEM_COLUMNS = ["device_id", "event_ts", "temperature", "raw", "expires_at", "seq"]
DECIMAL = "decimal(38,18)"


def decode_envelopes(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``payload`` (UTF-8 text of strict base64, else null) and ``status``."""
    return df.withColumns(
        {"payload": codec.decoded_text(F.col(data)), "status": codec.decode_status(F.col(data))}
    )


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``is_object`` and the variant ``fields`` of a payload holding exactly
    one JSON object (null otherwise)."""
    recs = J.json_records(F.col(payload))
    first = F.get(recs, 0)
    one_object = (
        (F.size(recs) == 1) & (~first["malformed"]) & J.is_object(first["record"])
    )
    return df.withColumn("is_object", F.coalesce(one_object, F.lit(False))).withColumn(
        "fields", F.when(F.col("is_object"), J.core_fields(F.col(payload)))
    )


def classify(df: DataFrame, data: str = "data") -> DataFrame:
    """Decode, parse and classify records: adds payload, fields, outcome, reason,
    device_id, event_ts, temperature (exact decimals) for accepted records."""
    return classify_payloads(decode_envelopes(df, data))


def classify_payloads(df: DataFrame) -> DataFrame:
    """``classify`` for records whose text is already in ``payload``; ``status``
    is ``ok`` where decoding it went well."""
    names = ["device_id", "temperature", "timestamp"]
    d = J.with_field_forms(parse_payloads(df), "fields", names)
    d = d.withColumns(
        {
            "_ts_dec": J.numeric_decimal("timestamp"),
            "_temp_missing": J.is_missing("temperature"),
            "_temp_dec": J.numeric_decimal("temperature"),
            "_key_missing": J.is_missing("device_id") | J.is_missing("timestamp"),
            "_dev": J.device_text_any("device_id"),
        }
    )
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("_key_missing"), F.lit("missing_key"))
        .when(F.col("_ts_dec").isNull() | (~F.col("_temp_missing") & F.col("_temp_dec").isNull()),
              F.lit("bad_number"))
    )
    d = d.withColumn("reason", reason)
    outcome = (
        F.when(F.col("reason").isNull(), F.lit("accepted"))
        .when(F.col("reason") == "missing_key", F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    d = d.withColumn("outcome", outcome)
    accepted = F.col("outcome") == "accepted"
    return J.drop_field_forms(
        d.withColumns(
            {
                "device_id": F.when(accepted, F.col("_dev")),
                "event_ts": F.when(accepted, F.col("_ts_dec")),
                "temperature": F.when(accepted & ~F.col("_temp_missing"), F.col("_temp_dec")),
            }
        ).drop("_ts_dec", "_temp_missing", "_temp_dec", "_key_missing", "_dev"),
        names,
    )


def expires_at(event_ts: Column, retention_s: int = timefmt.RETENTION_S) -> Column:
    """Event time truncated toward zero to whole seconds, plus the retention."""
    return F.try_add(event_ts.try_cast("bigint"), F.lit(retention_s).cast("bigint"))


def shape_items(classified: DataFrame, seq: str = "seq", retention_s: int = timefmt.RETENTION_S,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records as sparse items: exact decimals, raw payload, expiry, and
    the records' ``extra`` columns."""
    return keep(classified, F.col("outcome") == "accepted").select(
        F.col(seq).alias("seq") if seq != "seq" else F.col("seq"),
        "device_id",
        F.col("event_ts").cast(DECIMAL).alias("event_ts"),
        F.col("temperature").cast(DECIMAL).alias("temperature"),
        F.col("payload").alias("raw"),
        expires_at(F.col("event_ts"), retention_s).alias("expires_at"),
        *extra,
    )


def last_write_wins(items: DataFrame, order: list[Column] | None = None,
                    keys: tuple[str, ...] = ("device_id", "event_ts")) -> DataFrame:
    """One item per key: the greatest ``order`` (default: greatest seq).

    Keys are (device, event time) pairs, so even a device that sends a third
    of all readings spreads over many keys and the shuffle stays balanced.
    """
    order = order or [F.col("seq").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return items.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def not_expired(now: int | Column) -> Column:
    """Items kept at ``now`` (Unix seconds): no expiry, or expiry after now."""
    now_c = now if isinstance(now, Column) else F.lit(now)
    return F.col("expires_at").isNull() | (F.col("expires_at") > now_c)


def expire_items(items: DataFrame, now: int) -> DataFrame:
    return items.filter(not_expired(now))


def latest_per_device(items: DataFrame) -> DataFrame:
    """The newest item (greatest event_ts, as a number) of every device.

    ``max_by`` keeps this a hash aggregate with map-side partial results, so
    a device holding a third of all items costs one partial row per task.
    """
    latest = items.groupBy("device_id").agg(
        F.max_by(F.struct(*[c for c in ITEM_COLUMNS if c != "device_id"]), F.col("event_ts")).alias("i")
    )
    return latest.select("device_id", "i.*")


def device_history(items: DataFrame, device_id: str, start=None, end=None) -> DataFrame:
    """One device's items in event_ts order, within [start, end)."""
    cond = F.col("device_id") == F.lit(device_id)
    if start is not None:
        cond = cond & (F.col("event_ts") >= F.lit(start).cast(DECIMAL))
    if end is not None:
        cond = cond & (F.col("event_ts") < F.lit(end).cast(DECIMAL))
    return items.filter(cond).orderBy("event_ts")


def item_document(items: DataFrame) -> DataFrame:
    """Each item as a sparse JSON document; ``to_json`` omits null attributes."""
    return items.select(
        "device_id",
        "event_ts",
        F.to_json(F.struct("device_id", "event_ts", "temperature", "raw", "expires_at")).alias("document"),
    )


def batch_outcome_counts(classified: DataFrame, batch: str = "batch_id") -> DataFrame:
    """accepted, skipped and failed counts per batch."""
    return classified.groupBy(batch).agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
