"""Cold path: raw archived readings to the curated, day-partitioned table.

Order of the checks (each step is a ``DataFrame -> DataFrame`` function, so
users compose them with ``DataFrame.transform``):

1. frame lines into JSON records                      (``frame_lines``)
2. type device_id / temperature / timestamp           (``type_readings``)
3. dead letters: malformed, not an object, or a missing / unconvertible field
4. bad time: NaN or out-of-range epoch                (``with_event_time``)
5. out of range: temperature not strictly in (-50, 100)
6. duplicates: one row per (device_id, event_time)    (``dedup_readings``)
7. local date parts                                   (``with_date_parts``)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from kelvin.functions import json_records as J
from kelvin.functions import timefmt
from kelvin.functions.rows import keep

TEMP_LOW = -50.0
TEMP_HIGH = 100.0

CURATED_COLUMNS = ["device_id", "temperature", "timestamp", "event_time", "year", "month", "day"]

def frame_lines(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per JSON record on each line: ``keep`` + position, record, malformed.

    Blank lines give no rows; a line that is not a back-to-back sequence of
    JSON values gives one malformed row holding the whole line.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != text])
    return df.select(*keep, F.inline(J.json_records(F.col(text))))


def type_readings(records: DataFrame) -> DataFrame:
    """Add device_id, temperature, timestamp (typed, null when unconvertible),
    ``reason`` (null for a valid reading) and ``valid``.

    Expects ``record`` and ``malformed`` columns, as made by ``frame_lines``.
    """
    obj = (~F.col("malformed")) & J.is_object(F.col("record"))
    fields = F.when(obj, J.core_fields(F.col("record")))
    names = ["device_id", "temperature", "timestamp"]
    forms = J.with_field_forms(records.withColumn("_f", fields), "_f", names, "record")
    typed = forms.withColumns(
        {
            "device_id": J.device_text("device_id"),
            "temperature": J.numeric_double("temperature"),
            "timestamp": J.numeric_double("timestamp"),
        }
    )
    typed = J.drop_field_forms(typed, names)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~J.is_object(F.col("record")), F.lit("not_object"))
        .when(F.col("device_id").isNull(), F.lit("missing_device_id"))
        .when(F.col("temperature").isNull(), F.lit("missing_temperature"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
    )
    return typed.drop("_f").withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def filter_valid(df: DataFrame) -> DataFrame:
    """Readings whose three fields all converted (an empty device_id passes)."""
    return keep(df, F.col("valid"))


def filter_invalid(df: DataFrame) -> DataFrame:
    """The exact complement of ``filter_valid``: the dead letters."""
    return keep(df, ~F.col("valid"))


def with_event_time(df: DataFrame, tz: str = timefmt.LOCAL_TZ) -> DataFrame:
    """Add the local wall-clock ``event_time``; null for a NaN or out-of-range epoch."""
    return df.withColumn("event_time", timefmt.epoch_to_local(F.col("timestamp"), tz))


def filter_event_time(df: DataFrame) -> DataFrame:
    """Drop readings whose epoch did not convert to a time."""
    return keep(df, F.col("event_time").isNotNull())


def in_temperature_range(t: Column, lo: float = TEMP_LOW, hi: float = TEMP_HIGH) -> Column:
    """Both bounds exclusive; NaN fails (Spark orders NaN above every number)."""
    return (t > F.lit(lo)) & (t < F.lit(hi))


def filter_temperature_range(df: DataFrame, lo: float = TEMP_LOW, hi: float = TEMP_HIGH) -> DataFrame:
    return keep(df, in_temperature_range(F.col("temperature"), lo, hi))


def dedup_order(extra: list[str] | None = None) -> list[Column]:
    """Winner order among readings sharing (device_id, event_time)."""
    cols = [F.col("timestamp").desc(), F.col("temperature").desc()]
    cols += [F.col(c).desc_nulls_last() for c in (extra or [])]
    return cols


def dedup_readings(df: DataFrame, keys: tuple[str, ...] = ("device_id", "event_time"),
                   tiebreak: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest timestamp, then the greatest temperature,
    then the ``tiebreak`` columns, so that reruns pick the same row.

    ``row_number() == 1`` directly over the window lets Spark plan a
    ``WindowGroupLimit`` on both sides of the shuffle (a partial top-1).
    """
    w = Window.partitionBy(*keys).orderBy(*dedup_order(tiebreak))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_date_parts(df: DataFrame) -> DataFrame:
    """Integer year, month, day of the local ``event_time``."""
    return df.withColumns(
        {
            "year": F.year("event_time"),
            "month": F.month("event_time"),
            "day": F.dayofmonth("event_time"),
        }
    )


def with_fate(typed: DataFrame, tz: str = timefmt.LOCAL_TZ) -> DataFrame:
    """Label each typed record: dead_letter, bad_time, out_of_range or kept."""
    t = with_event_time(typed, tz)
    fate = (
        F.when(~F.col("valid"), F.lit("dead_letter"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(~in_temperature_range(F.col("temperature")), F.lit("out_of_range"))
        .otherwise(F.lit("kept"))
    )
    return t.withColumn("fate", fate)


def curate(typed: DataFrame, tz: str = timefmt.LOCAL_TZ, extra: list[str] | None = None) -> DataFrame:
    """Valid, in-range, deduplicated readings with date parts.

    ``typed`` comes from ``type_readings``; ``extra`` names pass-through
    columns kept on the curated rows (and used as the last tie-breakers).
    """
    extra = list(extra or [])
    # Dead letters, bad times and spikes are dropped in one selection; the
    # checks are those of filter_valid, filter_event_time and
    # filter_temperature_range, in that order.
    timed = typed.select(*["valid", "device_id", "temperature", "timestamp"], *extra).transform(
        lambda d: with_event_time(d, tz))
    ok = F.col("valid") & F.col("event_time").isNotNull() & in_temperature_range(F.col("temperature"))
    kept = keep(timed, ok).select(*["device_id", "temperature", "timestamp", "event_time"], *extra)
    return kept.transform(lambda d: dedup_readings(d, tiebreak=extra)).transform(with_date_parts).select(
        *CURATED_COLUMNS[:4], *extra, "year", "month", "day"
    )


def dead_letters(typed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected records with their reason and original text as ``raw``."""
    keep = list(keep or [])
    return filter_invalid(typed).select(
        *keep, "device_id", "temperature", "timestamp", "reason", F.col("record").alias("raw")
    )
