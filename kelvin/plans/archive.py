"""Jobs over the raw archive (the ``archive_lines`` table: one row per line of
each archived file, keyed by ``object_key``).

Each job takes a SparkSession and the folder holding the tables, and returns
a DataFrame; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.functions import json_records as J
from kelvin.functions import timefmt
from kelvin.functions.rows import keep
from kelvin.operators import curate as C
from kelvin.operators import fields as X
from kelvin.operators import reports as R
from kelvin.operators.recover import recover_times
from kelvin.session import load, run_dir
from kelvin.sources import files


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, object_key + one row per framed JSON record."""
    lines = load(spark, data_dir, "archive_lines").select("line_id", "object_key", "value")
    return C.frame_lines(lines, "value", ["line_id", "object_key"])


def typed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.type_readings(archive_records(spark, data_dir))


def frame_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JSON value on each archive line, with its exact text."""
    return archive_records(spark, data_dir).select("line_id", "position", "record", "malformed")


def typed_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record under the fixed reading schema, with a validity flag."""
    return typed_archive(spark, data_dir).select(
        "line_id", "position", "device_id", "temperature", "timestamp", "valid"
    )


def local_day_readings(spark: SparkSession, data_dir: str, tz: str = timefmt.LOCAL_TZ) -> DataFrame:
    """Valid readings with their local event time and date parts; no range check."""
    return (
        typed_archive(spark, data_dir)
        .transform(C.filter_valid)
        .transform(lambda d: C.with_event_time(d, tz))
        .transform(C.filter_event_time)
        .transform(C.with_date_parts)
        .select("line_id", "position", "device_id", "temperature", "timestamp", "event_time",
                "year", "month", "day")
    )


def out_of_range_readings(spark: SparkSession, data_dir: str, lo: float = C.TEMP_LOW,
                          hi: float = C.TEMP_HIGH) -> DataFrame:
    """Readings that curation drops as temperature spikes (NaN included)."""
    return (
        typed_archive(spark, data_dir)
        .transform(C.filter_valid)
        .transform(C.with_event_time)
        .transform(C.filter_event_time)
        .transform(lambda d: keep(d, ~C.in_temperature_range(F.col("temperature"), lo, hi)))
        .transform(C.with_date_parts)
        .select("line_id", "position", "device_id", "temperature", "event_time", "year", "month", "day")
    )


def archive_dead_letters(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every record curation rejects, with its reason and original text, as appended to
    the JSON files in ``target``; without any, no file is written."""
    path = target or f"{run_dir(spark, 'dead-letters')}/json"
    found = C.dead_letters(typed_archive(spark, data_dir), keep=["line_id"])
    return spark.read.schema(found.schema).json(path) if files.write_dead_letters(found, path) else found


def curation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fate counts of one curation run over the whole archive (one row).

    Duplicates are counted as kept readings minus distinct kept keys, which
    is one aggregation with partial (map-side) combining; the final global
    sums are over per-key rows only.
    """
    fates = C.with_fate(typed_archive(spark, data_dir))
    per_key = (
        fates.groupBy(
            F.when(F.col("fate") == "kept", F.col("device_id")).alias("k_dev"),
            F.when(F.col("fate") == "kept", F.col("event_time")).alias("k_time"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("fate") == "dead_letter").alias("dl"),
            F.count_if(F.col("fate") == "bad_time").alias("bt"),
            F.count_if(F.col("fate") == "out_of_range").alias("oor"),
            F.count_if(F.col("fate") == "kept").alias("kept"),
        )
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("dl"), F.lit(0)).cast("bigint").alias("dead_letters"),
        F.coalesce(F.sum("bt"), F.lit(0)).cast("bigint").alias("bad_time"),
        F.coalesce(F.sum("oor"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.coalesce(F.sum(F.when(F.col("kept") > 0, F.col("kept") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(F.col("kept") > 0).cast("bigint").alias("curated"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per archive hour folder and reason."""
    return (
        typed_archive(spark, data_dir)
        .transform(C.filter_invalid)
        .groupBy(F.substring("object_key", 1, 13).alias("folder"), "reason")
        .agg(F.count(F.lit(1)).alias("dead_letters"))
    )


def archive_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive file: hour folder, compression, lines, blank lines, records,
    malformed records and lines packed with several values."""
    lines = load(spark, data_dir, "archive_lines").select("object_key", "value")
    per_line = lines.select(
        "object_key",
        J.is_blank(F.col("value")).alias("blank"),
        J.json_records(F.col("value")).alias("recs"),
    ).select(
        "object_key",
        "blank",
        F.size("recs").alias("n"),
        F.size(F.filter("recs", lambda r: r["malformed"])).alias("bad"),
    )
    agg = per_line.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.sum("n").alias("records"),
        F.sum("bad").alias("malformed"),
        F.count_if(F.col("n") >= 2).alias("packed_lines"),
    )
    parts = F.split(F.col("object_key"), "/")
    hour_utc = F.make_timestamp(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"), parts[3].cast("int"),
        F.lit(0), F.lit(0), F.lit("UTC"),
    )
    return agg.select(
        "object_key",
        F.concat_ws("/", parts[0], parts[1], parts[2], parts[3]).alias("hour_folder"),
        hour_utc.alias("hour_utc"),
        F.col("object_key").endswith(".gz").alias("gzip"),
        F.col("lines").cast("bigint"),
        F.col("blank_lines").cast("bigint"),
        F.col("records").cast("bigint"),
        F.col("malformed").cast("bigint"),
        F.col("packed_lines").cast("bigint"),
    )


def archive_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of archived JSON objects, per JSON type, with counts."""
    recs = keep(archive_records(spark, data_dir), ~F.col("malformed") & J.is_object(F.col("record")))
    fields = recs.select("line_id", "position",
                         F.explode(F.from_json("record", "map<string,variant>")).alias("field", "v"))
    # An object that repeats a field counts once per (field, type): collapse
    # per object first (combined map-side), then count objects.
    per_object = fields.groupBy("line_id", "position", "field", J.json_type(F.col("v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_object.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("objects"))


DEFAULT_DATE = "2025-10-15"
# Days rebuilt by default when reprocessing: the ones resends hit most.
DEFAULT_REPROCESS_DAYS = ["2025-10-10", "2025-10-11", "2025-10-12"]


def curated_rows(typed: DataFrame, stored: T.StructType | None = None) -> DataFrame:
    """Curated rows of typed records, with every other payload field as a column.

    ``typed`` is read twice, first for the names of the fields.  Columns that the table
    has already keep the type that its ``stored`` schema gives them."""
    kept = C.curate(typed, extra=["record"])
    wide = X.with_fields(kept, X.extra_fields(keep(typed, "valid")), stored)
    others = [F.col(f"`{c}`") for c in wide.columns if c not in C.CURATED_COLUMNS]
    return wide.select(*C.CURATED_COLUMNS[:4], *others, *files.PARTITION_COLUMNS)


def curate_run(lines: DataFrame, target: str, dead_letter_path: str | None = None, n: int | None = None) -> T.StructType:
    """One curation run: append curated rows under ``target`` (Snappy Parquet
    by year/month/day, each day's rows brought together) and dead letters as
    JSON under ``dead_letter_path`` when there are any.

    The framed and typed records feed both writes, so they are persisted for
    the run and released afterwards.  Returns the schema of the curated rows.
    """
    known = [c for c in ("line_id", "object_key") if c in lines.columns]
    typed = C.type_readings(C.frame_lines(lines, "value", known)).persist()
    try:
        curated = curated_rows(typed)
        files.write_curated(curated, target, n)
        files.write_dead_letters(C.dead_letters(typed, keep=known), dead_letter_path)
    finally:
        typed.unpersist()
    return curated.schema


def curate_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Curate the whole raw archive in one run; return the curated table as written."""
    base = target or run_dir(spark, "curate-archive")
    lines = load(spark, data_dir, "archive_lines").select("line_id", "object_key", "value")
    schema = curate_run(lines, f"{base}/device_telemetry", f"{base}/dead_letters")
    return files.scan_curated(spark, f"{base}/device_telemetry", schema).select(*C.CURATED_COLUMNS)


def curate_all_fields(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Curate the whole raw archive and list, from the table as written, the value of
    every payload field beyond device, temperature and time that a reading kept."""
    base = target or run_dir(spark, "all-fields")
    lines = load(spark, data_dir, "archive_lines").select("line_id", "object_key", "value")
    schema = curate_run(lines, f"{base}/device_telemetry", f"{base}/dead_letters")
    return X.field_values(files.scan_curated(spark, f"{base}/device_telemetry", schema), ["device_id", "event_time"])


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived readings whose timestamp can be repaired, in the curated table's form."""
    return recover_times(archive_records(spark, data_dir))


def curate_archive_files(spark: SparkSession, source: str, target: str,
                         dead_letter_path: str | None = None) -> DataFrame:
    """Curate every raw archive file under ``source`` (nested hour folders,
    plain or gzip) in one run; return the curated table as written."""
    lines = files.read_raw_archive(spark, source)
    schema = curate_run(lines, target, dead_letter_path)
    return files.scan_curated(spark, target, schema).select(*C.CURATED_COLUMNS)


def curate_and_report(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                      target: str | None = None) -> DataFrame:
    """Raw archive to answer: curate and write the table, then report each
    device's mean temperature on ``date`` from the written table (a pruned
    scan of one day) and export the report as CSV."""
    timefmt.parse_day(date)
    base = target or run_dir(spark, "curate-and-report")
    lines = load(spark, data_dir, "archive_lines").select("line_id", "object_key", "value")
    schema = curate_run(lines, f"{base}/device_telemetry", f"{base}/dead_letters")
    table = files.scan_curated(spark, f"{base}/device_telemetry", schema)
    report = R.daily_avg_temperature(table, date).transform(R.order_by_device)
    files.export_csv(report, f"{base}/reports")
    return report


def reprocess(spark: SparkSession, lines: DataFrame, target: str, days: list[str] | None) -> None:
    """Curate the raw archive again, disregarding earlier progress, and replace
    the chosen days of the curated table (all days when ``days`` is None).

    The rebuilt rows are staged first; then a dynamic partition overwrite
    replaces exactly the staged day partitions.  A chosen day for which the
    archive yields no row is truncated to an empty partition.
    """
    typed = C.type_readings(C.frame_lines(lines, "value", []))
    curated = curated_rows(typed, spark.read.parquet(target).schema)
    if days is not None:
        wanted = None
        for d in days:
            cond = timefmt.day_filter(d)
            wanted = cond if wanted is None else (wanted | cond)
        curated = curated.filter(wanted if wanted is not None else F.lit(False))
    stage_dir = run_dir(spark, "reprocess-stage")
    files.write_curated(curated, stage_dir)
    staged = files.scan_curated(spark, stage_dir, curated.schema)
    (
        files.cluster_by_day(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*files.PARTITION_COLUMNS)
        .parquet(target)
    )
    rebuilt = staged.select(*files.PARTITION_COLUMNS).distinct()
    if days is not None:
        chosen = spark.createDataFrame([timefmt.parse_day(d) for d in days], "year int, month int, day int")
    else:
        chosen = spark.read.parquet(target).select(*files.PARTITION_COLUMNS).distinct()
    emptied = chosen.join(rebuilt, files.PARTITION_COLUMNS, "left_anti")
    data_schema = T.StructType([f for f in staged.schema.fields if f.name not in files.PARTITION_COLUMNS])
    files.truncate_partitions(spark, target, emptied, data_schema)


def reprocess_days(spark: SparkSession, data_dir: str, days: list[str] | None = DEFAULT_REPROCESS_DAYS,
                   target: str | None = None) -> DataFrame:
    """Store the curated history as a day-partitioned table, rebuild ``days``
    from the raw archive, and return the table afterwards."""
    base = target or run_dir(spark, "reprocess")
    table = f"{base}/device_telemetry"
    files.write_curated(load(spark, data_dir, "telemetry_history"), table)
    lines = load(spark, data_dir, "archive_lines").select("line_id", "object_key", "value")
    reprocess(spark, lines, table, days)
    return files.scan_curated(spark, table).select(*C.CURATED_COLUMNS)
