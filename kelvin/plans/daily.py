"""The cold path run day by day, with reports that late readings revise.

Each run curates what arrived on one Tokyo day and marks its rows with that day, so the
table can be read as it stood after any run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import timefmt
from kelvin.operators import curate as C
from kelvin.operators import reports as R
from kelvin.plans import stream_records as SR
from kelvin.session import load, run_dir
from kelvin.sources import files, stream
from kelvin.tables import catalog

TABLE_SCHEMA = "device_id STRING, temperature DOUBLE, timestamp DOUBLE, event_time TIMESTAMP_NTZ, run_date DATE"


def hours_of(day: dt.date) -> list[str]:
    """The archive's hour folders (UTC) of one Tokyo day."""
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(seconds=timefmt.LOCAL_OFFSET_S)
    return [f"{start + dt.timedelta(hours=h):%Y/%m/%d/%H}" for h in range(24)]


def curate_day(spark: SparkSession, archive: str, folders: list[str], day: dt.date, table: str, dead_letters: str,
               name: str | None = None) -> None:
    """Curate the payloads in some hour folders and append them as the run of ``day``.
    Without valid readings the table stays as it is. New days become partitions of the
    catalog table ``name``, if given."""
    payloads = stream.read_archived_payloads(spark, [f"{archive}/{f}" for f in folders])
    typed = SR.curation_columns(SR.payload_readings(payloads)).persist()
    try:
        files.write_curated(C.curate(typed).withColumn("run_date", F.lit(day)), table, table=name)
        files.write_dead_letters(C.dead_letters(typed, keep=["seq"]), dead_letters)
    finally:
        typed.unpersist()


def revisions(table: DataFrame) -> DataFrame:
    """Per device and event date: mean temperature and readings as published by the run
    of that date, and as the table has them now."""
    published = F.when(F.col("run_date") <= F.col("event_date"), F.col("temperature"))
    return table.withColumn("event_date", F.to_date("event_time")).groupBy("device_id", "event_date").agg(
        F.avg(published).alias("published_avg"),
        F.count(published).alias("published_readings"),
        F.avg("temperature").alias("final_avg"),
        F.count("temperature").alias("final_readings"),
    )


def daily_report_revisions(spark: SparkSession, data_dir: str, target: str | None = None, database: str = catalog.DEFAULT_DATABASE,
                           table: str = "device_telemetry_daily") -> DataFrame:
    """Archive the whole stream by arrival hour, run the cold path for each Tokyo day of
    arrival, publish that day's report as CSV after its run, and return how later runs
    revised the reports."""
    base = target or run_dir(spark, "daily")
    folders = stream.write_hour_folders(stream.archive_rows(load(spark, data_dir, "sensor_records")), f"{base}/archive")
    path = f"{base}/device_telemetry"
    name = catalog.register_table(spark, path, database, table, TABLE_SCHEMA)
    first_hours = [dt.datetime.strptime(f, "%Y/%m/%d/%H") + dt.timedelta(seconds=timefmt.LOCAL_OFFSET_S) for f in folders]
    for day in sorted({h.date() for h in first_hours}):
        own = sorted(set(folders).intersection(hours_of(day)))
        curate_day(spark, f"{base}/archive", own, day, path, f"{base}/dead_letters", name)
        spark.catalog.refreshTable(name)
        report = R.daily_avg_temperature(spark.table(name), day.isoformat()).transform(R.order_by_device)
        files.export_csv(report, f"{base}/reports/{day}")
    return revisions(spark.table(name))
