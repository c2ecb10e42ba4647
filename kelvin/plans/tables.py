"""Jobs that publish and maintain the curated history as a catalog table.

Each job writes the ``telemetry_history`` rows as a day-partitioned Parquet
folder under the shared folder (the layout the curation writes), then works
on that folder through the catalog, as a query service would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.functions import timefmt
from kelvin.session import load, run_dir
from kelvin.sources import files
from kelvin.tables import catalog

DEFAULT_DATE = "2025-10-15"
# Day of month from which rows arrive in a later write, in the two-step jobs.
SPLIT_DAY = 16


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry_history")


def write_curated_partitions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the history in two writes (days before the 16th, then the rest)
    as Snappy Parquet under year=/month=/day=, and read the folder back."""
    path = target or f"{run_dir(spark, 'curated')}/device_telemetry"
    h = _history(spark, data_dir)
    files.write_curated(h.filter(F.col("day") < SPLIT_DAY), path)
    files.write_curated(h.filter(F.col("day") >= SPLIT_DAY), path)
    return files.scan_curated(spark, path).select(*h.columns)


def register_history_table(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE,
                           table: str = catalog.DEFAULT_TABLE) -> DataFrame:
    """Write the history folder, register it, and list the table's columns."""
    path = f"{run_dir(spark, 'curated')}/device_telemetry"
    files.write_curated(_history(spark, data_dir), path)
    name = catalog.register_table(spark, path, database, table)
    return catalog.describe_columns(spark, name)


def sync_partitions(spark: SparkSession, data_dir: str, database: str = catalog.DEFAULT_DATABASE,
                    table: str = catalog.DEFAULT_TABLE) -> DataFrame:
    """Register the table while only days before the 16th exist, append the
    remaining days as new folders, then sync and list every partition."""
    path = f"{run_dir(spark, 'curated')}/device_telemetry"
    h = _history(spark, data_dir)
    files.write_curated(h.filter(F.col("day") < SPLIT_DAY), path)
    name = catalog.register_table(spark, path, database, table)
    files.write_curated(h.filter(F.col("day") >= SPLIT_DAY), path)
    return catalog.sync_partitions(spark, name)


def register_and_report(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                        table: str = catalog.DEFAULT_TABLE, database: str = catalog.DEFAULT_DATABASE) -> DataFrame:
    """Register the curated folder, sync its partitions and answer the daily
    per-device average by table name; the report is exported as CSV."""
    timefmt.parse_day(date)
    base = run_dir(spark, "register-and-report")
    path = f"{base}/device_telemetry"
    files.write_curated(_history(spark, data_dir), path)
    name = catalog.register_table(spark, path, database, table)
    catalog.sync_partitions(spark, name)
    report = catalog.report_by_name(spark, name, date)
    files.export_csv(report, f"{base}/reports")
    return report


def partition_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and file sizes per day partition of the written history."""
    path = f"{run_dir(spark, 'curated')}/device_telemetry"
    files.write_curated(_history(spark, data_dir), path)
    return catalog.file_report(spark, path)


# Every history row with the curated table's columns: what a rewrite that
# keeps rows unchanged (two-step append, compaction) reads back.
HISTORY_ROWS_SQL = """
SELECT device_id, temperature, "timestamp", event_time, humidity, firmware, year, month, day
FROM telemetry_history
"""
