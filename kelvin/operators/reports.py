"""Aggregate reports over curated readings.

All reports group on the reading's key columns and leave the aggregation to
Spark's partial/final hash aggregate, so a device sending a third of all
readings costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.functions import timefmt

DAY = ["year", "month", "day"]


def filter_day(df: DataFrame, date: str) -> DataFrame:
    """Rows of one local day, selected on the integer partition columns.

    On a partitioned table this is planned as ``PartitionFilters``; on a flat
    file it becomes pushed-down Parquet filters.
    """
    return df.filter(timefmt.day_filter(date))


def daily_avg_temperature(df: DataFrame, date: str) -> DataFrame:
    """device_id, avg_temp: the unrounded mean temperature per device on ``date``."""
    return (
        df.transform(lambda d: filter_day(d, date))
        .groupBy("device_id")
        .agg(F.avg("temperature").alias("avg_temp"))
    )


def order_by_device(df: DataFrame) -> DataFrame:
    """Sort by device id as text ('sensor-10' precedes 'sensor-2')."""
    return df.orderBy("device_id")


def order_by_avg_temp(df: DataFrame) -> DataFrame:
    """Hottest first; ties by device id."""
    return df.orderBy(F.col("avg_temp").desc(), F.col("device_id").asc())


def device_day_averages(df: DataFrame) -> DataFrame:
    """Mean temperature and reading count per device and local day."""
    return df.groupBy("device_id", *DAY).agg(
        F.avg("temperature").alias("avg_temp"),
        F.count(F.lit(1)).alias("readings"),
    )
