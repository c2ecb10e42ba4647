"""File sources and sinks of the cold path.

* raw archive: plain and gzip text files in nested hour folders;
* curated table: Snappy Parquet appended under ``year=/month=/day=``;
* dead letters: JSON files appended beside the curated table;
* reports: CSV with a header, one new folder per execution.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvin.sources.stream import archived_text

PARTITION_COLUMNS = ["year", "month", "day"]


def read_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (any depth, plain or ``.gz``).

    Columns: ``object_key`` (the file's path below ``path``) and ``value``, what a
    producer sent: lines as the stream archive stores them are unwrapped.
    Many small files are grouped into one task by
    ``spark.sql.files.maxPartitionBytes`` / ``openCostInBytes``; gzip files
    cannot be split, so each is read by one task.
    """
    root = path.rstrip("/")
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    file_path = F.col("_metadata.file_path")
    key = F.regexp_replace(file_path, r"^.*?" + _regex_escape(root.split(":", 1)[-1]) + "/", "")
    return lines.select(key.alias("object_key"), archived_text(F.col("value")).alias("value"))


def _regex_escape(s: str) -> str:
    import re

    return re.escape(s)


def cluster_by_day(df: DataFrame, n: int | None = None) -> DataFrame:
    """Bring each day's rows together before a partitioned write.

    With ``n`` this hashes the day into ``n`` partitions (one task per day);
    without it a ``rebalance`` hint lets adaptive execution split a large day
    into several tasks while still keeping files per day few.
    """
    if n is not None:
        return df.repartition(n, *PARTITION_COLUMNS)
    return df.hint("rebalance", *PARTITION_COLUMNS)


def write_curated(df: DataFrame, path: str, n: int | None = None, table: str | None = None) -> None:
    """Append Snappy Parquet partitioned by year/month/day; never overwrites.

    Given the name of the catalog ``table`` over ``path``, the rows are appended by that
    name, so that the catalog learns of new days without searching the folder for them."""
    writer = (
        cluster_by_day(df, n)
        .write.mode("append")
        .option("compression", "snappy")
        .partitionBy(*PARTITION_COLUMNS)
    )
    if table:
        writer.format("parquet").saveAsTable(table)
    else:
        writer.parquet(path)


def write_dead_letters(df: DataFrame, path: str | None) -> bool:
    """Append dead letters as JSON; write nothing for a blank path or no rows.

    Returns whether anything was written.
    """
    # Unlike isEmpty, head stops at the first partition that holds a row.
    if not path or not df.select(F.lit(1)).head(1):
        return False
    df.write.mode("append").json(path)
    return True


def scan_curated(spark: SparkSession, path_or_table: str, schema: StructType | None = None) -> DataFrame:
    """The curated table with its partition columns, by catalog name or folder.

    A folder in which no reading was ever written can only be read with its
    ``schema``, and is then an empty table."""
    if "/" in path_or_table or ":" in path_or_table:
        if schema is not None:
            return spark.read.schema(schema).parquet(path_or_table)
        return spark.read.parquet(path_or_table)
    return spark.table(path_or_table)


def export_csv(df: DataFrame, base: str) -> str:
    """Write ``df`` as CSV with a header at a new folder under ``base``; return it.

    A sorted ``df`` is range-partitioned, so the part files, read in name
    order, keep the sort order without funnelling the report through one task.
    """
    out = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.option("header", True).csv(out)
    return out


def truncate_partitions(spark: SparkSession, path: str, days: DataFrame, schema) -> None:
    """Empty the day partitions listed in ``days`` (year, month, day).

    Each is overwritten by an empty file of ``schema``, which is how Spark
    truncates one partition.  The list holds one row per emptied day.
    """
    empty = spark.createDataFrame([], schema)
    for r in days.toLocalIterator():
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={r[0]}/month={r[1]}/day={r[2]}")
