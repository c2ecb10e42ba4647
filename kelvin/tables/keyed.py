"""Keyed Parquet tables with partition-scoped upserts.

Plain Parquet has no MERGE, so a keyed table is partitioned by a column
derived from its key (a key always lands in one partition) and an upsert
rewrites only the partitions a batch touches:

1. tag the new rows with their partition value;
2. read the existing rows of the touched partitions only (a semi join on the
   partition column: dynamic partition pruning skips the other folders, and
   adaptive execution broadcasts the touched-partition list only when its
   measured size is under the broadcast threshold);
3. keep one row per key, new rows first, then the greatest order;
4. stage the merged rows under the shared folder, cutting the lineage to the
   table being replaced;
5. replace the touched partitions with a dynamic partition overwrite.

Untouched partitions keep their files.  Applying the same batch twice gives
the same table, because the merge is deterministic and keyed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.session import run_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    # A write without rows leaves only its marker.
    return fs.exists(p) and any(not f.getPath().getName().startswith("_") for f in fs.listStatus(p))


def keep_last(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def overwrite_partitions(rows: DataFrame, path: str, part_col: str, clustered: bool = False) -> None:
    """Replace the partitions present in ``rows``; leave the others alone.

    Rows are brought together by partition so each gets few files; the
    ``rebalance`` hint lets adaptive execution split a large partition over
    several tasks instead of one task writing all of it.  ``clustered`` rows
    (read back from ``stage``, whose files already hold one partition each
    and are few per partition) are written as they are, without a shuffle.
    """
    if not clustered:
        rows = rows.hint("rebalance", part_col)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )


def stage(spark: SparkSession, rows: DataFrame, name: str, part_col: str | None = None) -> DataFrame:
    """Write ``rows`` to a new folder under the shared folder and read them back.

    With ``part_col`` the rows are first brought together by partition, so
    each staged partition gets a few files rather than one per upstream task.
    """
    out = run_dir(spark, name)
    if part_col:
        rows = rows.hint("rebalance", part_col)
    w = rows.write.mode("overwrite")
    if part_col:
        w = w.partitionBy(part_col)
    w.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str], order: list[Column],
           part_col: str, part_value: Column, new_wins: bool = True) -> None:
    """Merge ``new_rows`` into the keyed table at ``path`` (see module doc).

    ``order`` ranks rows of one key, best first.  With ``new_wins`` any new
    row beats an existing one (the batch is later than the table); without
    it, old and new rows compete on ``order`` alone.  ``part_value`` derives
    the partition value from the key columns.  The new rows are staged once,
    and their partition values, at most one per partition of the table, prune
    the scan of what is there.
    """
    new = stage(spark, new_rows.withColumn(part_col, part_value), "new-rows").withColumn("_new", F.lit(1))
    cols = [c for c in new_rows.columns]
    if table_exists(spark, path):
        old = spark.read.parquet(path)
        touched = [r[0] for r in new.select(part_col).distinct().toLocalIterator()]
        old = old.filter(F.col(part_col).isin(touched)).select(*cols, part_col).withColumn("_new", F.lit(0))
        both = old.unionByName(new.select(*cols, part_col, "_new"))
    else:
        both = new.select(*cols, part_col, "_new")
    rank = [F.col("_new").desc(), *order] if new_wins else [*order, F.col("_new").desc()]
    merged = keep_last(both, keys, rank).drop("_new")
    staged = stage(spark, merged, "upsert-stage", part_col)
    overwrite_partitions(staged, path, part_col, clustered=True)


def delete_where(spark: SparkSession, path: str, part_col: str, gone: Column, name: str = "sweep") -> None:
    """Rewrite the partitions holding rows matching ``gone`` without them.

    Only partitions with such rows are read and replaced.  A partition left
    with no rows is overwritten by an empty file, which is how Spark
    truncates one partition.  The partition values involved are gathered on
    the driver first: one value per affected partition, a list bounded by
    the table's partition count, and broadcast back as the semi-join filter.
    """
    table = spark.read.parquet(path)
    hit_values = {r[0] for r in table.filter(gone).select(part_col).distinct().toLocalIterator()}
    if not hit_values:
        return
    hit = spark.createDataFrame([(v,) for v in sorted(hit_values)], T.StructType([table.schema[part_col]]))
    kept = table.join(F.broadcast(hit), part_col, "left_semi").filter(~gone)
    staged = stage(spark, kept, f"{name}-stage", part_col)
    kept_values = {r[0] for r in staged.select(part_col).distinct().toLocalIterator()}
    overwrite_partitions(staged, path, part_col, clustered=True)
    data_cols = [f for f in table.schema.fields if f.name != part_col]
    empty = spark.createDataFrame([], T.StructType(data_cols))
    for v in sorted(hit_values - kept_values):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{part_col}={v}")


