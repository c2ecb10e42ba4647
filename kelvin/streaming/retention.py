"""A hot table that hands its items on as they expire, while the stream runs.

The table is partitioned by the hour in which items expire. As stream time (the
greatest arrival time seen) passes, only the hours that it has passed are read; their
expired items go to a feed for long-term storage and leave the table.

Each batch writes its part of the feed before it touches the table, and a part that is
complete is never written again. A batch repeated after a stop therefore removes what
is left to remove and loses or repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.operators import hot as H
from kelvin.streaming.jobs import _jfs, process_in_batches
from kelvin.tables import keyed

PART = "expires_hour"
COLUMNS = [*H.ITEM_COLUMNS, "arrival_ts"]
FEED_COLUMNS = ["device_id", "event_ts", "temperature", "raw", "expires_at"]

# Items that expire after 2100 come from timestamps in finer units than seconds. By the
# hour each would get a partition of its own, so they are spread over a few instead.
FAR = 4102444800
FAR_PARTITIONS = 64


def expiry_hour(event_ts: Column, expires_at: Column) -> Column:
    spread = F.lit(FAR) + F.pmod(F.xxhash64(event_ts), F.lit(FAR_PARTITIONS))
    return F.when(expires_at < FAR, F.floor(expires_at / 3600)).otherwise(spread).cast("bigint")


def _clock(spark: SparkSession, path: str) -> int | None:
    return spark.read.parquet(path).first()[0] if keyed.table_exists(spark, path) else None


def expire_batch(batch: DataFrame, batch_id: int, table: str, feed: str, checkpoint: str) -> None:
    """Take one batch into the hot table and hand on what has expired by its end."""
    spark = batch.sparkSession
    records = keyed.stage(spark, H.shape_items(H.classify(batch), extra=("arrival_ts",)), "arrived-items")
    before = _clock(spark, f"{checkpoint}/clock/batch_id={batch_id - 1}")
    seconds = F.floor(F.unix_micros(F.max("arrival_ts")) / 1_000_000)
    batch.agg(F.greatest(seconds, F.lit(before).cast("bigint")).alias("now")).write.mode("overwrite").parquet(
        f"{checkpoint}/clock/batch_id={batch_id}")
    now = _clock(spark, f"{checkpoint}/clock/batch_id={batch_id}")
    if now is None:
        return

    expired = F.col("expires_at") <= now
    # Earlier hours were emptied by earlier batches.
    due = expired & (F.col(PART) <= now // 3600)
    if before is not None:
        due = due & (F.col(PART) >= before // 3600)
    out = f"{feed}/batch_id={batch_id}"
    fs, complete = _jfs(spark, f"{out}/_SUCCESS")
    if not fs.exists(complete):
        removed = records.where(expired).select(*COLUMNS)
        if keyed.table_exists(spark, table):
            removed = removed.unionByName(spark.read.parquet(table).where(due).select(*COLUMNS))
        H.last_write_wins(removed).write.mode("overwrite").parquet(out)

    live = records.where(H.not_expired(now)).select(*COLUMNS)
    keyed.upsert(spark, live, table, ["device_id", "event_ts"], [F.col("seq").desc()], PART,
                 expiry_hour(F.col("event_ts"), F.col("expires_at")), new_wins=False)
    if keyed.table_exists(spark, table):
        keyed.delete_where(spark, table, PART, due, "expired")


def expire_continuously(records: DataFrame, table: str, feed: str, checkpoint: str,
                        interval: str = "1 minute", available_now: bool = False) -> StreamingQuery:
    """Keep the hot table at ``table`` and append items to ``feed`` as they expire."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        expire_batch(batch, batch_id, table, feed, checkpoint)

    return process_in_batches(records, apply, checkpoint, interval, available_now, "expiry")


def read_removed(spark: SparkSession, feed: str) -> DataFrame:
    """One row per removed item, as its last write left it.

    A record that arrives after its item has gone is handed on at once, so an item may
    be in the feed more than once."""
    items = H.last_write_wins(spark.read.parquet(feed))
    arrived = F.floor(F.unix_micros("arrival_ts") / 1_000_000)
    removed_at = F.when(F.col("expires_at") > arrived, F.timestamp_seconds("expires_at")).otherwise(F.col("arrival_ts"))
    return items.select(*FEED_COLUMNS, removed_at.alias("removed_at"))
