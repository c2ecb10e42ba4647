"""Streams that remember: silent devices, expiring items, batches capped by records."""

import base64
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from kelvin.operators import hot as H
from kelvin.sources import stream
from kelvin.streaming import retention

T0 = dt.datetime(2025, 10, 15)
EPOCH = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
HOUR = 3600


def _record(seq, device, second, payload="{}"):
    data = base64.b64encode(payload.encode()).decode()
    return (seq, "shard-0", device, data, T0 + dt.timedelta(seconds=second))


def _append(spark, folder, rows, modified):
    """Add one file that was last changed at ``modified``."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, stream.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        os.utime(f"{folder}/{name}", (modified, modified))


def _reading(seq, device, timestamp, temperature, arrival):
    payload = json.dumps({"device_id": device, "timestamp": timestamp, "temperature": temperature})
    return _record(seq, device, arrival, payload)


def test_expired_items_leave_the_table_for_the_feed(spark, workdir):
    table, feed, ckpt = f"{workdir}/hot", f"{workdir}/feed", f"{workdir}/ckpt"
    day = 86400
    batches = [
        [_record(1, "x", 0, "not json")],
        [_reading(2, "a", EPOCH, 1, 0), _reading(3, "b", EPOCH + day, 2, 10), _reading(4, "m", EPOCH * 1000, 3, 10)],
        [_reading(5, "a", EPOCH, 4, 3 * day)],  # expires at this very second
        [_reading(6, "a", EPOCH, 5, 3 * day + 5), _reading(1, "a", EPOCH, 6, 3 * day + 6)],  # too late for the table
    ]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, stream.ENVELOPE_SCHEMA)
        for _ in range(2):  # a batch may be run again after a stop
            retention.expire_batch(batch, number, table, feed, ckpt)
        if number == 2:
            first = retention.read_removed(spark, feed).collect()
    assert [(r.device_id, int(r.temperature), r.removed_at) for r in first] == [("a", 4, T0 + dt.timedelta(days=3))]
    last = retention.read_removed(spark, feed).collect()
    assert [(r.device_id, int(r.temperature), r.removed_at) for r in last] == [
        ("a", 5, T0 + dt.timedelta(days=3, seconds=5))]
    assert sorted(r.device_id for r in spark.read.parquet(table).select(*H.ITEM_COLUMNS).collect()) == ["b", "m"]
