"""Keyed upserts, retention sweeps, catalog upkeep and compaction."""

import os

from pyspark.sql import functions as F

from kelvin.operators import hot as H
from kelvin.plans import hot_table as HT
from kelvin.sources import files

ITEM = "device_id string, event_ts decimal(38,18), temperature decimal(38,18), raw string, expires_at bigint, seq bigint"


def _items(spark, rows):
    from decimal import Decimal

    def dec(v):
        return None if v is None else Decimal(v)

    return spark.createDataFrame([(d, dec(ts), dec(t), raw, e, s) for d, ts, t, raw, e, s in rows], ITEM)


def _files_under(path):
    out = set()
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out.add(os.path.join(root, n))
    return out


def test_upsert_last_write_wins_and_replay(spark, workdir):
    path = f"{workdir}/hot"
    day0 = 1760540400
    old = _items(spark, [("a", day0, 1, "{}", day0 + 259200, 1), ("b", day0 + 86400 * 3, 2, "{}", 0, 2)])
    HT.write_hot_table(old, path)
    untouched = {f for f in _files_under(path) if "ts_day=" + str((day0 + 86400 * 3) // 86400) in f}
    new = _items(spark, [("a", day0, 5, '{"x":1}', day0 + 259200, 10), ("a", day0, 6, '{"x":2}', day0 + 259200, 11)])
    HT.upsert_items(spark, new, path)
    HT.upsert_items(spark, new, path)
    got = {r["device_id"]: r for r in HT.read_hot_table(spark, path).collect()}
    assert float(got["a"]["temperature"]) == 6 and got["a"]["seq"] == 11
    assert float(got["b"]["temperature"]) == 2
    assert untouched <= _files_under(path)


def test_sweep_removes_expired_only(spark, workdir):
    path = f"{workdir}/hot"
    rows = [("a", 100000, 1, "{}", 200, 1), ("b", 100001, 1, "{}", 500, 2), ("c", 900000, 1, "{}", None, 3)]
    HT.write_hot_table(_items(spark, rows), path)
    HT.sweep_expired(spark, path, 300)
    left = sorted(r["device_id"] for r in HT.read_hot_table(spark, path).collect())
    assert left == ["b", "c"]
    HT.sweep_expired(spark, path, 600)
    assert sorted(r["device_id"] for r in HT.read_hot_table(spark, path).collect()) == ["c"]


def test_latest_per_device_numeric_order(spark):
    rows = [("a", 1760540400, 1, "{}", 1, 1), ("a", 1760540400000, 2, "{}", 1, 2), ("a", 999, 3, "{}", 1, 3)]
    got = H.latest_per_device(_items(spark, rows)).collect()
    assert len(got) == 1 and got[0]["seq"] == 2


def _history(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "telemetry_history.parquet"))


def test_day_report_prunes_partitions(spark, data_root, workdir):
    from kelvin.operators import reports as R

    h = _history(spark, data_root)
    path = f"{workdir}/curated"
    files.write_curated(h, path)
    report = R.daily_avg_temperature(files.scan_curated(spark, path), "2025-10-15")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "ReadSchema: struct<device_id:string,temperature:double>" in plan
