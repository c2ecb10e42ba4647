"""Device outages, the restored hot table and reports over unusual numbers."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from kelvin.plans import history, hot_table

ITEM = "device_id string, event_ts decimal(38,18), temperature decimal(38,18), raw string, expires_at bigint, seq bigint"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outages(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW telemetry_history AS SELECT * FROM '{path}/telemetry_history.parquet'")
        want = con.execute(history.DEVICE_OUTAGES_SQL).fetchall()
    got = [tuple(r) for r in history.device_outages(spark, path).collect()]
    assert want and sorted(got) == sorted(want)


def test_outage_across_midnight(spark, workdir):
    times = [dt.datetime(2025, 10, 1, 1), dt.datetime(2025, 10, 1, 8), dt.datetime(2025, 10, 1, 8), dt.datetime(2025, 10, 3, 0, 0, 0, 5)]
    spark.createDataFrame([("a", t) for t in times], "device_id string, event_time timestamp_ntz").write.parquet(f"{workdir}/telemetry_history.parquet")
    got = sorted(tuple(r) for r in history.device_outages(spark, workdir).collect())
    assert got == [("a", times[0], times[1], 25200.0), ("a", times[2], times[3], 144000.000005)]


def test_restored_items(spark, workdir):
    first = '{"device_id":"a","timestamp":1761900000,"temperature":1.5}'
    last = '{"device_id":"a", "timestamp":1761900000}'
    other = '{"device_id":7.0,"timestamp":"1761900000.25","temperature":900}'
    old = '{"device_id":"b","timestamp":1761000000,"temperature":3}'
    rows = [("k2", 1, first + last), ("k1", 9, first), ("k1", 2, other), ("k1", 3, old), ("k1", 4, "{broken")]
    spark.createDataFrame(rows, "object_key string, line_no int, value string").write.parquet(f"{workdir}/archive_lines.parquet")
    got = {tuple(r) for r in hot_table.restore_hot_table(spark, workdir).collect()}
    assert got == {
        ("a", Decimal(1761900000), None, last, 1762159200),
        ("7.0", Decimal("1761900000.25"), Decimal(900), other, 1762159200),
    }


def test_reports_over_very_large_and_very_fine_numbers(spark, workdir):
    rows = [
        ("big", Decimal(1760500000), Decimal("12345678901234567"), "{}", 1760759200, 1),
        ("fine", Decimal("1760500000.000000000000000001"), Decimal("20.5"), "{}", 1760759200, 2),
        ("nanos", Decimal(1760500000000000000), Decimal(1), "{}", 1760500000000259200, 3),
    ]
    spark.createDataFrame(rows, ITEM).write.parquet(f"{workdir}/hot_items.parquet")
    report = {r.device_id: r.avg_temp for r in hot_table.hot_daily_device_report(spark, workdir).collect()}
    assert report == {"big": 12345678901234567.0, "fine": 20.5}
    silent = {r.device_id: r.silent_s for r in hot_table.stale_devices(spark, workdir).collect()}
    assert silent["fine"] == Decimal("1368799.999999999999999999")
    hours = {r.expiry_hour: r["items"] for r in hot_table.expiry_schedule(spark, workdir).collect()}
    assert sorted(hours.values()) == [1, 2] and hours[None] == 1
