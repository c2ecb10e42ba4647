"""Hourly series, unusual readings, one id per device and changed column types, over
readings made up for the test."""

import datetime as dt
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from kelvin.plans import history, series

SCHEMA = ("device_id string, temperature double, timestamp double, event_time timestamp_ntz, humidity double, "
          "firmware string, year int, month int, day int")
START = dt.datetime(2025, 10, 30, 20)


def _row(device, second, temperature, later=0.0, humidity=None):
    t = START + dt.timedelta(seconds=second)
    stamp = t.timestamp() + later
    return (device, float(temperature), stamp, t, humidity, "1.0", t.year, t.month, t.day)


def _odd_rows():
    rows = [
        _row("a", 0, 10), _row("a", 0, 10), _row("a", 0, 11, 1e-6),  # on the hour, stored three times
        _row("a", 5.5 * 3600, 20.5), _row("a", 11.5 * 3600, 3),  # across midnight; gap of exactly six hours
        _row("a", 17.5 * 3600 + 0.000001, 9), _row("a", 17.6 * 3600, 400),  # gap a microsecond too long; out of range
        _row("A ", 0, 12), _row(" A", 60, 12), _row("b", 1800, 5), _row("c", 86400 * 9, float("nan")),
    ]
    steady = [_row("hot", 3000 * i, 20 + (i % 7) / 100) for i in range(400)]
    return rows + steady + [_row("hot", 3000 * 300 + 7, 25.5), _row("hot", 3000 * 390 + 7, 14.2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("readings"))
    spark.createDataFrame(_odd_rows(), SCHEMA).coalesce(2).write.parquet(f"{path}/telemetry_history.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/empty/telemetry_history.parquet")
    return path


def _plain(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("job, sql", [
    (series.hourly_device_series, series.HOURLY_DEVICE_SERIES_SQL),
    (series.unusual_readings, series.UNUSUAL_READINGS_SQL),
])
def test_series_equal_their_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW telemetry_history AS FROM read_parquet('{folder}/telemetry_history.parquet/*.parquet')")
    want = _plain(con.execute(sql).fetchall())
    assert want and _plain(job(spark, folder).collect()) == want
    assert job(spark, f"{folder}/empty").count() == 0


def test_gaps_are_filled_only_when_short(spark, folder):
    rows = series.hourly_device_series(spark, folder).where("device_id = 'a'").orderBy("hour").collect()
    hours = [(r.hour - START).total_seconds() / 3600 for r in rows]
    assert hours == [*range(0, 12)]
    assert rows[0].temperature == 11 and min(r.temperature for r in rows) >= 3


def test_devices_get_one_id(spark, folder, workdir):
    out = f"{workdir}/unified"
    got = history.unify_device_ids(spark, folder, out)
    ids = {r[0]: r[1] for r in got.groupBy("device_id").count().collect()}
    # 'a' has more rows than 'A ' and the one after an em space; the reading at 0 is kept once.
    assert ids == {"a": 6, "b": 1, "c": 1, "hot": 402}
    assert "firmware" in spark.read.parquet(out).columns
    spark.read.parquet(out).write.parquet(f"{workdir}/again/telemetry_history.parquet")
    again = history.unify_device_ids(spark, f"{workdir}/again")
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0
