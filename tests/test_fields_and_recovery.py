"""Extra payload fields, repaired timestamps and day-by-day runs, each against a plain
Python version over readings made up for the tests."""

import base64
import datetime as dt
import glob
import json
from collections import defaultdict

import pytest
from kelvin.plans import archive, daily
from kelvin.sources import files

T0 = 1760540400  # 2025-10-16 00:00 in Tokyo
TOKYO = dt.timedelta(hours=9)


def local(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(seconds * 1_000_000)) + TOKYO


def archive_folder(spark, path, values: list[str]) -> str:
    rows = [(i, "2025/10/15/15/a", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "line_id long, object_key string, line_no int, value string").write.parquet(f"{path}/archive_lines.parquet")
    return str(path)


def reading(device, temperature, timestamp, **more) -> str:
    return json.dumps({"device_id": device, "temperature": temperature, "timestamp": timestamp, **more}, ensure_ascii=False)


ODD_FIELDS = ["Humidity", "humidity", "event_time", "year", "a.b", "b c", "", "größe", "%41", "%", "x,y;{}=\n", "device_ID", "select", "数"]


def flat(name: str, value) -> list[tuple]:
    if isinstance(value, dict):
        return [x for k, v in value.items() for x in flat(f"{name}.{k}", v)]
    if isinstance(value, list):
        return [x for i, v in enumerate(value) for x in flat(f"{name}.{i}", v)]
    if value is None:
        return []
    if isinstance(value, bool):
        return [(name, str(value).lower(), None)]
    return [(name, value, None)] if isinstance(value, str) else [(name, None, float(value))]


def test_all_fields_are_kept(spark, tmp_path):
    kept = [
        {f: i for i, f in enumerate(ODD_FIELDS)},
        {"humidity": "n/a", "meta": {"fw": "1.2", "list": [1, {"deep": [True, None, "}{"]}], "none": {}}},
        {"humidity": None, "note": "it's [here]", "big": 1e300, "flag": False},
        {},
    ]
    lines = [reading("a", 20, T0 + i, **more) for i, more in enumerate(kept)]
    lines[1] += lines.pop(2)  # two on one line
    lines += [
        reading("a", 19, T0, lost=1), reading("a", 500, T0 + 60, lost=2), reading(None, 20, T0 + 61, lost=3), "[1]", '{"lost": 4', "",
        '{"device_id":"b","temperature":1,"timestamp":%d,"twice":1,"twice":2}' % T0,
        reading("c", 1, T0, pick="a"), reading("c", 1, T0, pick="b"),
    ]
    want = {("a", local(T0 + i), *x) for i, more in enumerate(kept) for f, v in more.items() for x in flat(f, v)}
    want |= {("b", local(T0), "twice", None, 2.0), ("c", local(T0), "pick", "b", None)}
    got = archive.curate_all_fields(spark, archive_folder(spark, tmp_path, lines)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_readings_without_other_fields(spark, tmp_path):
    assert archive.curate_all_fields(spark, archive_folder(spark, tmp_path, [reading("a", 20, T0), ""])).count() == 0


def test_rebuilt_days_keep_the_types_of_the_table(spark, tmp_path):
    table = f"{tmp_path}/table"
    old = spark.sql(f"SELECT 'a' device_id, 1D temperature, {T0}D timestamp, timestamp_ntz'2025-10-16' event_time, 40D humidity, 2025 year, 10 month, 16 day")
    files.write_curated(old, table)
    lines = spark.createDataFrame([(reading("a", 20, T0, humidity=50, fan="on"),), (reading("b", 20, T0, humidity="wet"),)], "value string")
    archive.reprocess(spark, lines, table, ["2025-10-16"])
    got = spark.read.option("mergeSchema", "true").parquet(table).selectExpr("device_id", "humidity", "fan::string")
    assert got.schema["humidity"].dataType.simpleString() == "double"
    assert sorted(map(tuple, got.collect())) == [("a", 50.0, "on"), ("b", None, None)]


def test_repaired_timestamps(spark, tmp_path):
    iso = "2025-10-15T15:00:07Z"
    lines = [
        reading("a", 20, iso), reading("a", 21, (T0 + 7) * 1000),  # the warmer one stays
        reading("b", 20, iso), reading("b", 20, (T0 + 7) * 1000),  # as warm: the text stays
        reading("c", 20, iso), reading("c", -49, T0 + 7),  # valid already
        reading("d", 20, iso), reading("d", 100, T0 + 7),  # the other one is out of range
        reading("e", "20.5", f"{T0}123.4567"), reading(7, 1, T0 * 1000 + 0.5), reading("f", 20, 253402214400),
        reading("x", 20, 253402214400000), reading("x", 200, iso), reading(None, 1, iso), reading("x", None, iso),
        *(reading("x", 20, t) for t in ("2025-02-30T00:00:00Z", "2025-10-15T24:00:00Z", "2025-10-15 15:00:07Z", "2025-10-15T15:00:07", iso + "\n", "9999-12-31T23:00:00Z", "NaN", None, True)),
        "[" + reading("x", 20, iso) + "]", reading("x", 20, iso)[:-1],
    ]
    got = archive.recover_dead_letters(spark, archive_folder(spark, tmp_path, lines)).collect()
    at = local(T0 + 7)
    want = {
        ("a", 21.0, T0 + 7.0, at, "milliseconds"), ("b", 20.0, T0 + 7.0, at, "iso_text"), ("d", 20.0, T0 + 7.0, at, "iso_text"),
        ("e", 20.5, T0 + 0.1234567, local(T0) + dt.timedelta(microseconds=123456), "milliseconds"),
        ("7", 1.0, T0 + 0.0005, local(T0) + dt.timedelta(microseconds=500), "milliseconds"),
        ("f", 20.0, 253402214.4, local(253402214.4), "milliseconds"),
    }
    assert {(r.device_id, r.temperature, r.timestamp, r.event_time, r.fault) for r in got} == want and len(got) == len(want)
    assert all((r.year, r.month, r.day) == (r.event_time.year, r.event_time.month, r.event_time.day) for r in got)


def test_reports_and_their_revisions(spark, tmp_path):
    """Arrivals of three days; the second brings nothing valid."""
    day = 86400
    sent = [  # (arrival, device, temperature, event time)
        (T0 + 10, "a", 20, T0 + 1), (T0 + 11, "a", 20, T0 + 1), (T0 + 12, "a", 30, T0 - 5), (T0 + day - 1, "b", 10, T0 + 5),
        (T0 + day, "a", 300, T0 + 9),
        (T0 + 2 * day, "a", 40, T0 + 2), (T0 + 2 * day + 1, "a", 20, T0 + 1), (T0 + 2 * day + 2, "c", 5, T0 + 3), (T0 + 2 * day + 3, "a", 1, T0 + 2 * day),
    ]
    rows = [(i, base64.b64encode(reading(d, t, e).encode()).decode(), dt.datetime.fromtimestamp(a, dt.UTC)) for i, (a, d, t, e) in enumerate(sent)]
    odd = ["", "not base64", "e30=", base64.b64encode(b"\xff").decode(), reading("x", 1, T0), base64.b64encode((reading("y", 1, T0) * 2).encode()).decode()]
    rows += [(100 + i, data, rows[4][2]) for i, data in enumerate(odd)]
    columns = "seq long, data string, arrival_ts timestamp"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/data/sensor_records.parquet")

    stored = defaultdict(set)  # by run, one per device and event time
    for a, d, t, e in sent:
        if t < 100:
            stored[local(a).date()].add((d, e, t))
    want = {}
    for d, date in {(d, local(e).date()) for run in stored.values() for d, e, _ in run}:
        final = [t for run in stored.values() for x, e, t in run if (x, local(e).date()) == (d, date)]
        first = [t for at, run in stored.items() if at <= date for x, e, t in run if (x, local(e).date()) == (d, date)]
        want[d, date] = (sum(first) / len(first) if first else None, len(first), sum(final) / len(final), len(final))

    base = f"{tmp_path}/out"
    got = daily.daily_report_revisions(spark, f"{tmp_path}/data", base).collect()
    assert {(r.device_id, r.event_date): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert glob.glob(f"{base}/archive/2025/10/15/15/*.gz") and glob.glob(f"{base}/dead_letters/*.json")
    first_report = spark.read.option("header", True).csv(glob.glob(f"{base}/reports/2025-10-16/*")[0])
    assert [tuple(r) for r in first_report.collect()] == [("a", "20.0"), ("b", "10.0")]
    assert {r.run_date for r in spark.read.parquet(f"{base}/device_telemetry").select("run_date").collect()} == set(stored)


def test_batch_curation_reads_what_the_stream_archive_wrote(spark, tmp_path):
    from kelvin.sources import stream

    rows = [(i, base64.b64encode(reading(f"d{i}", 20, T0 + i, note="line\nbreak").encode()).decode(), dt.datetime.fromtimestamp(T0, dt.UTC)) for i in range(5)]
    records = spark.createDataFrame(rows, "seq long, data string, arrival_ts timestamp")
    stream.write_archive_batch(stream.archive_rows(records), f"{tmp_path}/archive")
    got = archive.curate_archive_files(spark, f"{tmp_path}/archive", f"{tmp_path}/table", f"{tmp_path}/dead").collect()
    assert sorted(r.device_id for r in got) == [f"d{i}" for i in range(5)] and not glob.glob(f"{tmp_path}/dead")
