"""Single-payload outcomes on both paths, and two-reading cases."""

import base64

import pytest
from pyspark.sql import functions as F

from kelvin.operators import curate as C
from kelvin.operators import hot as H

# (payload, cold outcome: "Y/M/D" partition or fate, hot outcome: expires_at or outcome)
CASES = [
    ('{"device_id":"a","temperature":20,"timestamp":1760540399.5}', "2025/10/15", 1760799599),
    ('{"device_id":"a","temperature":20,"timestamp":1760540400}', "2025/10/16", 1760799600),
    ('{"device_id":"a","temperature":20,"timestamp":1767193200}', "2026/1/1", 1767452400),
    ('{"device_id":"a","temperature":0,"timestamp":1709132400}', "2024/2/29", 1709391600),
    ('{"device_id":7,"temperature":"21.5","timestamp":"1760540400"}', "2025/10/16", 1760799600),
    ('{"device_id":"b","temperature":99.99,"timestamp":1760540400,"humidity":40}', "2025/10/16", 1760799600),
    ('{"device_id":"c","temperature":100,"timestamp":1760540400}', "out_of_range", 1760799600),
    ('{"device_id":"d","temperature":-50,"timestamp":1760540400}', "out_of_range", 1760799600),
    ('{"device_id":"e","timestamp":1760540400}', "dead_letter", 1760799600),
    ('{"device_id":"f","temperature":"hot","timestamp":1760540400}', "dead_letter", "failed"),
    ('{"temperature":20,"timestamp":1760540400}', "dead_letter", "skipped"),
    ('{"device_id":"g","temperature":20,"timestamp":null}', "dead_letter", "skipped"),
    ('{"device_id":"h","temperature":20,"timestamp":"2025-10-15T15:00:00Z"}', "dead_letter", "failed"),
    ('{"device_id":"i","temperature":20,"timestamp":"NaN"}', "bad_time", "failed"),
    ('{"device_id":"j","temperature":"NaN","timestamp":1760540400}', "out_of_range", "failed"),
    ('{"device_id":"k","temperature":20,"timestamp":1760540400000}', "bad_time", 1760540659200),
    ('{"device_id":"l","temperature":20,"timestamp":-1.5}', "1970/1/1", 259199),
    ('{"device_id":"m",', "dead_letter", "failed"),
    ("[1,2]", "dead_letter", "failed"),
]


def _b64(s):
    return base64.b64encode(s.encode()).decode()


@pytest.fixture(scope="module")
def cold(spark):
    lines = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "line_id long, value string")
    typed = C.type_readings(C.frame_lines(lines, "value", ["line_id"]))
    fates = C.with_fate(typed).transform(C.with_date_parts)
    return {r["line_id"]: r for r in fates.collect()}


@pytest.fixture(scope="module")
def hot(spark):
    env = spark.createDataFrame([(i, _b64(p)) for i, (p, _, _) in enumerate(CASES)], "seq long, data string")
    c = H.classify(env).withColumn("expires_at", H.expires_at(F.col("event_ts")))
    return {r["seq"]: r for r in c.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cold_outcome(cold, i):
    _, want, _ = CASES[i]
    r = cold[i]
    if "/" in want:
        assert r["fate"] == "kept"
        assert f"{r['year']}/{r['month']}/{r['day']}" == want
    else:
        assert r["fate"] == want


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hot_outcome(hot, i):
    _, _, want = CASES[i]
    r = hot[i]
    if isinstance(want, int):
        assert r["outcome"] == "accepted"
        assert r["expires_at"] == want
    else:
        assert r["outcome"] == want


def test_number_device_id_is_json_text(cold, hot):
    assert cold[4]["device_id"] == "7"
    assert hot[4]["device_id"] == "7"


def test_exact_decimals(spark):
    env = spark.createDataFrame(
        [(1, _b64('{"device_id":"a","temperature":0.1,"timestamp":1760540400.1234567}'))], "seq long, data string")
    item = H.shape_items(H.classify(env)).first()
    assert str(item["temperature"]).rstrip("0") == "0.1"
    assert str(item["event_ts"]).rstrip("0") == "1760540400.1234567"


def test_two_readings_cold(spark):
    # Same device and time: the greater temperature wins; a later spike is
    # dropped before dedup; sub-microsecond differences share one row.
    rows = [
        (1, '{"device_id":"p","temperature":25,"timestamp":1760540400}'),
        (2, '{"device_id":"p","temperature":20,"timestamp":1760540400}'),
        (3, '{"device_id":"q","temperature":25,"timestamp":1760540400}'),
        (4, '{"device_id":"q","temperature":150,"timestamp":1760540400}'),
        (5, '{"device_id":"r","temperature":1,"timestamp":1760540400.1234562}'),
        (6, '{"device_id":"r","temperature":2,"timestamp":1760540400.1234567}'),
        (7, '{"device_id":"s","temperature":3,"timestamp":1760540400}'),
        (8, '{"device_id":"s","temperature":3,"timestamp":1760540400.0}'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    cur = {r["device_id"]: r for r in C.curate(C.type_readings(C.frame_lines(lines, "value", ["line_id"]))).collect()}
    assert len(cur) == 4
    assert cur["p"]["temperature"] == 25
    assert cur["q"]["temperature"] == 25
    assert cur["r"]["temperature"] == 2
    assert cur["s"]["temperature"] == 3


def test_two_readings_hot(spark):
    rows = [
        (1, '{"device_id":"p","temperature":25,"timestamp":1760540400}'),
        (2, '{"device_id":"p","temperature":20,"timestamp":1760540400}'),
        (3, '{"device_id":"r","temperature":1,"timestamp":1760540400.1234562}'),
        (4, '{"device_id":"r","temperature":2,"timestamp":1760540400.1234567}'),
        (5, '{"device_id":"s","temperature":3,"timestamp":1760540400}'),
        (6, '{"device_id":"s","temperature":4,"timestamp":1760540400.0}'),
    ]
    env = spark.createDataFrame([(s, _b64(p)) for s, p in rows], "seq long, data string")
    items = H.last_write_wins(H.shape_items(H.classify(env))).collect()
    by = {}
    for r in items:
        by.setdefault(r["device_id"], []).append(r)
    assert [float(r["temperature"]) for r in by["p"]] == [20.0]
    assert len(by["r"]) == 2
    assert [float(r["temperature"]) for r in by["s"]] == [4.0]
