"""Framing of archive lines into JSON records, checked against a plain
Python scan, and the curation audit's conservation law."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kelvin.functions import json_records as J
from kelvin.operators import curate as C
from kelvin.plans import archive as A

# Lines made up for the test: packed objects, braces and quotes inside
# strings, nesting, white space, arrays and broken text.
LINES = [
    '{"a":1}{"b":2}',
    '{"a":"}{"}{"b":"x\\"}"}',
    ' {"a":{"b":{"c":[1,2,{"d":3}]}}}  {"e":null} ',
    "",
    "   ",
    '{"a":1',
    '{"a":1}}',
    "[1,2]{\"a\":1}",
    '"just a string"',
    "42",
    '{"a":1} junk',
    '{"a":NaN}',
    '{"note":"line\\nbreak {\\"x\\":1}"}',
]


def brute(text):
    dec = json.JSONDecoder(parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
    out, i, n = [], 0, len(text)
    while True:
        while i < n and text[i] in " \t\r\n":
            i += 1
        if i >= n:
            return out
        try:
            _, j = dec.raw_decode(text, i)
        except ValueError:
            return [(1, text, True)]
        out.append((len(out) + 1, text[i:j], False))
        i = j


def test_invented_lines(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "line_id long, value string")
    got = {}
    for r in C.frame_lines(df, "value", ["line_id"]).collect():
        got.setdefault(r["line_id"], []).append((r["position"], r["record"], r["malformed"]))
    for i, s in enumerate(LINES):
        assert sorted(got.get(i, [])) == brute(s), s


def test_odd_archive_matches_brute_force(spark, data_root):
    odd = os.path.join(data_root, "odd")
    lines = spark.read.parquet(f"{odd}/archive_lines.parquet").select("line_id", "value")
    got = {}
    for r in C.frame_lines(lines, "value", ["line_id"]).collect():
        got.setdefault(r["line_id"], []).append((r["position"], r["record"], r["malformed"]))
    for r in lines.collect():
        assert sorted(got.get(r["line_id"], [])) == brute(r["value"])


def test_records_restore_line(spark, data_root):
    odd = os.path.join(data_root, "odd")
    recs = A.archive_records(spark, odd).filter(~F.col("malformed"))
    lines = spark.read.parquet(f"{odd}/archive_lines.parquet")
    joined = (
        recs.groupBy("line_id").agg(F.array_join(F.array_sort(F.collect_list(F.struct("position", "record")))
                                                 .getField("record"), "").alias("joined"))
        .join(lines, "line_id")
        .withColumn("squeezed", F.regexp_replace("value", "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", ""))
    )
    # Only lines whose values abut exactly can be compared character for character.
    same = joined.filter(~F.col("squeezed").rlike("\\}[ \\t\\r\\n]+\\{"))
    assert same.filter(F.col("joined") != F.col("squeezed")).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_audit_conserves_records(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    a = A.curation_audit(spark, d).first()
    assert a["records"] == a["dead_letters"] + a["bad_time"] + a["out_of_range"] + a["duplicates"] + a["curated"]
    assert A.archive_dead_letters(spark, d).count() == a["dead_letters"]
    assert A.out_of_range_readings(spark, d).count() == a["out_of_range"]
    assert A.curate_archive(spark, d).count() == a["curated"]


def test_json_type_names(spark):
    df = spark.createDataFrame([('{"a":"x","b":1,"c":true,"d":null,"e":{},"f":[]}',)], "r string")
    row = df.select(F.explode(F.from_json("r", "map<string,variant>")).alias("k", "v")).select(
        "k", J.json_type(F.col("v")).alias("t")).collect()
    assert dict((r["k"], r["t"]) for r in row) == {
        "a": "string", "b": "number", "c": "boolean", "d": "null", "e": "object", "f": "array"}


def test_field_inventory_counts_objects(spark, workdir, monkeypatch):
    from kelvin.plans import archive as A2

    # Records made up for the test, one with a repeated field.
    lines = spark.createDataFrame(
        [(1, 1, "k", '{"a":1,"a":2}{"a":"x","b":{"c":1}}'), (2, 1, "k", '[1]'), (3, 1, "k", '{"a":')],
        "line_id long, line_no int, object_key string, value string")
    monkeypatch.setattr(A2, "load", lambda spark_, d, name: lines)
    got = {(r["field"], r["json_type"]): r["objects"] for r in A2.archive_field_inventory(spark, workdir).collect()}
    assert got == {("a", "number"): 1, ("a", "string"): 1, ("b", "object"): 1}


def test_numbers_are_read_as_written_at_the_top_level(spark):
    from kelvin.operators import hot as H

    texts = [
        '{"device_id":7.0,"meta":{"device_id":9},"timestamp":1e3,"temperature":1.50}',
        '{"meta":{"timestamp":5},"device_id":12.30,"timestamp":1.2345678901234567890e1,"temperature":-0.0}',
        '{"device_id":-0,"timestamp":12,"temperature":"2.50"}',
    ]
    rows = spark.createDataFrame([(t, "ok") for t in texts], "payload string, status string")
    got = H.classify_payloads(rows).select("device_id", "event_ts", "temperature").collect()
    assert [r.device_id for r in got] == ["7.0", "12.30", "-0"]
    assert [str(r.event_ts.normalize()) for r in got] == ["1E+3", "12.34567890123456789", "12"]
    assert [float(r.temperature) for r in got] == [1.5, 0, 2.5]


def test_lines_are_checked_once(spark, capsys):
    C.frame_lines(spark.range(3).selectExpr("concat('{\"n\": ', id, '}') AS value")).explain()
    assert capsys.readouterr().out.count("lengthOfJsonArray") == 1
