"""What jobs leave behind in files, read back; readings are made up for the tests."""

import base64
import datetime as dt
import glob
import json
from decimal import Decimal

from pyspark.sql import functions as F

from kelvin.functions import codec
from kelvin.operators import curate as C
from kelvin.operators import hot as H
from kelvin.operators import reports as R
from kelvin.plans import archive, history, stream_records
from kelvin.sources import files, stream

T0 = 1760540400


def encoded(device, temperature, timestamp) -> str:
    return base64.b64encode(json.dumps({"device_id": device, "temperature": temperature, "timestamp": timestamp}).encode()).decode()


def test_dead_letters_are_appended_as_json(spark, tmp_path):
    lines = ['{"device_id":"a","temperature":1,"timestamp":5}', '{"device_id":"a","temperature":"NaN","timestamp":null}', 'x"\\ü', "[1]"]
    rows = [(i, "k", i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, object_key string, line_no int, value string").write.parquet(f"{tmp_path}/all/archive_lines.parquet")
    spark.createDataFrame(rows[:1], "line_id long, object_key string, line_no int, value string").write.parquet(f"{tmp_path}/good/archive_lines.parquet")
    got = archive.archive_dead_letters(spark, f"{tmp_path}/all", f"{tmp_path}/dead").select("line_id", "reason", "raw").collect()
    assert sorted(map(tuple, got)) == [(1, "missing_timestamp", lines[1]), (2, "malformed", lines[2]), (3, "not_object", "[1]")]
    assert glob.glob(f"{tmp_path}/dead/*.json")
    assert archive.archive_dead_letters(spark, f"{tmp_path}/good", f"{tmp_path}/none").count() == 0 and not glob.glob(f"{tmp_path}/none")


def test_published_readings_can_be_consumed(spark, tmp_path):
    rows = [("ü 1", 20.1, T0 + 0.1, 1), ("b", -7.25, float(T0), 2), ("b", -7.25, float(T0), 2)]
    spark.createDataFrame(rows, "device_id string, temperature double, timestamp double, day int").write.parquet(f"{tmp_path}/telemetry_history.parquet")
    history.publish_records(spark, str(tmp_path), f"{tmp_path}/stream")
    sent = stream.read_envelopes(spark, f"{tmp_path}/stream")
    assert sent.where("arrival_ts is not null").select("seq").distinct().count() == 3
    items = H.shape_items(H.classify(sent)).select("device_id", F.col("temperature").cast("double"), F.col("event_ts").cast("double")).collect()
    assert sorted(map(tuple, items)) == sorted(r[:3] for r in rows)


def test_exported_reports_keep_their_order(spark, tmp_path):
    rows = [(f"sensor-{i}", float((i * 37) % 90), 2025, 10, 15) for i in range(300)]
    table = spark.createDataFrame(rows, "device_id string, temperature double, year int, month int, day int")
    report = R.daily_avg_temperature(table, "2025-10-15")
    by_device, hottest = sorted(r[:2] for r in rows), sorted((r[:2] for r in rows), key=lambda r: (-r[1], r[0]))
    for ordered, want in ((R.order_by_device(report), by_device), (R.order_by_avg_temp(report), hottest)):
        assert [tuple(r) for r in ordered.collect()] == want
        folder = files.export_csv(ordered, f"{tmp_path}/reports")
        lines = [line for name in sorted(glob.glob(f"{folder}/part-*")) for line in open(name, encoding="utf-8").read().splitlines()[1:]]
        assert lines == [f"{d},{t}" for d, t in want]


def test_one_device_is_read_from_one_bucket(spark, tmp_path, capsys):
    from kelvin.plans import hot_table

    rows = [(f"d{i % 40}", i, i, "{}", i, i) for i in range(2000)]
    kind = "device_id string, event_ts decimal(38,18), temperature decimal(38,18), raw string, expires_at bigint, seq bigint"
    items = spark.createDataFrame([(d, *map(Decimal, r[:2]), *r[2:]) for d, *r in rows], kind)
    hot_table.store_by_device(items, "items_by_device", f"{tmp_path}/items", buckets=16)
    # Plans name the selected buckets only if Spark doesn't choose by itself how to scan.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        got = H.device_history(spark.table("items_by_device"), "d7", start=100, end=1000)
        got.explain("formatted")
        assert "SelectedBucketsCount: 1 out of 16" in capsys.readouterr().out
        assert [int(r.event_ts) for r in got.collect()] == [i for i in range(100, 1000) if i % 40 == 7]
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
        spark.sql("DROP TABLE items_by_device")


def test_looking_for_dead_letters_stops_at_the_first(spark, tmp_path):
    sc = spark.sparkContext
    sc.setJobGroup("dead letters", "")
    try:
        assert files.write_dead_letters(spark.range(0, 80, 1, 8), f"{tmp_path}/dead")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for j in status.getJobIdsForGroup("dead letters") for s in status.getJobInfo(j).stageIds]
    assert sorted(status.getStageInfo(s).numTasks for s in stages) == [1, 8]  # the look, the write
    assert spark.read.json(f"{tmp_path}/dead").count() == 80


def test_archiving_decodes_each_payload_once(spark):
    data = [encoded("a", 1, T0), base64.b64encode(b"\xff").decode(), "e30", "", None]  # the second is not UTF-8, the third lacks its padding
    rows = spark.createDataFrame(list(enumerate(data)), "seq int, data string")
    text = rows.select("seq", codec.decoded_text(F.col("data")).alias("text"))
    assert text._jdf.queryExecution().optimizedPlan().toString().count("unbase64") == 1
    assert [r.text for r in text.orderBy("seq").collect()] == [base64.b64decode(data[0]).decode(), None, None, "", None]


def test_only_rejected_records_keep_their_text_for_curation(spark):
    payloads = [json.dumps({"device_id": "a", "temperature": 1, "timestamp": T0}), "{}", None, ""]
    rows = spark.createDataFrame([(i, p, "bad_base64" if p is None else "ok") for i, p in enumerate(payloads)], "seq long, payload string, status string")
    typed = stream_records.payload_readings(rows)
    kept = stream_records.curation_columns(typed)
    assert [r.record for r in kept.orderBy("seq").collect()] == [None, "{}", None, ""]
    for made in (C.curate, lambda d: C.dead_letters(d, keep=["seq"])):
        assert sorted(map(str, made(kept).collect())) == sorted(map(str, made(typed).collect()))
