"""The cold path from the record stream, or from archive files, to the curated table."""

import base64
import gzip
import json
import os

import pytest

from kelvin.plans import archive

READINGS = [{"device_id": f"sensor-{i}", "temperature": 20 + i, "timestamp": 1760540400 + i} for i in range(5)]


def test_no_valid_reading_gives_an_empty_table(spark, workdir):
    os.makedirs(f"{workdir}/raw/00")
    with open(f"{workdir}/raw/00/a", "w") as f:
        f.write("not json\n{}\n")
    assert archive.curate_archive_files(spark, f"{workdir}/raw", f"{workdir}/curated").count() == 0


def test_rebuilding_days_without_readings_empties_them(spark, workdir):
    lines = lambda rows: spark.createDataFrame([(json.dumps(r),) for r in rows], "value string")
    archive.curate_run(lines(READINGS), f"{workdir}/t")
    archive.reprocess(spark, lines([]), f"{workdir}/t", ["2025-10-16"])
    assert spark.read.parquet(f"{workdir}/t").count() == 0


def test_numbers_and_quotes_are_read_as_written(spark):
    """Lines made up for the test."""
    texts = [
        '{"device_id":7.0,"temperature":1,"timestamp":1760540400}',
        '{"device_id":1e3,"temperature":1,"timestamp":1760540400}',
        "{'device_id':'a','temperature':1,'timestamp':1760540400}",
        '{"device_id":"it\'s","temperature":1,"timestamp":1760540400,"n":' + "9" * 5000 + "}",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = archive.C.type_readings(archive.C.frame_lines(df, "value", [])).collect()
    assert [(r.device_id, r.reason) for r in got] == [("7.0", None), ("1e3", None), (None, "malformed"), ("it's", None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_time_does_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1762061400.0,), (1762065000.25,)], "t double")
        got = [r[0] for r in df.select(archive.timefmt.epoch_to_local(df.t).cast("string")).collect()]
        assert got == ["2025-11-02 14:30:00", "2025-11-02 15:30:00.25"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
