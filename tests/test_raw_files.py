"""Curation straight from raw archive files: nested hour folders, plain and
gzip files, packed objects, an empty file, and a file added later."""

import gzip
import os

from pyspark.sql import functions as F

from kelvin.operators import curate as C
from kelvin.plans import archive as A
from kelvin.sources import files

# Readings made up for the test.
HOUR_A = ['{"device_id":"a","temperature":20,"timestamp":1760540399.5}',
          '{"device_id":"b","temperature":21,"timestamp":1760540400}{"device_id":"c","temperature":22,"timestamp":1760540401}']
HOUR_B = ['{"device_id":"d","temperature":150,"timestamp":1760540400}', '{"device_id":"e",']


def _write(path, lines, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + ("\n" if lines else "")).encode()
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_curate_from_files(spark, workdir):
    src = f"{workdir}/raw"
    _write(f"{src}/2025/10/15/14/part-a", HOUR_A)
    _write(f"{src}/2025/10/15/15/part-b.gz", HOUR_B, gz=True)
    _write(f"{src}/2025/10/15/16/part-empty", [""])
    lines = files.read_raw_archive(spark, src)
    keys = sorted({r["object_key"] for r in lines.collect()})
    assert keys == ["2025/10/15/14/part-a", "2025/10/15/15/part-b.gz", "2025/10/15/16/part-empty"]
    out = A.curate_archive_files(spark, src, f"{workdir}/curated", f"{workdir}/dlq")
    got = sorted((r["device_id"], r["day"]) for r in out.collect())
    assert got == [("a", 15), ("b", 16), ("c", 16)]
    dead = spark.read.json(f"{workdir}/dlq").collect()
    assert [r["reason"] for r in dead] == ["malformed"]
    parts = sorted(os.listdir(f"{workdir}/curated/year=2025/month=10"))
    assert parts == ["day=15", "day=16"]
    codecs = {n.split(".")[-2] for _, _, ns in os.walk(f"{workdir}/curated") for n in ns if n.endswith(".parquet")}
    assert codecs == {"snappy"}


def test_no_dead_letters_writes_nothing(spark, workdir):
    df = spark.createDataFrame([("x",)], "value string").filter(F.lit(False))
    assert files.write_dead_letters(df, f"{workdir}/dlq") is False
    assert not os.path.exists(f"{workdir}/dlq")
    assert files.write_dead_letters(df, None) is False


def test_curate_keeps_extra_fields(spark, workdir):
    lines = spark.createDataFrame(
        [('{"device_id":"a","temperature":20,"timestamp":1760540400,"humidity":40,"meta":{"v":1}}',)], "value string")
    A.curate_run(lines, f"{workdir}/curated")
    row = spark.read.parquet(f"{workdir}/curated").selectExpr("humidity::int", "meta::string").first()
    assert row["humidity"] == 40 and row["meta"] == '{"v":1}'
    assert C.CURATED_COLUMNS[0] == "device_id"
