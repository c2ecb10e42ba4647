"""The keyed record stream, file-backed.

A stream is a folder of Parquet files of envelopes: ``seq``, ``shard_id``,
``partition_key``, ``data`` (base64 of the JSON payload) and ``arrival_ts``.
Producers append files; consumers read the folder with Structured
Streaming's file source, whose checkpoint records which files each batch
took, so a restarted query neither loses nor repeats a file.  With a broker
instead of files, ``read_record_stream(..., fmt='kafka', ...)`` takes the
same options path; only the decoding of the key and value differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelvin.functions import codec

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)


def emit(envelopes: DataFrame, target: str, max_records_per_file: int | None = None) -> None:
    """Append envelopes to the stream folder ``target``.

    Rows are written by the tasks that made them: clustering by key would put
    a device that sends a third of all readings into one task.  Order within
    a key is carried by ``seq``, not by file placement.
    """
    writer = envelopes.write.mode("append")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(target)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stream folder."""
    return spark.read.parquet(path)


def read_record_stream(spark: SparkSession, source: str, since=None, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to the record stream under the fixed envelope schema.

    ``since`` (a UTC timestamp or its text) starts the subscription at an
    arrival time, as a consumer starting at the latest position does; rows
    that arrived earlier are filtered out right at the source.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    sdf = reader.load(source)
    if since is not None:
        sdf = sdf.filter(F.col("arrival_ts") >= F.lit(since).cast("timestamp"))
    return sdf


def archive_rows(envelopes: DataFrame) -> DataFrame:
    """Envelopes as archive rows: seq, UTC arrival date and hour, payload and
    whether it was decoded.  Line breaks inside a payload are escaped in the
    stored line (see ``archive_line``) so that every record stays one line."""
    text = codec.decoded_text(F.col("data"))
    return envelopes.select(
        "seq",
        F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("arrival_ts").cast("timestamp_ntz"))).alias(
            "arrival_date"),
        F.hour(F.convert_timezone(None, F.lit("UTC"), F.col("arrival_ts").cast("timestamp_ntz"))).alias(
            "arrival_hour"),
        F.coalesce(text, F.col("data")).alias("payload"),
        text.isNotNull().alias("decoded"),
    )


def archive_line(rows: DataFrame) -> DataFrame:
    """One JSON line per archived record (``value``), keeping arrival folders.

    The record is stored as a JSON object ``{"seq":..,"payload":..,"decoded":..}``,
    whose string escaping keeps a payload with line breaks on one line.
    """
    return rows.select(
        "arrival_date",
        "arrival_hour",
        F.to_json(F.struct("seq", "payload", "decoded")).alias("value"),
    )


ARCHIVE_RECORD = "seq bigint, payload string, decoded boolean"
ARCHIVE_LINE = r'(?s)^\{("seq":-?[0-9]+,)?"payload":".*","decoded":(true|false)\}$'


def archived_text(value: Column) -> Column:
    """What a producer sent, of a line as ``archive_line`` stores it; other
    lines as they are."""
    payload = F.from_json(value, ARCHIVE_RECORD)["payload"]
    return F.when(value.rlike(ARCHIVE_LINE), F.coalesce(payload, value)).otherwise(value)


def write_archive_batch(rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append archive rows as gzip text under arrival_date=/arrival_hour= folders.

    Rows are brought together by arrival hour first, so each hour folder
    gets few files; ``rebalance`` lets adaptive execution split a large hour
    over several tasks.
    """
    (
        archive_line(rows)
        .hint("rebalance", "arrival_date", "arrival_hour")
        .write.mode("append")
        .option("compression", compression)
        .partitionBy("arrival_date", "arrival_hour")
        .text(path)
    )


def write_hour_folders(rows: DataFrame, path: str) -> list[str]:
    """Write archive rows as gzip text in ``yyyy/MM/dd/HH`` folders below ``path``;
    returns these folders.

    Spark names the folders of a partitioned write ``column=value``, so they are written
    aside and each hour's folder is then renamed as a whole."""
    aside = f"{path.rstrip('/')}/_hours"
    hour = F.concat_ws("-", F.col("arrival_date").cast("string"), F.lpad(F.col("arrival_hour").cast("string"), 2, "0"))
    lines = rows.select(hour.alias("hour"), F.to_json(F.struct("seq", "payload", "decoded")).alias("value"))
    lines.hint("rebalance", "hour").write.option("compression", "gzip").partitionBy("hour").text(aside)
    spark = rows.sparkSession
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    fs, done = new_path(aside).getFileSystem(spark._jsc.hadoopConfiguration()), []
    for status in fs.listStatus(new_path(aside)):
        if status.isDirectory():
            folder = status.getPath().getName().removeprefix("hour=").replace("-", "/")
            fs.mkdirs(new_path(f"{path}/{folder}").getParent())
            if not fs.rename(status.getPath(), new_path(f"{path}/{folder}")):
                raise OSError(f"could not move {status.getPath()} to {path}/{folder}")
            done.append(folder)
    return sorted(done)


def read_archived_payloads(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Archived records of some folders: ``seq``, ``payload`` (null if the data could not
    be decoded) and ``status`` as decoding gave it."""
    # Through an array, so that later steps take each record's fields as they are
    # instead of parsing the line again for every use.
    rows = spark.read.text(folders).select(F.inline(F.array(F.from_json("value", ARCHIVE_RECORD))))
    return rows.select(
        "seq",
        F.when(F.col("decoded"), F.col("payload")).alias("payload"),
        F.when(F.col("decoded"), F.lit("ok")).otherwise(codec.decode_status(F.col("payload"))).alias("status"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``archive_stream`` back into rows."""
    lines = spark.read.text(path)
    rec = F.from_json("value", ARCHIVE_RECORD)
    return lines.select(
        rec["seq"].alias("seq"),
        F.col("arrival_date").cast("date").alias("arrival_date"),
        F.col("arrival_hour").cast("int").alias("arrival_hour"),
        rec["payload"].alias("payload"),
        rec["decoded"].alias("decoded"),
    )
