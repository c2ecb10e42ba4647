"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: poor ones go, one of
each group of near duplicates stays, passages that still repeat are cut,
secrets are masked, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.packing import pack, read_tokenizer
from kelvin.llm.quality_rules import quality
from kelvin.llm.repeated_passages import drop_repeated_passages
from kelvin.llm.secrets import redact, secret_spans
from kelvin.llm.simhash import keep_one_per_group
from kelvin.llm.staging import staged

SHORTEST_PASSAGE = 200  # bytes; few passages of over 50 words are shorter


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_passages(docs, width=SHORTEST_PASSAGE, words=51)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), F.explode(F.array(secret_spans(F.col("text")))).alias("spans"))
    text = redact(F.col("row.text"), F.col("spans"))
    return rows.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
