"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles.  Two fingerprints that differ in at most three bits agree on three of
six blocks of bits, so only fingerprints that share such a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.components import connected_components
from kelvin.llm.staging import staged

HASH_SEED = 42
GROUP_LIMIT = 4096  # fingerprints compared with each other in one step


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: words split at ASCII white space, A-Z lower-cased.
    With fewer words than a shingle the whole sequence counts as one; no words
    give zero."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    hashed = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        h = np.fromiter(hashed, np.dtype("<u8"), min(1 << 16, n - start))
        votes += np.unpackbits(h.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fp)`` per row of ``docs``; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_hash"], pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fp"],
            )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _free_bits(blocks: list[int], free: int) -> list[int]:
    """Every union of ``free`` of the blocks (masks)."""
    return [sum(c) for c in combinations(blocks, free)]


def _blocks(bits: list[int], count: int) -> list[int]:
    """Split bit positions into ``count`` masks of nearly equal size."""
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, count)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _local_links(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints of a group which a chain of
    close ones connects: each to the first of its chain, not all pairs."""
    out, rest = [], group.view(np.uint64)
    while len(rest):
        first, rest = rest[0], rest[1:]
        todo = [first]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                out += [(_signed(int(first)), _signed(int(x))) for x in found]
                todo += list(found)
    return out


def fingerprint_links(fps: DataFrame, distance: int = 3) -> DataFrame:
    """``(a, b)`` links whose components are those of the graph that joins all
    distinct fingerprints at most ``distance`` bits apart.

    Keys leave ``distance`` of ``2 * distance`` blocks free.  A key shared by
    more than ``GROUP_LIMIT`` fingerprints is refined: its free bits are split
    into smaller blocks of which again ``distance`` stay free, which bounds a
    group by the values those few bits can take.
    """
    coarse = _free_bits(_blocks(range(64), 2 * distance), distance)
    fine = {}
    for m in coarse:
        bits = [b for b in range(64) if m >> b & 1]
        fine[_signed(~m & (1 << 64) - 1)] = [
            _signed(~f & (1 << 64) - 1) for f in _free_bits(_blocks(bits, -(-len(bits) * distance // 12)), distance)
        ]

    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(k)).alias("part")) for k in fine)))
    keyed = fps.select("fp", keys.alias("k")).select("fp", "k.mask", "k.part")
    sizes = keyed.groupBy("mask", "part").count().where("count > 1")
    shared = keyed.join(sizes, ["mask", "part"])
    finer = F.create_map(*(x for k, v in fine.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    hot = (
        shared.where(F.col("count") > GROUP_LIMIT)
        .select("fp", F.explode(finer[F.col("mask")]).alias("mask"))
        .select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
    )
    groups = (
        shared.where(F.col("count") <= GROUP_LIMIT)
        .select("fp", "mask", "part")
        .union(hot)
        .groupBy("mask", "part")
        .agg(F.collect_set("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for g in b["fps"]:
                found += _local_links(g.values.to_numpy(zero_copy_only=False), distance)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by a chain.

    One row per row of ``docs`` (``doc_id``, ``text``; other columns are not
    read): ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    group's smallest ``doc_id``; null if it has none), ``text_hash`` and
    ``keeper``, true on the document that stands for its group (the smallest
    ``doc_id``, then text hash; nulls last).  Repeated rows are all keepers or
    none.  Texts without words, null ones included, have fingerprint zero and
    form one group with what is close to it.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    fps = staged(rows.groupBy("fp").agg(first.alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(fps.select("fp"), distance))
    rooted = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    known = rooted.join(heads, "root").select("fp", "head")
    return rows.join(known, "fp").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_hash") == F.col("head.text_hash"))).alias("keeper"),
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns."""
    keepers = near_duplicates(docs, shingle_words, distance).where("keeper").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(keepers, rows["id"].eqNullSafe(keepers["doc_id"]) & (rows["hash"] == keepers["text_hash"]), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
