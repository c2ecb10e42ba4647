"""Document quality without hand-made labels.

Several rough rules vote on each document: good, bad or no opinion.  How far
each can be trusted follows from how they agree over the whole corpus, by
expectation-maximisation on the counts of vote patterns, of which there are few.
The resulting probabilities are the labels for a linear scorer on hashed words,
which then judges every document by its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
TRAINING_DOCUMENTS = 4000  # bound of the sample the scorer is fitted on
COMMON = r"(?i)(?<![^\s])(the|of|and|to|in|is|der|die|und|das|ist|de|la|le|les|et|el|que|en|des|un|una)(?![^\s])"


def votes(text: Column) -> Column:
    """1 (good), -1 (bad) or 0 of each rule."""
    n = F.length(text)
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(n, F.lit(1))
    spaces = F.greatest(n - F.length(F.replace(text, F.lit(" "), F.lit(""))), F.lit(1))
    head = F.split(text, " ")
    vote = lambda good, bad: F.when(bad, -1).when(good, 1).otherwise(0)
    signs, capitals = share(r"[#*$%&|<>!]"), share(r"\p{Lu}")
    common, marks = F.regexp_count(text, F.lit(COMMON)) / spaces, share(r"[.,]")
    variety = F.size(F.array_distinct(head)) / F.size(head)
    return F.array(
        vote(signs < 0.002, signs > 0.02),
        vote(capitals.between(0.002, 0.08), capitals > 0.3),
        vote(common > 0.12, common < 0.04),
        vote(marks.between(0.005, 0.06), marks < 0.001),
        vote(variety > 0.3, variety < 0.15),
        vote(spaces > 40, spaces < 10),
    )


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    ``patterns`` has a row per pattern; rules are taken as independent given
    the quality, and start out as right more often than wrong."""
    good = 1 / (1 + np.exp(-patterns.sum(1)))
    for _ in range(rounds):
        logs = []
        for weight in (good * counts, (1 - good) * counts):
            total = weight.sum() + 3
            chance = [np.log(((patterns == v) * weight[:, None]).sum(0) + 1) - np.log(total) for v in (-1, 0, 1)]
            logs.append(np.log(total) + sum(np.where(patterns == v, c, 0) for v, c in zip((-1, 0, 1), chance)).sum(1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


_buckets: dict[str, int] = {}


def word_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a text and their weights (unit length)."""
    if len(_buckets) > 1_000_000:
        _buckets.clear()
    words = text.split()
    for w in set(words).difference(_buckets):
        shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in w[-3:])
        _buckets[w] = zlib.crc32(w.lower().encode("utf-8", "replace")) % (BUCKETS // 2) | (zlib.crc32(shape.encode("utf-8", "replace")) % (BUCKETS // 2) + BUCKETS // 2) << 32
    both = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    at, n = np.unique(np.concatenate([both & 0xFFFFFFFF, both >> 32]), return_counts=True)
    weight = np.sqrt(n)
    return at, weight / (np.linalg.norm(weight) or 1)


def fit_scorer(texts: list[str], labels: np.ndarray, passes: int = 12, rate: float = 2.0) -> np.ndarray:
    """Logistic regression on probabilities; the last weight is the offset."""
    rows, weights = [word_shares(t) for t in texts], np.zeros(BUCKETS + 1)
    order = np.random.default_rng(0)
    for k in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            error = labels[i] - 1 / (1 + np.exp(-np.clip(weights[at] @ x + weights[-1], -50, 50)))
            weights[at] += rate / (1 + k) * error * x
            weights[-1] += 0.1 * rate / (1 + k) * error
    return weights


def classify(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``weak_label`` (probability of being good by the votes),
    ``quality`` (by the scorer, 0 to 1) and ``kept`` (``quality`` at least one
    half) of every row of ``docs``.

    The trust in the rules comes from all documents; the scorer is fitted in
    one task on at most about ``sample`` of them, drawn by a hash of the text.  A null
    text counts as empty; texts without words get the offset's score."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("votes", votes(F.col("text")))
    seen = rows.groupBy("votes").count().collect()
    if not seen:
        return rows.select("doc_id", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
    patterns, counts = np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float)
    label = {tuple(map(int, p)): float(g) for p, g in zip(patterns, trust(patterns, counts))}
    share = int(min(1.0, sample / counts.sum()) * (1 << 62))  # of the hashes, to their last bits

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for b in batches:
            texts += b["text"].to_pylist()
            labels += [label[tuple(v)] for v in b["votes"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"weights": [fit_scorer(texts, np.array(labels))]})

    drawn = rows.where(F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 2) < share).select("text", "votes")
    fitted = drawn.repartition(1).mapInArrow(fit, "weights array<double>").first()
    shared = docs.sparkSession.sparkContext.broadcast(np.array(fitted[0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for b in batches:
            total = [weights[at] @ x + weights[-1] for at, x in map(word_shares, b["text"].to_pylist())]
            quality = 1 / (1 + np.exp(-np.clip(np.array(total, float), -50, 50)))
            weak = [label[tuple(v)] for v in b["votes"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(weak, pa.float64()), pa.array(quality), pa.array(quality >= 0.5)], ["doc_id", "weak_label", "quality", "kept"])

    return rows.mapInArrow(score, "doc_id long, weak_label double, quality double, kept boolean")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a scorer that needs no labels."""
    return classify(spark.read.parquet(f"{data_dir}/documents.parquet"))
