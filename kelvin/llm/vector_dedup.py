"""Near-duplicate vectors by a pigeonhole join on subspaces.

For unit vectors, a cosine of at least c means a squared distance of at most
2 - 2c.  All vectors are rotated alike and split into blocks; in at least one
block a close pair stays within that block's share of the squared distance.  So
each block is joined by itself, over cells of its first coordinate, and what it
finds is verified on the original vectors.  A pair that several blocks find
counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm.components import connected_components
from kelvin.llm.staging import staged

BLOCKS = 4
TILE = 1500  # vectors of a cell that one task holds; larger cells are split


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rotated(vectors: np.ndarray) -> list[np.ndarray]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.array_split(unit @ rotation(vectors.shape[1]), min(BLOCKS, vectors.shape[1]), axis=1)


def _budgets(size: int, least: float) -> list[float]:
    """Each block's share of the squared distance, by its dimensions; a little
    more, for rounding."""
    return [(2 - 2 * least) * len(p) / size + 1e-9 for p in np.array_split(range(size), min(BLOCKS, size))]


def _cells(vectors: DataFrame, least: float) -> DataFrame:
    """For each vector and block, the cell of its first coordinate.  Cells are
    as wide as the block's reach, so partners lie in the same or the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b["size"].to_numpy()
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                for i, (block, budget) in enumerate(zip(_rotated(_matrix(part["embedding"])), _budgets(size, least))):
                    cell = np.floor(block[:, 0] / np.sqrt(budget)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([*(part[c] for c in part.schema.names), pa.array(np.full(len(part), i)), pa.array(cell)], [*part.schema.names, "block", "cell"])

    embedding = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, copies long, label string, size int, embedding {embedding}, block long, cell long")


def _links_between(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies, upper = (table[c].to_numpy() for c in ("id", "copies", "upper"))
        block, same = table["block"][0].as_py(), table["same"][0].as_py()
        vectors = _matrix(table["embedding"])
        blocks, budgets = _rotated(vectors), _budgets(vectors.shape[1], least)
        low = np.flatnonzero(~upper)
        high = low if same else np.flatnonzero(upper)
        x, y = blocks[block][low], blocks[block][high]
        apart = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
        a, b = np.nonzero(apart <= budgets[block] + 1e-9)
        a, b = low[a], high[b]
        if same:
            a, b = a[a < b], b[a < b]
        links = []
        for i in range(0, len(a), 1 << 17):
            p, q = a[i : i + (1 << 17)], b[i : i + (1 << 17)]
            within = [((v[p] - v[q]) ** 2).sum(1) <= s for v, s in zip(blocks[: block + 1], budgets)]
            own = within[block] & ~np.any(within[:block], axis=0) if block else within[0]
            p, q = p[own], q[own]
            u, v = vectors[p], vectors[q]
            close = (u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1)) >= least
            links.append(np.stack([p[close], q[close]]))
        p, q = np.concatenate(links, 1) if links else np.zeros((2, 0), np.int64)
        count = np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
        root = np.arange(len(ids))
        while True:  # the smallest row that links reach
            before = root.copy()
            np.minimum.at(root, p, root[q])
            np.minimum.at(root, q, root[p])
            root = root[root]
            if (root == before).all():
                break
        out = np.flatnonzero(count)
        return pa.table({"id": ids[out], "links": count[out].astype(np.int64), "near": ids[root[out]]})

    return run


def vector_links(vectors: DataFrame, least: float) -> DataFrame:
    """``(id, links, near)``: parts of each vector's number of links, and a
    vector in the same component.  ``vectors`` are distinct, with their number
    of ``copies``; only those with equal ``label`` are compared."""
    cells = staged(_cells(vectors, least), "cells")
    key = ["label", "size", "block", "cell"]
    tiles = cells.groupBy(key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    near = tiles.select(*key[:3], F.explode(F.array(*(F.struct((F.col("cell") + d).alias("cell"), F.lit(-d).alias("step"), "tiles") for d in (-1, 0, 1)))).alias("n"))
    around = near.groupBy("label", "size", "block", "n.cell").agg(*(F.max(F.when(F.col("n.step") == d, F.col("n.tiles"))).alias(n) for d, n in ((-1, "before"), (0, "own"), (1, "after")))).where("own is not null")
    own = F.pmod(F.xxhash64("id"), F.col("own")).cast("int")

    def meets(count: str, low, high, upper, same) -> F.Column:
        """Tiles to meet: (lower cell, its tile, step to the upper, its tile)."""
        steps = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(steps, lambda t: F.struct(low(t).alias("low"), high(t).alias("high"), upper(t).alias("upper"), same(t).alias("same"), F.lit(0 if count == "own" else 1).alias("step"), (F.col("cell") - (1 if count == "before" else 0)).alias("from")))

    tile = F.col("tile")
    no = lambda t: F.lit(False)
    rows = (
        cells.join(around, key)
        .withColumn("tile", own)
        .withColumn(
            "m",
            F.explode(
                F.concat(
                    meets("own", lambda t: F.least(t, tile), lambda t: F.greatest(t, tile), lambda t: tile > t, lambda t: tile == t),
                    meets("after", lambda t: tile, lambda t: t, no, no),
                    meets("before", lambda t: t, lambda t: tile, lambda t: F.lit(True), no),
                )
            ),
        )
        .select("id", "copies", "embedding", "label", "size", "block", "m.*")
    )
    return rows.groupBy("label", "size", "block", "from", "step", "low", "high").applyInArrow(_links_between(least), "id long, links long, near long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least``.

    One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``; other
    columns are not read): ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` that links reach) and
    ``kept``, true where that is the row's own.  Rows without label or id, and
    vectors that are null, zero, or hold a null, infinite or undefined value,
    link with nothing.  Vectors of different length never link."""
    # Single precision stays as it is: each vector travels many times, and half as wide.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    numbers = F.col("embedding").cast("array<float>" if single else "array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(finite & F.exists(numbers, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), numbers.alias("embedding"), good.alias("good"))
    distinct = staged(
        rows.where("good").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "label", F.size("embedding").alias("size"), "embedding"),
        "vectors",
    )
    links = staged(vector_links(distinct, least), "vector_links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    known = distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("root")
    )
    joined = rows.join(known, F.col("good") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")), "left")
    root = F.coalesce("root", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), root.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
