"""Small gradient-boosted trees for yes/no questions, fitted by Spark to all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT = 2.0**24  # slopes are whole multiples of 1 / UNIT, so that sums don't depend on the order of rows
ROWS_PER_TASK = 50_000


def read_rows(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Features, cases and yes answers of all examples of a task."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None
    x = np.concatenate([b["x"].flatten().to_numpy().reshape(b.num_rows, -1) for b in found])
    return x, *(np.concatenate([b[c].to_numpy() for b in found]).astype(float) for c in ("total", "yes"))


def fit_trees(examples: DataFrame, rounds: int = 60, rate: float = 0.3, levels: int = 2, rows_per_task: int = ROWS_PER_TASK) -> list:
    """Trees of ``levels`` splits, each fitted to what the ones before leave of
    the logistic loss.  Returns the base score and the trees.

    ``examples`` has a row for each different array of features ``x``, with the number of
    cases that have them (``total``) and for how many the answer is ``yes``.  It is
    read once for each level of each tree, so it should be persisted.  Every task adds up
    slopes by feature and interval; only these sums reach the driver.  No more than
    ``rows_per_task`` examples are read only once and added up without Spark, which gives
    the same trees."""
    size = examples.agg(F.count("x"), F.sum("total"), F.sum("yes"), F.max(F.size("x"))).first()
    if not size[0]:
        return [0.0]
    share = np.clip(size[2] / size[1], 1e-3, 1 - 1e-3)
    places = F.array(*map(F.lit, np.linspace(0.02, 0.98, 24).tolist()))
    cuts = [np.unique(c) for c in examples.agg(*(F.percentile(F.col("x")[f], places, F.col("total")).alias(f"c{f}") for f in range(size[3]))).first()]
    width = max(map(len, cuts)) + 1
    real = np.array([np.arange(width - 1) < len(c) for c in cuts])
    parts = examples.select("x", "total", "yes").coalesce(1 + size[0] // rows_per_task)
    few = read_rows(parts.toArrow().to_batches()) if size[0] <= rows_per_task else None

    def slopes(trees: list, tree, nodes: list[int]) -> np.ndarray:
        """First and second slope of the loss, by node of ``tree``, feature and interval."""

        def add_up(x: np.ndarray, total: np.ndarray, yes: np.ndarray) -> np.ndarray:
            p = 1 / (1 + np.exp(-predict(trees, x)))
            weights = yes - total * np.rint(p * UNIT) / UNIT, total * np.rint(p * (1 - p) * UNIT) / UNIT
            at, out = _leaves(tree, x), np.zeros((len(nodes), len(cuts), 2, width))
            for f, c in enumerate(cuts):
                interval = np.searchsorted(c, x[:, f])
                for i, node in enumerate(nodes):
                    for k, w in enumerate(weights):
                        out[i, f, k] = np.bincount(interval[at == node], w[at == node], width)
            return out

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = read_rows(batches)
            if rows is not None:
                yield pa.RecordBatch.from_arrays([pa.array([add_up(*rows).ravel()], pa.list_(pa.float64()))], ["sums"])

        if few is not None:
            return add_up(*few)
        found = parts.mapInArrow(run, "sums array<double>").collect()
        return np.sum([r["sums"] for r in found], axis=0).reshape(len(nodes), len(cuts), 2, width)

    def grow(trees: list):
        # Nodes are numbered from 1; those below node i are 2 * i and 2 * i + 1.
        splits, values, nodes = {}, {1: 0.0}, [1]

        def tree(leaf, i: int = 1):
            return (*splits[i], tree(leaf, 2 * i), tree(leaf, 2 * i + 1)) if i in splits else leaf(i)

        for _ in range(levels):
            for i, sums in zip(nodes, slopes(trees, tree(float), nodes) if nodes else []):
                (g, h), low = sums[0].sum(axis=1), sums.cumsum(axis=2)[:, :, :-1]
                a, b = low[:, 0], low[:, 1]
                gain = np.where(real, a * a / (b + 1) + (g - a) ** 2 / (h - b + 1) - g * g / (h + 1), 0)
                f, c = np.unravel_index(gain.argmax(), gain.shape)
                values[i] = float(rate * g / (h + 1))
                if gain[f, c] > 1e-6:
                    splits[i] = int(f), float(cuts[f][c])
                    values[2 * i] = float(rate * a[f, c] / (b[f, c] + 1))
                    values[2 * i + 1] = float(rate * (g - a[f, c]) / (h - b[f, c] + 1))
            nodes = [j for i in nodes if i in splits for j in (2 * i, 2 * i + 1)]
        return tree(values.get)

    trees = [float(np.log(share / (1 - share)))]
    for _ in range(rounds):
        trees.append(grow(trees))
    return trees


def _leaves(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, _leaves(low, x), _leaves(high, x))


def predict(trees: list, x: np.ndarray) -> np.ndarray:
    """Scores (log odds)."""
    return trees[0] + sum((_leaves(t, x) for t in trees[1:]), np.zeros(len(x)))
