"""Runs of repeated word groups within a document, and their removal.

A run is a stretch of words that repeats a group of words at least twice on end and
can't be extended.  Runs are found from the places at which each suffix of the text
read so far was last seen before:

1. A suffix automaton has a state for each set of substrings with the same ends; its
   suffix links form a tree in which the way from a prefix to the root holds all
   suffixes of that prefix.
2. The words are read again.  The way of each prefix is accessed in a link-cut tree
   and recoloured with its end.  It falls into few segments of one earlier colour: the
   longest suffix that was last seen at that end.  If it is at least as long as the
   distance between the ends, it is a square, and its start is the start of a run.

Only stretches of text can hold runs in which every group of six words occurs twice,
so most documents need no automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12  # words of a run
RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link, longest length of each state; state of each prefix)."""
    steps: list[dict[int, int]] = [{}]
    links, longest, prefixes, last = [-1], [0], [], 0
    for w in words:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and w not in steps[p]:
            steps[p][w] = new
            p = links[p]
        if p >= 0:
            q = steps[p][w]
            if longest[q] > longest[p] + 1:
                twin = len(steps)
                steps.append(dict(steps[q]))
                longest.append(longest[p] + 1)
                links.append(links[q])
                links[q] = twin
                while p >= 0 and steps[p].get(w) == q:
                    steps[p][w] = twin
                    p = links[p]
                q = twin
            links[new] = q
        prefixes.append(new)
        last = new
    return links, longest, prefixes


class LastEnds:
    """A link-cut tree over the suffix links, without their root.

    Each path of states that were last seen at the same end is a splay tree, ordered by
    length; ``end`` is kept at its top."""

    def __init__(self, links: list[int]):
        self.parent = [0, *links[1:]]
        self.left = [0] * len(links)  # shorter substrings
        self.right = [0] * len(links)
        self.end = [-1] * len(links)

    def _rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        p = parent[x]
        above = parent[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            parent[inner] = p
        parent[p], parent[x] = x, above
        if left[above] == p:
            left[above] = x
        elif right[above] == p:
            right[above] = x

    def _splay(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        p = top = parent[x]
        if not p or left[p] != x and right[p] != x:
            return
        while p and (left[p] == x or right[p] == x):
            above, top = parent[p], p
            if above and (left[above] == p or right[above] == p):
                top = above
                self._rotate(p if (left[above] == p) == (left[p] == x) else x)
            self._rotate(x)
            p = parent[x]
        self.end[x] = self.end[top]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Colour the way from ``state`` to the root with ``end``; yields the lowest
        state and the former end of each segment that had one."""
        below = 0
        while state:
            self._splay(state)
            former, cut = self.end[state], self.right[state]
            if former >= 0:
                yield state, former
            if cut:
                self.end[cut] = former
            self.right[state] = below
            below, state = state, self.parent[state]
        self.end[below] = end


def _squares(words: list[int]) -> dict[tuple[int, int], int]:
    """End of each run, by start and period."""
    links, longest, prefixes = suffix_automaton(words)
    seen, runs = LastEnds(links), {}
    for i, state in enumerate(prefixes):
        for lowest, former in seen.access(state, i):
            if i - former <= longest[lowest]:
                runs[former - longest[lowest] + 1, i - former] = i + 1
    return runs


def _stretches(words: np.ndarray, group: int) -> list[tuple[int, int]]:
    """Where all words are part of a group of that many words that occurs twice."""
    hashes = np.zeros(max(0, len(words) - group + 1), np.uint64)
    for k in range(group):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(hashes)].astype(np.uint64) + np.uint64(1)
    hashes ^= hashes >> np.uint64(32)
    ranked = np.sort(hashes)
    again = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(again):
        return []
    at = np.flatnonzero(np.isin(hashes, again))
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + group, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(inside) > 0, [0]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def find_runs(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``shortest`` words, sorted."""
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found, todo = [], [(0, len(ids))]
    while todo:
        a, z = todo.pop()
        for b, y in _stretches(ids[a:z], max(1, shortest // 2)):
            if y - b >= shortest:
                if y - b < 0.9 * (z - a):  # what repeated may lie outside by now
                    todo.append((a + b, a + y))
                else:
                    found += [(a + b + s, e - s, p) for (s, p), e in _squares(ids[a + b : a + y].tolist()).items() if e - s >= shortest]
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start, then period)
    and ``collapsed`` (the text with one space between words, without the words that
    only repeat what a run starts with) of every row of ``docs``.

    Words are split at ASCII white space.  A null text has no words; its ``collapsed``
    is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, texts = [], []
            for text in b["text"]:
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                own = find_runs(words, shortest) if len(words) >= shortest else []
                if own:
                    stays = np.ones(len(words), bool)
                    for start, length, period in own:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(runs, RUN), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    out = rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return out.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: how many runs there are, the longest of them (the
    first of equal ones, then that of the smallest period) and digests of all runs and
    of the collapsed text."""
    longest = F.element_at(
        F.sort_array(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", F.when(F.size("runs") > 0, longest).alias("longest"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"longest.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
