"""Runs of repeated words against a search of all periods."""

import random
from hashlib import sha256

import pytest
from samples import odd_documents, with_clashing_columns

from kelvin.llm.periodic_runs import find_runs, periodic_runs, run_summary


def runs_by_hand(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        first = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - first >= max(shortest, 2 * p):
                    found.setdefault((first, i + p), p)  # a stretch with a smaller period has it first
                first = i + 1
    return sorted(((a, z - a, p) for (a, z), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [2, 4, 12])
def test_all_runs_are_found(shortest):
    r = random.Random(shortest)
    for _ in range(800):
        words = [r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(70))]
        if words and r.random() < 0.6:
            start, period = r.randrange(len(words)), r.randrange(1, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert find_runs(words, shortest) == runs_by_hand(words, shortest), words


def test_long_runs():
    once = [str(i) for i in range(5000)]
    assert find_runs(once * 2 + once[:100]) == [(0, 10_100, 5000)]
    assert find_runs(["a"] * 50_000) == [(0, 50_000, 1)]


def test_documents(spark):
    repeating = "tell me more " * 9 + "and then\nstop " * 6
    rows = [(i, t) for i, t in odd_documents() if len(t or "") < 20_000] + [(50, repeating), (50, repeating), (51, "no no no no no no no no no no no")]
    want = []
    for i, t in rows:
        words = (t or "").encode().split()
        runs = runs_by_hand(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        exponent = 1000 * longest[1] // longest[2] if runs else None
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want.append((i, len(runs), *longest, exponent, sha256(lines.encode()).hexdigest(), sha256(kept).hexdigest()))
    got = run_summary(periodic_runs(with_clashing_columns(spark, rows))).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    text = next(r.collapsed for r in periodic_runs(spark.createDataFrame([(50, repeating)], "doc_id long, text string")).collect())
    assert text == "tell me more and then stop"


def test_no_documents(spark):
    assert run_summary(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
