"""The hash tree against one built level by level."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from samples import odd_documents

from kelvin.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, `a.b` int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_by_hand(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_by_hand(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after it on each level."""
    nodes, below, ways = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    ways[leaf].append(("".join(nodes[run.start : j]), "".join(nodes[j + 1 : run.stop])))
        below = [[leaf for j in run for leaf in below[j]] for run in runs]
        nodes = [digest("".join(nodes[run.start : run.stop])) for run in runs]
    return nodes[0], ways


def made_up_rows() -> list[tuple]:
    """Sources of one to 90 rows, one of them null, one empty; null and repeated ids."""
    rows = [(i, [None, "", "b", "é", "z"][min(4, i % 9)], None if i % 7 else "en", i if i % 5 else None, t, "x", 1) for i, t in odd_documents()[:-6]]
    rows += [(1000 - i, "large", "de", i, f"text {i}\n", "y", 2) for i in range(90)]
    return [*rows, rows[3], rows[3], (None, "z", None, None, None, None, None), (None, "lone", "en", 1, "t", None, None)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_witnesses(spark, levels):
    rows = made_up_rows()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0], leaf_by_hand(r)))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        by_source[s].sort(key=lambda x: (x[0], x[1] or 0, x[2]))
        trees.append(tree_by_hand([leaf for _, _, leaf in by_source[s]]))
    root, above = tree_by_hand([t[0] for t in trees])
    want = Counter()
    for s, (subroot, ways), more in zip(sources, trees, above):
        for (_, i, leaf), way in zip(by_source[s], ways):
            before, after = zip(*way, *more)
            want[i, s, leaf, before, after, subroot, root] += 1

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = M.manifest(docs, carry=("a.b", "leaf"), levels=levels).withColumn("back", M.folded(F.col("leaf"), F.col("before"), F.col("after")))
    got = found.collect()
    assert Counter((r.doc_id, r.source, r.leaf, tuple(r.before), tuple(r.after), r.subroot, r.root) for r in got) == want
    assert {r.back for r in got} == {root}
    assert Counter(tuple(r.carried) for r in got) == Counter((r[6], r[5]) for r in rows)


def test_one_document_is_its_own_root(spark):
    row = (5, "s", "en", 1, "t", None, None)
    got = M.manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert got.root == got.leaf == leaf_by_hand(row) and got.before == []


def test_no_documents(spark):
    assert M.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lengths_keep_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), ("a", "-")], "a string, b string")
    assert rows.select(M.leaf_digest(F.col("a"), F.col("b"))).distinct().count() == 4
