"""A manifest that proves which documents a dataset holds.

Each document is a leaf of a hash tree: leaves of a source form one tree, the roots
of the sources another.  A node is the SHA-256 of up to three neighbours, so whoever
knows the root can check one document with the few digests beside its way up, its
*witness*.

Leaves are numbered within their source and dealt into aligned blocks.  A block takes
its leaves one by one: a subtree stays open until its siblings are there, and each
sibling that is completed extends the witnesses of all leaves below.  The roots of the
blocks are appended to further blocks in the same way until one root is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvin.llm.staging import staged

WAYS = 3  # nodes under one parent
LEVELS = 6  # of a block
WITNESS = "before array<string>, after array<string>, top string"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows run
    together; ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class OpenTree:
    """A tree that grows leaf by leaf up to ``height`` levels."""

    def __init__(self, height: int):
        self.height = height
        self.open: list[list] = [[] for _ in range(height + 1)]  # per level: (digest, leaves below)
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.open[0].append((digest, [len(self.before)]))
        self.before.append([])
        self.after.append([])
        for level in range(self.height):
            if len(self.open[level]) < WAYS:
                break
            self._join(level)

    def _join(self, level: int) -> None:
        siblings = self.open[level]
        digests = [d for d, _ in siblings]
        for i, (_, leaves) in enumerate(siblings):
            left, right = "".join(digests[:i]), "".join(digests[i + 1 :])
            for leaf in leaves:
                self.before[leaf].append(left)
                self.after[leaf].append(right)
        self.open[level + 1].append((sha256("".join(digests).encode()).hexdigest(), [x for _, leaves in siblings for x in leaves]))
        self.open[level] = []

    def close(self) -> str:
        """Join what is still open; the digest of the whole tree."""
        for level in range(self.height):
            if self.open[level]:
                self._join(level)
        return self.open[self.height][0][0]


def _height(size: int, levels: int) -> int:
    """Levels above so many nodes, as far as a block reaches."""
    return next((h for h in range(levels) if WAYS**h >= size), levels)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in ``tree``, by ``order``, and the tree's
    ``size``.  Sorted over the whole cluster, so that a tree may hold any share of
    the rows."""
    by_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(by_order.withColumn("row_no", F.monotonically_increasing_id()), "ordered_nodes")
    part = F.shiftright("row_no", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("row_no").alias("first_no"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("tree").alias("of_tree"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_no")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    joined = rows.join(parts, (F.col("tree") == F.col("of_tree")) & (F.shiftright("row_no", 33) == F.col("of_part")))
    return joined.select(*nodes.columns, (F.col("row_no") + F.col("shift")).alias("place"), "size")


def _appended(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their witness within their block and the block's root, ``top``."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = OpenTree(_height(table["size"][0].as_py(), levels))
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        top = tree.close()
        for name, values, kind in (("before", tree.before, pa.list_(pa.string())), ("after", tree.after, pa.list_(pa.string())), ("top", [top] * len(table), pa.string())):
            table = table.append_column(name, pa.array(values, kind))
        return table

    rows = nodes.withColumn("block", F.expr(f"place div {WAYS**levels}"))
    schema = StructType([*rows.schema.fields, *StructType.fromDDL(WITNESS).fields])
    return rows.groupBy("tree", "block").applyInArrow(run, schema)


def _parents(nodes: DataFrame, levels: int) -> DataFrame:
    """The blocks of ``nodes`` as nodes of the next round."""
    size = F.ceil(F.col("size") / WAYS**levels).cast("long").alias("size")
    return nodes.where(F.col("place") % WAYS**levels == 0).select("tree", F.col("block").alias("place"), size, F.col("top").alias("digest"))


def _joined(nodes: DataFrame, above: DataFrame, on: Column) -> DataFrame:
    """Witnesses of ``nodes`` up to the root of what is ``above`` them."""
    above = above.select(*(F.col(c).alias(f"above_{c}") for c in above.columns))
    both = nodes.join(above, on)
    longer = {w: F.concat(w, f"above_{w}") for w in ("before", "after")}
    return both.withColumns({**longer, "top": F.col("above_top")}).select(*nodes.columns)


def _to_the_root(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their witness up to the root of their tree, ``top``.

    With six levels, each round leaves one node of 729, so a trillion leaves take five."""
    if nodes.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.withColumns({"before": none, "after": none, "top": F.col("digest")})
    own = staged(_appended(nodes, levels), "tree_nodes")
    above = _to_the_root(_parents(own, levels), levels)
    return _joined(own, above, (F.col("tree") == F.col("above_tree")) & (F.col("block") == F.col("above_place"))).drop("block")


def manifest(docs: DataFrame, carry: tuple[str, ...] = (), levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``,
    ``text``): ``doc_id``, ``source``, ``leaf``, its witness ``before`` and ``after``
    (digests of the siblings on either side, joined, level by level), ``subroot`` (of
    its source), ``root``, and the columns named in ``carry`` as a struct ``carried``.
    ``levels`` sets how high a block is, not the result.

    Rows with null ids come first, those with equal ids are ordered by their digest;
    repeated rows are leaves of their own.  Null is a source like any other and comes
    before all others.  An empty table has no root."""
    leaf = leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    carried = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.struct(F.lit(0).alias("none"))
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree")
    leaves = _numbered(docs.select("doc_id", "source", tree, leaf.alias("digest"), carried.alias("carried")), ["doc_id", "digest"])
    leaves = staged(_appended(leaves, levels), "leaves")
    blocks = staged(_to_the_root(_parents(leaves, levels), levels).select("tree", "place", "before", "after", "top"), "blocks")

    roots = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    sources = staged(_to_the_root(_numbered(roots, ["source"]), levels).select("source", "before", "after", "top"), "sources")
    blocks = _joined(blocks.withColumn("subroot", F.col("top")), sources, F.col("tree") == F.col("above_source"))

    above = blocks.select("subroot", *(F.col(c).alias(f"above_{c}") for c in ("tree", "place", "before", "after", "top")))
    found = leaves.join(above, (F.col("tree") == F.col("above_tree")) & (F.col("block") == F.col("above_place")))
    return found.select(
        "doc_id",
        "source",
        F.col("digest").alias("leaf"),
        F.concat("before", "above_before").alias("before"),
        F.concat("after", "above_after").alias("after"),
        "subroot",
        F.col("above_top").alias("root"),
        "carried",
    )


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest leads to with a witness."""
    steps = F.zip_with(before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a")))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["b"], node, s["a"]).cast("binary"), 256))


def witness_digest(before: Column, after: Column) -> Column:
    """One digest of a whole witness, to compare witnesses by."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "").cast("binary"), 256)
