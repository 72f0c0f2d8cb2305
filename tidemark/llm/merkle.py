"""Merkle manifest of a table: a digest per row, a tree per key, and one root over all keys.

Every row is a leaf. The leaves of a key stand in order, and each run of three
neighbours is hashed into a parent until one node is left, the key's subroot; the
subroots form a tree of the same kind. Whoever holds a row and the siblings on its
way up can fold them into the root, and so prove that the row is unchanged.

The levels are built with lag and lead windows. A node lives in the row of its
first leaf, so its neighbours lie a fixed number of rows away: 1, 3, 9, ... leaves
by level. Rows are dealt in blocks of 3^7 leaves, each of which is one subtree and
one window, so a key with most of the rows is spread over many tasks. The tops of
the blocks are the leaves of the next round, which has 2,187 times fewer rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

FAN, LEVELS = 3, 7
BLOCK = FAN ** LEVELS
EMPTY_PATH = "cast(array() as array<struct<left:string,right:string>>)"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of the values: each as its UTF-8 length, a colon and its text, null as a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf digest and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, left to right."""
    siblings = F.transform(path, lambda at: F.concat(at["left"], at["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with their place in their ``__key`` (``__at``, from 0) and its size (``__of``).

    Rows are dealt by ranges of key and order, numbered within each range, and
    moved on by the rows of earlier ranges, so no key has to fit in one task.
    """
    dealt = stored(rows.repartitionByRange("__key", *order).withColumn("__part", F.spark_partition_id()), "merkle")
    key = Window.partitionBy("__key")
    sizes = dealt.groupBy("__key", "__part").count().select(
        "__key", "__part", F.sum("count").over(key).alias("__of"),
        (F.sum("count").over(key.orderBy("__part")) - F.col("count") - 1).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__key", "__part").orderBy(*order))
    return (dealt.withColumn("__place", place).join(sizes, ["__key", "__part"])
            .withColumn("__at", F.col("__place") + F.col("__before")).drop("__part", "__place", "__before"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The nodes with ``__path`` up to the top of their block, which ``__top`` holds in the block's first row."""
    block = Window.partitionBy("__key", "__block").orderBy("__at")
    rows = nodes.withColumn("__block", F.expr(f"__at div {BLOCK}")).withColumnRenamed("__node", "__node0")
    for level in range(LEVELS):
        step, node = FAN ** level, F.col(f"__node{level}")
        here, count = F.expr(f"__at div {step}"), F.expr(f"(__of + {step - 1}) div {step}")
        slot = here % FAN
        run = F.least(F.lit(FAN), count - here + slot)
        none = F.lit("")
        left = F.concat(*(F.when(slot >= back, F.lag(node, back * step).over(block)).otherwise(none)
                          for back in range(FAN - 1, 0, -1)))
        right = F.concat(*(F.when(slot + on < run, F.lead(node, on * step).over(block)).otherwise(none)
                           for on in range(1, FAN)))
        first, merging = F.col("__at") % step == 0, count > 1
        rows = rows.withColumn(f"__side{level}", F.when(first & merging, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(merging, F.sha2(F.concat(node, F.col(f"__side{level}.right")), 256)).otherwise(node)
        rows = rows.withColumn(f"__node{level + 1}", F.when(F.col("__at") % (step * FAN) == 0, parent))
    # The row of a node's first leaf is the latest one, up to a leaf's own, that has siblings of that level.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = [F.last(f"__side{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return rows.select(*(c for c in nodes.columns if c != "__node"), "__block", F.array_compact(F.array(*sides)).alias("__path"),
                       F.col(f"__node{LEVELS}").alias("__top"))


def _climb(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with what ``crown`` adds to the last node of their key, and with their ``path`` to the root."""
    if (nodes.agg(F.max("__of")).first()[0] or 1) == 1:
        return crown(nodes)
    rows = stored(_subtrees(nodes), "merkle")
    tops = rows.where(f"__at % {BLOCK} = 0").select(
        "__key", F.col("__block").alias("__at"), F.expr(f"(__of + {BLOCK - 1}) div {BLOCK}").alias("__of"),
        F.col("__top").alias("__node"))
    above = _climb(tops, crown)
    added = [name for name in above.columns if name not in tops.columns]
    return (rows.join(above.select("__key", F.col("__at").alias("__block"), *added), ["__key", "__block"])
            .withColumn("path", F.concat("__path", "path")).drop("__block", "__path", "__top"))


def _root(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("path", F.expr(EMPTY_PATH)).withColumnRenamed("__node", "root")


def _over_keys(nodes: DataFrame) -> DataFrame:
    """The one node left of each key as ``subroot``, with its way up the tree over all subroots."""
    subroots = (nodes.drop("__at", "__of").withColumn("subroot", F.col("__node"))
                .withColumnRenamed("__key", "__name").withColumn("__key", F.lit("")))
    return (_climb(_numbered(subroots, ["__name"]), _root).drop("__key", "__of")
            .withColumnRenamed("__name", "__key").withColumn("__at", F.lit(0).cast("long")))


def manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             key: str = "source", order: str = "doc_id", also: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: ``order``, ``leaf``, ``path`` (siblings up to the root), ``subroot`` and ``root``.

    A leaf is the digest of ``fields``. Leaves with a null ``key`` form a tree of
    their own, which comes first; the other keys follow by their UTF-8 bytes. In a
    tree, a null ``order`` comes first, and rows with equal ``order`` follow their
    digests, so repeated rows are leaves of their own and the root doesn't depend on
    where rows are stored. ``also`` names further columns to compute from the
    documents; others are left out. An empty table has no rows and no root.
    """
    rows = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("__key"), F.col(order),
        row_digest(*(F.col(name) for name in fields)).alias("leaf"),
        *(column.alias(name) for name, column in (also or {}).items())), "merkle")
    leaves = _numbered(rows, [order, "leaf"]).withColumn("__node", F.col("leaf"))
    return _climb(leaves, _over_keys).select(order, "leaf", *(also or {}), "path", "subroot", "root")
