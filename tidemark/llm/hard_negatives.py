"""Hard negatives for contrastive training: rows that resemble an anchor, though less than its positives do.

Resemblance is the inner product. Every vector gets one more component that brings
all of them to the same length; a greater inner product is then a smaller
distance, and a cover tree can bound it: a node covers its vectors within a radius,
so the distance to its centre tells how large and how small their products can be.
A search opens the node with the largest bound first, skips nodes that lie outside
all score windows still open, and scores the vectors of a leaf exactly.

Vectors are dealt in blocks with a tree each, and anchors in groups. Every group
meets every block, and the best rows of each block are merged per anchor.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import ship_code

BLOCK, ANCHORS = 8192, 1024
SHRINK, CHILDREN, LEAF = 1.3, 16, 1024


class CoverTree:
    """A cover tree over the rows of a matrix, searched by inner product."""

    def __init__(self, rows: np.ndarray):
        squares = np.einsum("ij,ij->i", rows, rows)
        self.square = squares.max()
        self.points = np.column_stack([rows, np.sqrt(self.square - squares)])
        # A node is (numbers of its rows, its rows, nothing), or (nothing, nothing, its children's centres, radii and nodes).
        start = self._distances(np.arange(len(rows)), 0)
        self.root = self._node(np.arange(len(rows)), start)

    def _distances(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.square - self.points[members] @ self.points[centre]), 0))

    def _node(self, members: np.ndarray, near: np.ndarray) -> tuple:
        """Cover the members with balls of a smaller radius, around the farthest ones from the centres so far."""
        radius = near.max()
        if len(members) <= LEAF or not radius:
            return members, self.points[members, :-1], None
        centres, owner = [members[near.argmin()]], np.zeros(len(members), dtype=np.int64)
        while len(centres) < CHILDREN and near.max() > radius / SHRINK:
            centres.append(members[near.argmax()])
            far = self._distances(members, centres[-1])
            closer = far < near
            owner[closer], near = len(centres) - 1, np.minimum(near, far)
        parts = [np.flatnonzero(owner == k) for k in range(len(centres))]
        if max(map(len, parts)) == len(members):
            return members, self.points[members, :-1], None
        chosen = [k for k, part in enumerate(parts) if len(part)]
        return None, None, (self.points[[centres[k] for k in chosen]], np.array([near[parts[k]].max() for k in chosen]),
                         [self._node(members[parts[k]], near[parts[k]]) for k in chosen])

    def best(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: np.ndarray,
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (lowest, highest score): the rows of the ``count`` best allowed scores in it, and the scores.

        Equal scores rank by ``ids``. Scores of whole numbers are exact up to 2^53.
        """
        square = self.square + query @ query
        slack = 1e-9 * square
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(windows)
        least, most = windows[:, 0].copy(), windows[:, 1]  # a row must reach ``least`` to get on a window's list
        queue, turn = [(-np.inf, 0, self.root)], 0
        while queue and -queue[0][0] >= least.min():
            members, rows, below = heapq.heappop(queue)[2]
            if below:
                centres, radii, nodes = below
                distance = np.sqrt(np.maximum(square - 2 * (centres[:, :-1] @ query), 0))
                upper = (square - np.maximum(distance - radii, 0) ** 2) / 2 + slack
                lower = (square - (distance + radii) ** 2) / 2 - slack
                open_ = ((upper[:, None] >= least) & (lower[:, None] <= most)).any(axis=1)
                for k in np.flatnonzero(open_):
                    turn += 1
                    heapq.heappush(queue, (-upper[k], turn, nodes[k]))
                continue
            scores = rows @ query
            usable = np.flatnonzero((scores >= least.min()) & (scores <= most.max()))
            usable = usable[allowed[members[usable]]]
            members, scores = members[usable], scores[usable]
            for k in range(len(windows)):
                fit = (scores >= least[k]) & (scores <= most[k])
                if fit.any():
                    places = np.concatenate([found[k][0], members[fit]])
                    points = np.concatenate([found[k][1], scores[fit]])
                    top = np.lexsort((ids[places], -points))[:count]
                    found[k] = places[top], points[top]
                    if len(top) == count:
                        least[k] = points[top[-1]]
        return found


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (each component times ``scale``, rounded down) of the usable rows.

    Rows with a null label or vector, or with a null or non-finite component, are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) "
    return (vectors.where(f"{usable} and abs(x) < double('Infinity'))").select("vec_id", "label", whole.alias("vector"))
            .where("size(vector) > 0"))


def _matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(table.column("vector").combine_chunks().flatten()).reshape(table.num_rows, -1)


def _searched(rows: DataFrame, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every anchor with the tree of every block of rows that have as many components."""
    blocks, groups = -(-rows.count() // BLOCK) or 1, -(-anchors.count() // ANCHORS) or 1
    key = [F.size("vector").alias("__size"), "__block", "__group"]

    def of_row(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = rows.withColumn("__block", of_row(blocks)).withColumn("__group", each(groups))
    right = anchors.withColumn("__group", of_row(groups)).withColumn("__block", each(blocks))
    names = [part.split()[0] for part in schema.split(", ")]

    def meet(block: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and group.num_rows:
            block = block.sort_by("row")  # a repeated task builds the same tree
            tree = CoverTree(_matrix(block))
            own = [np.asarray(block.column(name)) for name in ("row", "id", "label")]
            for anchor, query in zip(group.drop_columns(["vector"]).to_pylist(), _matrix(group)):
                found += search(tree, query, anchor, *own)
        return pa.table({name: pa.array([row[k] for row in found], type=pa.int64()) for k, name in enumerate(names)})

    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, schema)


def _positives(count: int) -> Callable:
    def search(tree, query, anchor, rows, ids, labels):
        allowed = (labels == anchor["label"]) & (rows != anchor["row"])
        (at, scores), = tree.best(query, allowed, ids, np.array([[-np.inf, np.inf]]), count)
        return [(anchor["row"], rows[k], ids[k], int(score)) for k, score in zip(at, scores)]
    return search


def _negatives(count: int, low: int, high: int) -> Callable:
    def search(tree, query, anchor, rows, ids, labels):
        windows = np.array([[-(-low * score // 100), high * score // 100] for score in anchor["scores"]], dtype=np.float64)
        found = tree.best(query, labels != anchor["label"], ids, windows, count)
        return [(anchor["row"], rows[k], ids[k], int(score), of)
                for of, (at, scores) in zip(anchor["scores"], found) for k, score in zip(at, scores)]
    return search


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``vectors`` has ``vec_id``, ``label`` (both not null) and ``vector``, an array of
    whole numbers (see :func:`quantised`); the SQL condition ``anchors`` tells which
    rows are anchors. A row's score is its inner product with the anchor, exact up to
    2^53. The positives of an anchor are its ``positives`` best other rows of the same
    label. Of the rows in a positive's window, the ``negatives`` best are returned:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. Higher scores come first, ties by vec_id. A positive with a
    score below zero has an empty window. Only vectors with as many components as
    the anchor are compared. Repeated rows are rows of their own; an empty table
    gives no rows, and other columns are ignored.
    """
    ship_code(vectors.sparkSession)
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"),
                                 "label", F.col("vector").cast("array<double>").alias("vector"),
                                 F.expr(anchors).alias("anchor")), "hard_negatives")
    candidates, queries = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    best = [F.col("score").desc(), F.col("id"), F.col("other")]
    near = _searched(candidates, queries, _positives(positives), "anchor long, other long, id long, score long")
    near = stored(near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor").orderBy(*best)))
                  .where(F.col("rank") <= positives), "hard_negatives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_set("score")).alias("scores"))
    far = _searched(candidates, stored(queries.join(scores, "row"), "hard_negatives"), _negatives(negatives, low, high),
                    "anchor long, other long, id long, score long, positive_score long")
    far = (far.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "positive_score").orderBy(*best)))
           .where(F.col("rank") <= negatives))
    named = near.join(queries.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(far, ["anchor", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
