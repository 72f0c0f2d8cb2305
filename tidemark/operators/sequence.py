"""Neighbouring rows in per-key event sequences, without one task per key.

Pattern rules over a user's ordered events (two fails in a row, three fails
within 5 s, ...) need the previous (or next) few rows of each row. A window
partitioned by key alone sends a heavily attacked account to one task, so the
sequence is cut into (key, time block) partitions. Each block receives, as
read-only context, the rows just before its first row and just after its
last row: they are the last (or first) rows of neighbouring blocks, found
among each block's tail (or head) rows by their position in the small per-key
table of tails (or heads).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR, floor_to
from tidemark.operators.topn import top_n


def _context(rows: DataFrame, keys: list[str], order: list[str], carried: list[str], n: int,
             before: bool) -> DataFrame:
    """The n rows before each block's first row (``before``) or after its last row."""
    asc = [F.col(c).asc_nulls_first() for c in order]
    desc = [F.col(c).desc_nulls_last() for c in order]
    edge = top_n(rows.select(*keys, "_blk", *carried), keys + ["_blk"], desc if before else asc, n, "_rd")
    edge = edge.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy("_blk", *asc)))
    bound = F.min("_pos") if before else F.max("_pos")
    anchors = edge.groupBy(*keys, "_blk").agg(bound.alias("_target"))
    targets = (F.sequence(F.col("_pos") + 1, F.col("_pos") + n) if before
               else F.sequence(F.col("_pos") - n, F.col("_pos") - 1))
    context = (edge.drop("_blk", "_rd").withColumn("_target", F.explode(targets))
               .join(anchors, keys + ["_target"]).drop("_target", "_pos")
               .withColumn("_ctx", F.lit(True)))
    missing = [c for c in rows.columns if c not in context.columns]
    return context.select(*context.columns, *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                              for c in missing])


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str,
                    columns: Sequence[str], before: int = 0, after: int = 0,
                    block_seconds: int = HOUR) -> DataFrame:
    """Add ``prev{i}_{c}`` (i = 1..before) and ``next{i}_{c}`` (i = 1..after) for
    every c in ``columns``: the value of c in the row i places before or after
    in the key's sequence ordered by ``order`` (ascending, nulls first); null
    when there is no such row. ``time_col`` (epoch seconds, not null) must be
    the leading order column.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    blk = (floor_to(time_col, block_seconds) / block_seconds).cast("long")
    rows = df.withColumn("_blk", blk).withColumn("_ctx", F.lit(False))
    carried = list(dict.fromkeys(order + columns))
    both = rows
    if before:
        both = both.unionByName(_context(rows, keys, order, carried, before, True))
    if after:
        both = both.unionByName(_context(rows, keys, order, carried, after, False))
    w = Window.partitionBy(*keys, "_blk").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    for c in columns:
        for i in range(1, before + 1):
            both = both.withColumn(f"prev{i}_{c}", F.lag(c, i).over(w))
        for i in range(1, after + 1):
            both = both.withColumn(f"next{i}_{c}", F.lead(c, i).over(w))
    return both.where(~F.col("_ctx")).drop("_blk", "_ctx")
