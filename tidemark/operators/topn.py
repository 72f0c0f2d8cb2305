"""Top-N per group.

``row_number() <= n`` is planned as a partial WindowGroupLimit before the
shuffle and a final one after it, so at most n rows per group leave each map
task; a group with millions of candidates never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group (1-based, ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def positions(df: DataFrame, group: Sequence[str], time_col: str, ties: Sequence[Column],
              out: str = "pos") -> DataFrame:
    """1-based position of each row in its group ordered by ``time_col`` (a
    whole-second epoch), then ``ties``.

    A ``row_number`` over the whole group would put a large group in one task.
    Here rows are counted per (group, second), a running sum over those
    counts (at most one row per second of the group's time span) gives each
    second's offset, and rows are numbered only inside their (group, second).
    """
    group = list(group)
    per_second = df.groupBy(*group, time_col).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_second.withColumn("_before", F.sum("_n").over(running) - F.col("_n")).drop("_n")
    within = Window.partitionBy(*group, time_col).orderBy(*ties)
    numbered = df.join(offsets, group + [time_col]).withColumn(
        out, (F.col("_before") + F.row_number().over(within)).cast("long"))
    return numbered.drop("_before")
