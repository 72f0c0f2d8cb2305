"""Counts over sliding event-time windows without copying rows per window.

``F.window(ts, size, slide)`` copies every input row into size/slide windows
before aggregating, which is 720 copies for a 1-hour window sliding by 5
seconds. Here rows are first reduced to one weight per key and range of window
ends (a pane for ordinary windows). Each range becomes a +weight at its first
window end and a -weight one slide after its last; a running sum of these
deltas per key gives the count of every window end, and only the output rows
are materialised.

The running sum is partitioned by key and a coarse block of window ends, each
range being copied to the (at most two) blocks it touches, so no task holds
more than one block of one key's panes whatever the data volume, and a hot key
is already reduced to one row per pane by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import DAY, col_of, floor_to, window_end_ranges
from tidemark.operators.topn import top_n


def _block_of(c: Column, block: int) -> Column:
    return (floor_to(c, block) / block).cast("long")


def _ranges(df: DataFrame, keys: list[str], first_end, last_end, weight) -> DataFrame:
    w = F.lit(1).cast("long") if weight is None else col_of(weight).cast("long")
    return (df.groupBy(*[F.col(k) for k in keys], col_of(first_end).alias("_first"),
                       col_of(last_end).alias("_last"))
            .agg(F.sum(w).alias("_w")))


def _spans(ranges: DataFrame, keys: list[str], step: int, block: int, out: str) -> DataFrame:
    """Runs of window ends with one count per key: keys, _lo, _hi, ``out``."""
    if block % step:
        raise ValueError("block must be a multiple of the step")
    ranges = ranges.withColumn(
        "_blk", F.explode(F.sequence(_block_of(F.col("_first"), block),
                                     _block_of(F.col("_last"), block))))
    deltas = ranges.select(
        *keys, "_blk",
        F.explode(F.array(
            F.struct(F.col("_first").alias("p"), F.col("_w").alias("d")),
            F.struct((F.col("_last") + step).alias("p"), (-F.col("_w")).alias("d")))).alias("_e"))
    deltas = deltas.select(*keys, "_blk", F.col("_e.p").alias("_p"), F.col("_e.d").alias("_d"))
    order = Window.partitionBy(*keys, "_blk").orderBy("_p")
    running = (deltas
               .withColumn("_run", F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_next", F.lead("_p").over(order)))
    lo = F.greatest(F.col("_p"), F.col("_blk") * block)
    hi = F.least(F.col("_next") - step, (F.col("_blk") + 1) * block - step)
    return (running.where((F.col("_run") > 0) & (F.col("_next") > F.col("_p")))
            .select(*keys, lo.alias("_lo"), hi.alias("_hi"), F.col("_run").alias(out))
            .where(F.col("_lo") <= F.col("_hi")))


def _ends(spans: DataFrame, keys: list[str], step: int, out: str) -> DataFrame:
    return spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long")))
                        .alias("window_end"), out)


def ranged_window_counts(df: DataFrame, keys: Sequence[str], first_end: str | Column,
                         last_end: str | Column, step: int, weight: str | Column | None = None,
                         block: int = DAY, out: str = "cnt") -> DataFrame:
    """Add each row's weight to every window end E (a multiple of ``step``) with
    first_end <= E <= last_end, and return keys, ``window_end`` (epoch seconds)
    and the summed weight for every end whose sum is positive.

    ``block`` must be a multiple of ``step`` and at least the widest range.
    """
    keys = list(keys)
    spans = _spans(_ranges(df, keys, first_end, last_end, weight), keys, step, block, out)
    return _ends(spans, keys, step, out)


def ranged_window_top_n(df: DataFrame, key: str, first_end: str | Column, last_end: str | Column,
                        step: int, n: int, block: int = DAY, weight: str | Column | None = None) -> DataFrame:
    """Top n keys by row count, or by the sum of ``weight`` (whole numbers above 0),
    with ties by key, for every window end, as window_end, rank, key, cnt.

    Only counts of at least 2 are spread to all their window ends. A key
    counted once in a window can rank there only if fewer than n keys have 2
    or more, so single counts are spread only into those deficient window
    ends, found from the (time-bounded) set of all window ends. Long-tail keys
    seen once therefore cost one span row, not one row per window.
    """
    spans = _spans(_ranges(df, [key], first_end, last_end, weight), [key], step, block, "cnt")
    ends = (spans.select("_lo", "_hi").distinct()
            .select(F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("window_end"))
            .distinct())
    many = _ends(spans.where(F.col("cnt") >= 2), [key], step, "cnt")
    full = (many.groupBy("window_end").agg(F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") >= n).select("window_end"))
    short = ends.join(full, "window_end", "left_anti")
    join_block = max(step, block // 24 - (block // 24) % step)
    singles = (spans.where(F.col("cnt") < 2)
               .withColumn("_jb", F.explode(F.sequence(_block_of(F.col("_lo"), join_block),
                                                       _block_of(F.col("_hi"), join_block)))))
    short = short.withColumn("_jb", _block_of(F.col("window_end"), join_block))
    single_rows = (singles.join(short, "_jb")
                   .where(F.col("window_end").between(F.col("_lo"), F.col("_hi")))
                   .select(key, "window_end", "cnt"))
    candidates = many.unionByName(single_rows)
    ranked = top_n(candidates, ["window_end"], [F.col("cnt").desc(), F.col(key).asc()], n)
    return ranked.select("window_end", "rank", key, "cnt")


def sliding_window_counts(df: DataFrame, keys: Sequence[str], seconds: str | Column,
                          size: int, slide: int, block: int = DAY, out: str = "cnt") -> DataFrame:
    """Rows per key in every window [start, start+size) with start a multiple of
    ``slide`` that holds at least one row; ``window_end`` in epoch seconds."""
    first, last = window_end_ranges(seconds, size, slide)
    return ranged_window_counts(df, keys, first, last, slide,
                                block=max(block - block % slide, size), out=out)


def sliding_window_top_n(df: DataFrame, key: str, seconds: str | Column, size: int, slide: int,
                         n: int, block: int = DAY) -> DataFrame:
    """Top n keys by rows in every sliding window (see :func:`ranged_window_top_n`)."""
    first, last = window_end_ranges(seconds, size, slide)
    return ranged_window_top_n(df, key, first, last, slide, n, block=max(block - block % slide, size))
