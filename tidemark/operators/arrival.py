"""Arrival-order high-water mark: the largest event time seen before each row.

A running max over the whole feed in arrival order is a single global order;
it is computed here as a two-level scan: rows are cut into blocks of
consecutive arrival numbers, each block's max is taken in parallel, a running
max over the (small) table of block maxima gives every block its carried-in
value, and the running max inside each block is a window over that block
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import col_of, floor_to


def prior_high_water(df: DataFrame, arrival: str, value: str | Column, out: str = "prior_max",
                     block_rows: int = 1 << 17) -> DataFrame:
    """Add ``out``: max of ``value`` over rows with a smaller ``arrival`` (null for none)."""
    blk = (floor_to(arrival, block_rows) / block_rows).cast("long")
    rows = df.withColumn("_blk", blk).withColumn("_val", col_of(value))
    block_max = rows.groupBy("_blk").agg(F.max("_val").alias("_bmax"))
    carried = block_max.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    inside = Window.partitionBy("_blk").orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max("_val").over(inside))
    joined = rows.join(carried.select("_blk", "_carry"), "_blk")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_val", "_local", "_carry")
