"""The latest earlier row of another table, without pairing all rows of a key.

Both tables are put in one sequence per key, in which every row takes the latest
entry before it. Sequences are cut into blocks of time; a block gets the last entry
of the blocks before it from a table with one row per key and block, so a busy key
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to


def with_latest(df: DataFrame, entries: DataFrame, keys: Sequence[str], time_col: str, value: str, block: int) -> DataFrame:
    """Add ``value`` of the key's latest entry at or before each row's time (null: none).

    Of several entries at the same time, the one with the smallest value counts.
    Both tables have the keys and ``time_col``, whole numbers that are not null;
    ``block`` is the width of a block in the same unit.
    """
    keys = list(keys)
    entry = F.struct(F.col(time_col).alias("at"), value)
    once = entries.groupBy(*keys, time_col).agg(F.min(value).alias(value)).select(*keys, time_col, entry.alias("_entry"))
    both = df.withColumn("_row", F.lit(True)).unionByName(once.withColumn("_row", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("_blk", (floor_to(time_col, block) / block).cast("long"))
    # False sorts first: an entry at a row's own time comes before the row.
    so_far = Window.partitionBy(*keys, "_blk").orderBy(time_col, "_row").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_local", F.last("_entry", ignorenulls=True).over(so_far))
    order = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_blk").agg(F.max("_entry").alias("_newest"))
               .withColumn("_carried", F.last("_newest", ignorenulls=True).over(order)).drop("_newest"))
    carried = carried.withColumnsRenamed({name: f"_of{name}" for name in (*keys, "_blk")})
    same = " and ".join(f"{name} <=> _of{name}" for name in (*keys, "_blk"))
    return (both.where("_row").join(carried, F.expr(same))
            .select(*df.columns, F.coalesce("_local", "_carried")[value].alias(value)))
