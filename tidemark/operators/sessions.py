"""Events of one key cut into sessions wherever nothing happens for longer than a gap.

A window over all events of a key would put a busy key in one task. Here a key's events
are first reduced to slots of time no longer than the gap: no session can end inside
a slot, so all its events share one session. The windows then see one row per key and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to


def session_slots(rows: DataFrame, keys: Sequence[str], time_col: str, slot: str) -> DataFrame:
    """One row per key and slot with the times of its first and last event, all that gaps depend on."""
    return rows.groupBy(*keys, slot).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))


def with_session_start(df: DataFrame, keys: Sequence[str], time_col: str, gap: int, out: str = "session") -> DataFrame:
    """Add ``out``, the time of the first event of each row's session.

    A session ends when the next event of its key comes more than ``gap`` seconds
    after the one before; one exactly ``gap`` later still belongs to it. Times are
    whole epoch seconds and not null; keys may be null and then form a key of their own.
    """
    keys = list(keys)
    rows = df.withColumn("_slot", floor_to(time_col, gap + 1).cast("long"))
    slots = session_slots(rows, keys, time_col, "_slot")
    order = Window.partitionBy(*keys).orderBy("_slot")
    before = F.lag("_last").over(order)
    opens = F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first"))
    start = F.last("_opens", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    slots = slots.withColumn("_opens", opens).select(
        *(F.col(key).alias(f"_{key}") for key in keys), F.col("_slot").alias("_same_slot"), start.alias(out))
    same = " and ".join(f"{key} <=> _{key}" for key in keys)
    return rows.join(slots, F.expr(f"_slot = _same_slot and {same}")).drop("_slot", "_same_slot", *(f"_{key}" for key in keys))
