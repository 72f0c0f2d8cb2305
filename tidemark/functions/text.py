"""Text rendering of warnings and ranking boards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import col_of, utc_text

def click_warning(limit: int) -> str:
    """Text of the warning for more than ``limit`` clicks."""
    return f"click over {limit}times."


def ranking_board(window_end: str | Column, entries: str | Column, key_label: str,
                  count_label: str) -> Column:
    """One text block per window: a header line, then 'NO {rank}: {key_label} {key}
    {count_label} {cnt}' per entry in rank order, joined by newlines.

    ``entries`` is an array of structs with fields rank, key and cnt.
    """
    ordered = F.array_sort(col_of(entries))
    lines = F.transform(ordered, lambda e: F.format_string(
        f"NO %d: {key_label} %s {count_label} %d", e["rank"], e["key"].cast("string"), e["cnt"]))
    header = F.concat(F.lit("window end: "), utc_text(window_end))
    return F.array_join(F.concat(F.array(header), lines), "\n")
