"""The visitor-slot hash of the fixed-size visitor bitmap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import col_of

SLOT_BITS = 29
SLOT_MULTIPLIER = 61


def visitor_slot(user_id: str | Column, bits: int = SLOT_BITS,
                 multiplier: int = SLOT_MULTIPLIER) -> Column:
    """Slot of a user in a 2^bits bitmap: h = h*multiplier + char code over the
    decimal text of the id, kept modulo 2^bits after every step.

    Reducing at each step gives the same low bits as 64-bit wrap-around and
    never overflows, so it is exact under ANSI arithmetic.
    """
    modulus = F.lit(1 << bits).cast("long")
    chars = F.split(col_of(user_id).cast("string"), "")
    return F.aggregate(chars, F.lit(0).cast("long"),
                       lambda h, c: F.pmod(h * multiplier + F.ascii(c), modulus))
