"""Bitmap encoding of integer id sets as 64-bit words, one bit per id.

Ids are assigned sequentially, so the bitmap of a slice is dense. Grouping by word leaves up to
64 times fewer rows to shuffle, sort or broadcast, and deduplicates ids at no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from coldshelf.functions.rows import quoted


def bitmap_word_base(column: str) -> Column:
    """Round an id down to a multiple of 64, the first id of its bitmap word."""
    return expr(f"bigint({quoted(column)}) & -64")


def bitmap_bit_mask(column: str) -> Column:
    """Return a 64-bit mask with only this id's bit set."""
    return expr(f"shiftleft(1L, int({quoted(column)} & 63))")
