"""Bitmask helpers that let Spark aggregate sets of small integers without collecting them into arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def highest_set_bit(mask: Column) -> Column:
    """Return the zero-based position of the highest set bit in a positive mask."""
    return length(F.bin(mask)) - 1
