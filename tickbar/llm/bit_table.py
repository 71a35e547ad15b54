"""Lookup of hashes in tasks, in a table whose size doesn't depend on the data.

A hash sets one bit of the table. A task asks the broadcast table whether a hash may be
listed: those listed always are, and of others as many as there are bits set. Callers
drop the latter later, by an exact join or count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a table, as a power of two: 16 MB.
TABLE_BITS = 27


def bit_table(hashes: DataFrame, column: str, bits: int = TABLE_BITS) -> np.ndarray:
    """The table of all 64-bit ``column`` values. The rows brought to the driver are at most its 64-bit parts."""
    parts = hashes.select(
        F.shiftrightunsigned(column, 70 - bits).alias("at"),
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 63 as int))").alias("bit"),
    )
    filled = parts.where("at is not null").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[filled.column("at").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return table


def listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) has its bit in the table."""
    at = hashes >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
