"""A bit table that tells which 64-bit hashes belong to a set, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has 2 ** MARK_BITS bits, whatever the corpus; a full table costs time, not results.
MARK_BITS = 27


class HashMarks:
    """Hashes outside the set are taken for members only when they share a bit with one."""

    def __init__(self) -> None:
        self.cells = np.zeros(1 << (MARK_BITS - 6), dtype=np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - MARK_BITS)
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def add(self, members: DataFrame, column: str) -> None:
        """Mark all hashes of a column (64-bit, as long); only changed cells of the table reach the driver."""
        slot = F.shiftrightunsigned(column, 64 - MARK_BITS)
        bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        cells = members.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.cells[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().view(np.uint64)
