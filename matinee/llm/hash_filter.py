"""A Bloom filter over 64-bit hashes, built with a Spark aggregation and broadcast to all tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# Bounds on log2 of the number of 64-bit cells, giving a filter size of 512 KiB to 32 MiB.
MIN_CELL_BITS, MAX_CELL_BITS = 16, 22

# A hash's top bits select its cell, and the 6-bit field at each offset selects a bit in that cell.
_BIT_OFFSETS = (0, 6, 12, 18)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter with no false negatives and a false positive rate that grows as it fills.

    Its size is bounded regardless of the input, and a saturated filter only affects performance.
    """

    cells: Broadcast
    cell_bits: int

    @classmethod
    def of(cls, hashes: DataFrame, expected_count: int) -> HashFilter:
        """Build a filter from a single-column DataFrame of about `expected_count` uniform hashes."""
        cell_bits = min(max(expected_count.bit_length(), MIN_CELL_BITS), MAX_CELL_BITS)
        bit_masks = (
            expr(f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))")
            for offset in _BIT_OFFSETS
        )
        by_cell = hashes.toDF("hash").groupBy(
            shiftrightunsigned("hash", 64 - cell_bits)
        )
        indices, values = (
            by_cell.agg(bit_or(reduce(Column.bitwiseOR, bit_masks))).toArrow().columns
        )
        cells = np.zeros(2**cell_bits, np.int64)
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(
            hashes.sparkSession.sparkContext.broadcast(cells.view(np.uint64)), cell_bits
        )

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `hashes` that the filter might contain."""
        cells = self.cells.value[
            (hashes >> np.uint64(64 - self.cell_bits)).view(np.int64)
        ]
        indices = np.flatnonzero(cells)
        hashes = hashes[indices]
        cells = cells[indices]
        all_bits_set = np.uint64(1)
        for offset in _BIT_OFFSETS:
            all_bits_set = all_bits_set & (
                cells >> ((hashes >> np.uint64(offset)) & np.uint64(63))
            )
        return indices[all_bits_set.astype(bool)]
