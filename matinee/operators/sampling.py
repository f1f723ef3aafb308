"""Deterministic sampling: the same seed selects the same rows regardless of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.functions.numbers import uniform


def sample_rows(
    df: DataFrame, keys: Sequence[str], count: int, seed: int = 42
) -> DataFrame:
    """Sample `count` rows (or all, if there are fewer) uniformly by their identifying `keys`."""
    return df.orderBy(uniform(seed, *keys), *keys).limit(count)


def sample_distinct(
    df: DataFrame,
    keys: Sequence[str],
    count: int,
    approx_row_count: int,
    seed: int = 42,
) -> pa.Table:
    """Collect a sample of `count` rows with distinct keys (or all, if there are fewer).

    The input is prefiltered to a small fraction based on `approx_row_count`, so that each
    partition does not have to send `count` rows. The fraction is increased only if it yields too
    few rows.
    """
    fraction = 4 * count / max(approx_row_count, 1)
    while True:
        candidates = sample_fraction(df, keys, fraction, seed).dropDuplicates(
            list(keys)
        )
        sample = sample_rows(candidates, keys, count, seed).toArrow()
        if len(sample) == count or fraction >= 1:
            return sample
        fraction *= 16


def sample_fraction(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 42
) -> DataFrame:
    """Sample approximately `fraction` of the rows uniformly by their identifying `keys`."""
    return df.filter(uniform(seed, *keys) < fraction)
