"""Vector and matrix aggregations that Spark has no built-in functions for."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from matinee.functions.vectors import COMPILED_WIDTH


def compute_weighted_means(
    df: DataFrame,
    key: str | Sequence[str],
    vector_column: str,
    dimension: int,
    weights: Mapping[str, Column],
    min_weight: float = 0.0,
    **aggregates: Column,
) -> DataFrame:
    """Compute per key a mean of `vector_column` for each named weight, plus any `aggregates`.

    Rows with a null vector or weight are skipped, and a mean is null unless its weights sum to
    more than `min_weight`. Each component is a plain sum, so keys are partially aggregated before
    the shuffle and their vectors are never collected. Long vectors are summed in blocks of
    components.
    """
    keys = [key] if isinstance(key, str) else list(key)
    has_vector = col(vector_column).isNotNull()
    weighted = df.withColumns(
        {
            f"_{name}_weight": when(has_vector, weight)
            for name, weight in weights.items()
        }
    )

    def block_mean(name: str, start: str) -> Column:
        weight = f"_{name}_weight"
        components = ", ".join(
            f"sum({weight} * get({vector_column}, {start} + {offset})) / sum({weight})"
            for offset in range(min(dimension, COMPILED_WIDTH))
        )
        return when(F.sum(weight) > min_weight, expr(f"array({components})")).alias(
            name
        )

    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if dimension <= COMPILED_WIDTH:
        return weighted.groupBy(keys).agg(
            *[block_mean(name, "0") for name in weights], *extra_aggs
        )

    def concat_blocks(name: str) -> Column:
        sorted_blocks = sort_array(collect_list(struct("_start", name)))[name]
        return F.slice(flatten(sorted_blocks), 1, dimension).alias(name)

    # Rows without any weight only affect the extra aggregates, which come from the first block.
    has_weight = coalesce(*[f"_{name}_weight" for name in weights]).isNotNull()
    all_block_starts = lit(list(range(0, dimension, COMPILED_WIDTH)))
    block_starts = when(has_weight, all_block_starts).otherwise(lit([0]))
    return (
        weighted.withColumn("_start", explode(block_starts))
        .groupBy(*keys, "_start")
        .agg(*[block_mean(name, "_start") for name in weights], *extra_aggs)
        .groupBy(keys)
        .agg(
            *map(concat_blocks, weights),
            *[min_by(n, "_start").alias(n) for n in aggregates],
        )
    )


def sum_over_partitions(
    df: DataFrame,
    reduce_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Reduce each partition to a matrix of the given shape, and sum the matrices in a shuffle."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = reduce_partition(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    summed = (
        df.mapInArrow(emit_nonzero_entries, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    total = np.zeros(shape)
    total.flat[indices] = values
    return total
