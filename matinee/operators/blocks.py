"""Join narrow fact tables to wide lookup tables, such as vectors, without shuffling the result.

A regular shuffle join leaves the facts partitioned by the lookup key, so the next stage has to
shuffle one vector per fact. Here the facts are first partitioned, while still narrow, into the
blocks needed downstream. Each block receives one copy of every lookup row it references, and the
join runs locally within that partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from matinee import session
from matinee.operators.skew import (
    HotKeys,
    LookupTable,
    deterministic_salt,
    lookup_join_all,
    shuffle_join,
)

BLOCK_COLUMN = "_block"
BLOCK_ROWS = 2**21

# When sizing blocks, a fact that needs no vector counts as this fraction of a row.
_BARE_FACT_SHARE = 0.25

# Larger tables are not broadcast through the driver, since each block needs only a subset of rows.
_BROADCAST_BYTES = 10 * 2**20

# Number of blocks per bitmask. Each bit records whether one block references a lookup row.
_BLOCKS_PER_MASK = 64


def lookup_in_blocks(
    facts: DataFrame,
    tables: Sequence[LookupTable],
    group_keys: Sequence[str],
    sort_columns: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Apply `lookup_join` to several tables, co-locating facts by `group_keys` except for hot keys.

    Each partition is sorted by `sort_columns`. `facts` is scanned more than once.
    """
    tables = [_ensure_size_estimate(table) for table in tables]
    return _joined(
        facts, tables, group_keys, sort_columns, how, HotKeys.of(facts, group_keys)
    ).drop(BLOCK_COLUMN)


def lookup_by_group(
    facts: DataFrame, tables: Sequence[LookupTable], group_keys: Sequence[str]
) -> DataFrame:
    """Left-join `tables`, keeping each group in one partition. Groups must be bounded in size.

    Adds `BLOCK_COLUMN`. Aggregations that include it in their grouping keys need no extra shuffle.
    """
    return _joined(
        facts,
        [_ensure_size_estimate(table) for table in tables],
        group_keys,
        (),
        "left",
    )


def reduce_in_blocks(
    facts: DataFrame,
    table: LookupTable,
    key: str,
    aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
    group_bytes: int = 0,
    needs_vectors: Column | None = None,
) -> DataFrame:
    """Left-join `table` and call `aggregate_fn` with the joined rows and the grouping columns.

    Returns one row per `key`. Non-hot keys are aggregated within their block, with no extra shuffle.
    Hot keys use a shuffle join; there are few of them, so partial aggregation leaves very few rows.
    `group_bytes` is the memory `aggregate_fn` uses per key, which limits the keys per block.
    Facts for which `needs_vectors` is false may be joined to a lookup row with empty vectors.
    """
    table = _ensure_size_estimate(table)
    if _is_broadcastable(table):
        return aggregate_fn(lookup_join_all(facts, [table], "left"), [key])
    hot_keys = HotKeys.of(facts, [key])
    hot_facts, regular_facts = hot_keys.separate(facts) if hot_keys else (None, facts)
    joined = _joined(
        regular_facts, [table], [key], (), "left", None, group_bytes, needs_vectors
    )
    aggregated = aggregate_fn(joined, [BLOCK_COLUMN, key]).drop(BLOCK_COLUMN)
    if hot_facts is None:
        return aggregated
    hot_joined = shuffle_join(
        hot_facts, table, "left", HotKeys.of(hot_facts, table.keys)
    )
    return aggregated.unionByName(aggregate_fn(hot_joined, [key]))


def _joined(
    facts: DataFrame,
    tables: Sequence[LookupTable],
    group_keys: Sequence[str],
    sort_columns: Sequence[str],
    how: str,
    hot_keys: HotKeys | None = None,
    group_bytes: int = 0,
    needs_vectors: Column | None = None,
) -> DataFrame:
    flagged_facts = (
        hot_keys.flag(facts) if hot_keys else facts.withColumn("_hot", lit(False))
    )
    vector_condition = lit(True) if needs_vectors is None else needs_vectors

    def hash_to_block(count: int, *salt: Column) -> Column:
        # Hashes depend on the data type, so cast lookup keys to the fact table's key types.
        cast_keys = (
            col(key).try_cast(facts.schema[key].dataType) for key in group_keys
        )
        return pmod(xxhash64(*cast_keys, *salt), lit(count)).cast("int")

    def assign_block(count: int) -> Column:
        return when(
            col("_hot"), hash_to_block(count, *sort_columns, deterministic_salt(count))
        ).otherwise(hash_to_block(count))

    count = _estimate_block_count(
        flagged_facts, tables, group_keys, group_bytes, vector_condition, assign_block
    )
    assigned_facts = flagged_facts.withColumn(BLOCK_COLUMN, assign_block(count)).drop(
        "_hot"
    )
    joined = assigned_facts.repartitionById(count, BLOCK_COLUMN)
    if sort_columns:
        # Spark eliminates a sort below a join unless a nondeterministic operator sits between them.
        joined = joined.sortWithinPartitions(*sort_columns).filter(
            spark_partition_id() >= 0
        )
    for table in tables:
        join_keys = list(table.keys)
        if _is_broadcastable(table):
            joined = joined.join(broadcast(table.rows), join_keys, how)
            continue
        if hot_keys is None and set(group_keys) <= set(join_keys):
            lookup_rows = table.rows.withColumn(
                BLOCK_COLUMN, hash_to_block(count)
            ).repartitionById(count, BLOCK_COLUMN)
        elif (
            hot_keys
            and facts.select(*group_keys).dtypes == table.rows.select(join_keys).dtypes
        ):
            all_blocks = sequence(lit(0), lit(count - 1))
            target_blocks = explode(
                when(col("_hot"), all_blocks).otherwise(array(hash_to_block(count)))
            )
            replicated = (
                hot_keys.flag(table.rows)
                .withColumn(BLOCK_COLUMN, target_blocks)
                .drop("_hot")
            )
            lookup_rows = replicated.repartitionById(count, BLOCK_COLUMN)
        else:
            lookup_rows = _replicate_referenced_rows(
                assigned_facts, table, count, vector_condition
            )
        joined = joined.join(
            lookup_rows.hint("shuffle_hash"), [BLOCK_COLUMN, *join_keys], how
        )
    return joined


def _replicate_referenced_rows(
    assigned_facts: DataFrame, table: LookupTable, count: int, needs_vectors: Column
) -> DataFrame:
    """Replicate each lookup row to the blocks that reference it, emptying vectors a block won't use.

    Encoders produce single-precision values, so vectors are shuffled as floats when that is lossless.
    """
    join_keys = list(table.keys)
    packed = {}
    unpacked = {}
    for name, dtype in table.rows.drop(*join_keys).dtypes:
        if dtype == "array<double>":
            vector = col(name)
            float_vector = col(name).cast("array<float>")
            is_lossless = float_vector.cast(dtype) == vector
            packed[f"_{name}_single"] = when(is_lossless, float_vector)
            packed[name] = when(~is_lossless, vector)
            unpacked[name] = coalesce(vector, col(f"_{name}_single").cast(dtype))
    bit_index = col(BLOCK_COLUMN) % _BLOCKS_PER_MASK
    block_bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    masks = assigned_facts.groupBy(
        *join_keys, (col(BLOCK_COLUMN) - bit_index).alias("_first")
    ).agg(
        bit_or(block_bit).alias("_naming"),
        bit_or(when(needs_vectors, block_bit)).alias("_needing"),
    )
    replicated = (
        masks.join(table.rows.withColumns(packed).hint("merge"), join_keys)
        .withColumn("_place", explode(lit(list(range(min(count, _BLOCKS_PER_MASK))))))
        .filter(getbit("_naming", "_place") == 1)
        .withColumn(BLOCK_COLUMN, col("_first") + col("_place"))
        .withColumn("_needed", getbit("_needing", "_place") == 1)
    )
    pruned_vectors = {
        n: when(col("_needed"), col(n)).otherwise(F.slice(n, 1, 0)) for n in packed
    }
    lookup_rows = (
        replicated.withColumns(pruned_vectors)
        .repartitionById(count, BLOCK_COLUMN)
        .withColumns(unpacked)
    )
    return lookup_rows.select(BLOCK_COLUMN, *table.rows.columns)


def _estimate_block_count(
    flagged_facts: DataFrame,
    tables: Sequence[LookupTable],
    group_keys: Sequence[str],
    group_bytes: int,
    needs_vectors: Column,
    assign_block: Callable[[int], Column],
) -> int:
    """Estimate the block count at which each block's facts, groups and lookup rows fit in a task.

    More blocks mean more replication. If the worst case, where groups share no lookup rows, would
    require more blocks, first measure the rows each block actually references under `assign_block`.
    """
    spark = flagged_facts.sparkSession
    is_hot = col("_hot")
    byte_limit = session.get_join_block_bytes(spark)
    cores = session.get_core_count(spark)
    shuffled_tables = [table for table in tables if not _is_broadcastable(table)]

    def count_references(table: LookupTable) -> Column:
        pair_hash = when(needs_vectors, xxhash64(*group_keys, *table.keys))
        return array(
            [
                approx_count_distinct(when(condition, pair_hash))
                for condition in (~is_hot, is_hot)
            ]
        )

    weighted_count = (
        count_if(needs_vectors) + count_if(~needs_vectors) * _BARE_FACT_SHARE
    )
    aggregates = (
        weighted_count,
        count_if(is_hot),
        approx_count_distinct(xxhash64(*group_keys)),
    )
    weighted_rows, hot_rows, num_groups, *reference_counts = flagged_facts.agg(
        *aggregates, *map(count_references, shuffled_tables)
    ).first()

    def estimate_block_bytes(count: int) -> float:
        rows_per_block = (
            regular / count + min(hot, hot_rows / count)
            for regular, hot in reference_counts
        )
        return sum(
            min(table.max_bytes, n * table.row_bytes)
            for table, n in zip(shuffled_tables, rows_per_block)
        )

    def measure_max_block_bytes(count: int) -> float:
        def referenced_bytes(table: LookupTable) -> Column:
            distinct_keys = approx_count_distinct(
                when(needs_vectors, xxhash64(*table.keys))
            )
            return least(distinct_keys * table.row_bytes, lit(table.max_bytes))

        blocks = flagged_facts.withColumn(BLOCK_COLUMN, assign_block(count)).groupBy(
            BLOCK_COLUMN
        )
        return (
            blocks.agg(sum(map(referenced_bytes, shuffled_tables)).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )

    # A table whose keys include the group keys is shuffled in full, even if few rows are referenced.
    copartitioned_bytes = sum(
        table.max_bytes
        for table in shuffled_tables
        if set(group_keys) <= set(table.keys)
    )
    min_blocks = max(
        weighted_rows / BLOCK_ROWS,
        num_groups * group_bytes / byte_limit,
        copartitioned_bytes / byte_limit,
        1,
    )
    count = max_blocks = cores * math.ceil(min_blocks / cores)
    while max_blocks < weighted_rows and estimate_block_bytes(max_blocks) > byte_limit:
        max_blocks += cores
    while (
        count < max_blocks
        and (size_ratio := measure_max_block_bytes(count) / byte_limit) > 1
    ):
        # Smaller blocks reuse fewer lookup rows, so block size falls more slowly than the count grows.
        count = cores * math.ceil(count * max(size_ratio**1.25, 1.25) / cores)
    return min(count, max_blocks)


def _ensure_size_estimate(table: LookupTable) -> LookupTable:
    return table if table.max_bytes is not None and table.row_bytes else table.sized(0)


def _is_broadcastable(table: LookupTable) -> bool:
    threshold = session.get_max_broadcast_bytes(table.rows.sparkSession)
    return table.max_bytes <= min(threshold, _BROADCAST_BYTES)
