"""Skew-resistant joins and partitioning, for data where one key has a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from matinee import session
from matinee.sources.scratch import materialize_with_metrics, observe

# Maximum number of hot keys to inline in a predicate, which can skip row groups. Above this, a
# join is used instead.
MAX_INLINE_KEYS = 1000

# Up to MAX_PUSHDOWN_KEYS keys can be pushed down to any scan. Large tables allow one key per
# BYTES_PER_FETCHED_KEY, since filtering on a key costs about as much as reading that many bytes.
# The total is capped at what fits into MAX_PUSHDOWN_LISTS IN lists.
MAX_PUSHDOWN_KEYS = 200
BYTES_PER_FETCHED_KEY = 2**18
MAX_PUSHDOWN_LISTS = 50

# Target uncompressed size of a sorted range partition.
RANGE_PARTITION_BYTES = 2**30

_KEY_ROW_BYTES = 48
# Spark's estimate for a source of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


@dataclass(frozen=True)
class HotKeys:
    """The keys that are too frequent for one task, as a `condition` or a `table` of hashes.

    A key is hot if its row count exceeds the session's hot key threshold. A tenth of the threshold
    is enough if the key also has over a fifth of all rows, since its task would be a straggler.
    """

    keys: list[str]
    count: int
    condition: Column | None = None
    table: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect the hot keys in `df`. Return None if there are none."""
        return cls.of_counts(
            df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows"
        )

    @classmethod
    def of_counts(
        cls, counts: DataFrame, keys: Sequence[str], rows: str
    ) -> HotKeys | None:
        """Detect hot keys from `counts`, with one row per key and its count in the column `rows`."""
        threshold = session.get_hot_key_threshold(counts.sparkSession)
        key = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
        observed, observation = observe(counts, rows=F.sum(rows))
        candidates = observed.filter(col(rows) > threshold / 10).select(key, rows)
        top_keys = candidates.orderBy(desc(rows)).take(MAX_INLINE_KEYS + 1)
        if top_keys:
            threshold = max(min(threshold, observation.get["rows"] / 5), threshold / 10)
        hot_values = [value for value, row_count in top_keys if row_count > threshold]
        if not hot_values:
            return None
        if len(hot_values) > MAX_INLINE_KEYS:
            hashes = counts.filter(col(rows) > threshold).select(
                xxhash64(*keys).alias("_key")
            )
            table, metrics = materialize_with_metrics(
                hashes.distinct(), rows=F.count("*")
            )
            return cls(list(keys), metrics["rows"], table=table)
        is_hot = key.isNotNull() & key.isin(
            [value for value in hot_values if value is not None]
        )
        return cls(
            list(keys),
            len(hot_values),
            is_hot | key.isNull() if None in hot_values else is_hot,
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a `_hot` column that is true for rows with a hot key and false otherwise."""
        if self.table is None:
            return df.withColumn("_hot", self.condition)
        hashed = df.withColumn("_key", xxhash64(*self.keys))
        hot_hashes = self.table.withColumn("_listed", lit(True))
        if self.count * _KEY_ROW_BYTES <= session.get_max_broadcast_bytes(
            df.sparkSession
        ):
            joined = hashed.join(broadcast(hot_hashes), "_key", "left")
        else:
            joined = _salted_join(hashed, hot_hashes, ["_key"], "left", lit(True))
        return joined.withColumn("_hot", col("_listed").isNotNull()).drop(
            "_key", "_listed"
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with a hot key and the remaining rows."""
        flagged = self.flag(df)
        return flagged.filter("_hot").drop("_hot"), flagged.filter("NOT _hot").drop(
            "_hot"
        )


@dataclass(frozen=True)
class LookupTable:
    """A table whose `rows` are unique by `keys`. `max_bytes` bounds its size, if known."""

    rows: DataFrame
    keys: Sequence[str]
    max_bytes: int | None = None
    row_bytes: float = 0

    def sized(self, limit: int) -> LookupTable:
        """Materialize and measure the table, unless it is already known to be within `limit`."""
        if self.max_bytes is not None and self.max_bytes <= limit:
            return self
        size = row_bytes(self.rows)
        rows, metrics = materialize_with_metrics(
            self.rows, total=F.sum(size), mean=avg(size)
        )
        return replace(
            self,
            rows=rows,
            max_bytes=metrics["total"] or 0,
            row_bytes=metrics["mean"] or 0,
        )

    def measured(self) -> LookupTable:
        """Measure the table without materializing it, for rows that are cheap to read again."""
        size = row_bytes(self.rows)
        total, mean = self.rows.agg(F.sum(size), avg(size)).first()
        return replace(self, max_bytes=total or 0, row_bytes=mean or 0)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return `df` materialized, and a size bound for `lookup_join` that also covers any subset."""
    materialized, metrics = materialize_with_metrics(df, size=F.sum(row_bytes(df)))
    return materialized, metrics["size"] or 0


def deterministic_salt(num_buckets: int) -> Column:
    """Return a salt that also spreads identical rows and, unlike `rand`, is stable on retries."""
    return pmod(spark_partition_id(), lit(num_buckets))


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `facts` to a `table` that has one row per key. `how` is an inner or left join type.

    The table is broadcast if it is known to be small, either from `table_bytes`, an upper bound
    supplied by the caller, or by materializing and measuring it. Otherwise both sides are shuffled:
    the facts of each hot key are salted across all partitions and its table row is replicated to
    each of them.
    """
    return lookup_join_all(facts, [LookupTable(table, keys, table_bytes)], how)


def lookup_join_all(
    facts: DataFrame, tables: Sequence[LookupTable], how: str = "inner"
) -> DataFrame:
    """Apply `lookup_join` to several tables, in the order that minimizes shuffling.

    Hot keys are detected on the original facts. Tables that can be broadcast are joined last, so
    their columns are never shuffled.
    """
    broadcast_limit = session.get_max_broadcast_bytes(facts.sparkSession)
    tables = [table.sized(broadcast_limit) for table in tables]
    broadcast_tables = [table for table in tables if table.max_bytes <= broadcast_limit]
    joined = facts
    for table in tables:
        if table.max_bytes > broadcast_limit:
            joined = shuffle_join(joined, table, how, HotKeys.of(facts, table.keys))
    for table in broadcast_tables:
        joined = joined.join(broadcast(table.rows), list(table.keys), how)
    return joined


def filter_by_key_membership(
    facts: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the facts whose numeric `key` is in `keys_df` or, with 'left_anti', is not.

    Both sides may contain duplicate keys.
    """
    return lookup_join(
        facts, keys_df.select(key).distinct(), [key], how, keys_df.count() * 32
    )


def fetch_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose `keys` are in `keys_df`. Both sides may have duplicate keys.

    Up to a few thousand values of the first key are pushed down to the scan. In files sorted by
    that key, only the pages that can contain them are read, however far apart they are. With more
    values, this falls back to a join against a full scan.
    """
    distinct_keys = keys_df.select(*keys).dropna().distinct()
    in_list_size = max(session.get_in_filter_threshold(df.sparkSession), 1)
    key_budget = max(
        MAX_PUSHDOWN_KEYS, estimate_input_bytes(df) // BYTES_PER_FETCHED_KEY
    )
    limit = min(key_budget, MAX_PUSHDOWN_LISTS * in_list_size)
    values = sorted(row[0] for row in distinct_keys.limit(limit + 1).collect())
    if len(values) <= limit:
        in_lists = (
            values[i : i + in_list_size] for i in range(0, len(values), in_list_size)
        )
        df = df.filter(reduce(or_, map(col(keys[0]).isin, in_lists), lit(False)))
        if len(keys) == 1:
            return df
    return lookup_join(df, distinct_keys, keys, "left_semi").select(df.columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores ahead of expensive per-row work.

    Input that is large enough for a full split per core is returned unchanged. Streams are always
    repartitioned, since the size of their micro-batches is not known in advance.
    """
    spark = df.sparkSession
    cores = session.get_core_count(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_large = not df.isStreaming and estimate_input_bytes(df) >= cores * split_bytes
    return df if is_large else df.repartition(cores)


def repartition_even_ranges(
    df: DataFrame, order: Sequence[str], growth_factor: float = 1
) -> DataFrame:
    """Sort `df` into range partitions with even row counts, using more partitions for more data.

    `growth_factor` is the factor by which downstream tasks will increase the row size.
    """
    spark = df.sparkSession
    size = estimate_input_bytes(df)
    parallelism = min(
        session.get_task_count(spark), max(session.get_core_count(spark), size // 2**20)
    )
    min_partitions = (
        0
        if size >= _UNKNOWN_SIZE_BYTES
        else int(size * growth_factor / RANGE_PARTITION_BYTES)
    )
    return df.repartitionByRange(
        max(parallelism, min_partitions), *order
    ).sortWithinPartitions(*order)


def row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the in-memory size of each row."""
    sizes = (
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    return sum(sizes, lit(16).cast("bigint"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 24 + 9 * coalesce(array_size(value), lit(0))
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: lit(_estimate_value_bytes(element, kind.elementType))
        )
        return 24 + zeroifnull(
            aggregate(sizes, lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
    if isinstance(kind, StructType):
        return 24 + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, AtomicType):
        return 16
    raise TypeError(f"cannot measure a column of the type {kind.simpleString()}")


def shuffle_join(
    facts: DataFrame, table: LookupTable, how: str, hot: HotKeys | None
) -> DataFrame:
    """Like `lookup_join`, for a table that grows with the facts and so is not worth measuring."""
    keys = list(table.keys)
    if hot is None:
        return facts.join(table.rows, keys, how)
    # Hashes depend on the data type, so cast the table's join keys to the types in the facts.
    cast_table = table.rows.withColumns(
        {k: col(k).try_cast(facts.schema[k].dataType) for k in keys}
    )
    return _salted_join(hot.flag(facts), hot.flag(cast_table), keys, how, col("_hot"))


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    num_salts = session.get_task_count(facts.sparkSession)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted = facts.withColumn(
        "_salt", when(is_hot, deterministic_salt(num_salts)).otherwise(0)
    ).drop("_hot")
    replicated = table.withColumn("_salt", explode(all_salts)).drop("_hot")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables that `df` is computed from."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
