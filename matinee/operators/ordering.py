"""Skew-safe row numbering, group aggregates and as-of joins that never send a large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from matinee.operators.skew import HotKeys, repartition_even_ranges, lookup_join
from matinee.session import get_task_count
from matinee.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in its low bits and the partition id above them.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[str], output_column: str, compact: bool = False
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based row index in the given order. Also return the row count.

    The sorted rows are materialized; `compact` is passed to `materialize`.
    """
    sorted_df, row_count = _range_partition_and_sort(df, order_by, compact)
    return (
        sorted_df.withColumnRenamed("_position", output_column).drop("_range"),
        row_count,
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `count` rows per key, with their 1-based rank in `rank_column`.

    Spark also applies this limit before the shuffle, so each input partition shuffles at most
    `count` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= count)


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], count: int, rank_column: str
) -> DataFrame:
    """Return the global top `count` rows, with their 1-based rank in `rank_column`."""
    top_rows = (
        df.orderBy(*order_by).limit(count).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(
        rank_column, (monotonically_increasing_id() + 1).cast("int")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and ordered within each group, for window calculations.

    Normal-sized groups use regular window functions, which share one shuffle. Hot groups are
    range-partitioned across many tasks instead, and values that depend on other partitions are
    joined from a summary table with one row per hot key, or per partition and hot key.
    """

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        return cls.around(HotKeys.of(df, keys), df, keys, order_by)

    @classmethod
    def around(
        cls,
        hot_keys: HotKeys | None,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedGroups:
        """Build the groups using precomputed hot keys.

        `pre_aggregate` first aggregates rows within each group, sharing a shuffle with the windows.
        """
        hot, ordinary = hot_keys.separate(df) if hot_keys else (None, df)
        if pre_aggregate:
            ordinary = pre_aggregate(
                ordinary.repartition(get_task_count(df.sparkSession), *keys)
            )
        if hot is None:
            return cls(list(keys), list(order_by), ordinary, None)
        hot = pre_aggregate(hot) if pre_aggregate else hot
        return cls(
            list(keys),
            list(order_by),
            ordinary,
            _range_partition_and_sort(hot, [*keys, *order_by])[0],
        )

    def with_row_number(self, output_column: str, size_column: str) -> OrderedGroups:
        """Add the 1-based row number within each group, and the group size."""
        unbounded_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            output_column: row_number().over(self._window).cast("bigint"),
            size_column: F.count("*").over(unbounded_window),
        }

        def number_hot_rows(df: DataFrame) -> DataFrame:
            joined = self._join_totals(
                df, {"_first": F.min("_position"), size_column: F.count("*")}
            )
            return joined.withColumn(
                output_column, col("_position") - col("_first") + 1
            ).drop("_first")

        return self._apply(lambda df: df.withColumns(columns), number_hot_rows)

    def with_totals(self, **aggregates: Column) -> OrderedGroups:
        """Add aggregates computed over each row's entire group."""
        group_window = Window.partitionBy(*self.keys)
        columns = {
            name: aggregate.over(group_window) for name, aggregate in aggregates.items()
        }
        return self._apply(
            lambda df: df.withColumns(columns),
            lambda df: self._join_totals(df, aggregates),
        )

    def with_previous(self, output_column: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` among the preceding rows of each row's group."""

        def previous_non_null(column: Column | str, window: WindowSpec) -> Column:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return last(column, ignorenulls=True).over(preceding_window)

        def forward_fill_hot_rows(df: DataFrame) -> DataFrame:
            range_keys = [*self.keys, "_range"]
            last_value = max_by(value, when(value.isNotNull(), col("_position")))
            last_per_range = df.groupBy(range_keys).agg(last_value.alias("_end"))
            across_ranges = previous_non_null(
                "_end", Window.partitionBy(*self.keys).orderBy("_range")
            )
            carryover = last_per_range.select(
                *range_keys, across_ranges.alias("_carried")
            )
            within_range = previous_non_null(
                value, Window.partitionBy(*range_keys).orderBy("_position")
            )
            joined = lookup_join(
                df.withColumn(output_column, within_range), carryover, range_keys
            )
            return joined.withColumn(
                output_column, coalesce(output_column, "_carried")
            ).drop("_carried")

        previous = previous_non_null(value, self._window)
        return self._apply(
            lambda df: df.withColumn(output_column, previous), forward_fill_hot_rows
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a row-wise transformation, which must keep existing columns and drop only whole groups."""
        return self._apply(func, func)

    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop("_range", "_position"))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _apply(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        new_hot = None if self.hot is None else hot_fn(self.hot)
        return replace(self, ordinary=ordinary_fn(self.ordinary), hot=new_hot)

    def _join_totals(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return lookup_join(df, df.groupBy(self.keys).agg(*agg_exprs), self.keys, "left")


def as_of_join(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    record_time: Column,
    tie_break: Column,
) -> DataFrame:
    """Join each probe row to the latest strictly earlier record with the same key.

    The record's non-key columns are added, or null if there is no match. Among records with the
    same time, the one with the greatest `tie_break` is used. Both sides are unioned and sorted per
    key, so the cost scales with the sum of their sizes rather than the product.
    """
    value_columns = [column for column in records.columns if column not in keys]
    tagged_records = records.select(
        *keys,
        record_time.alias("_time"),
        lit(True).alias("_is_record"),
        tie_break.alias("_tie_break"),
        struct(*value_columns).alias("_record"),
    )
    tagged_probes = probes.withColumns({"_time": probe_time, "_is_record": lit(False)})
    combined = tagged_probes.unionByName(tagged_records, allowMissingColumns=True)
    groups = OrderedGroups.of(combined, keys, ["_time", "_is_record", "_tie_break"])
    matched = groups.with_previous("_match", col("_record")).rows()
    return matched.filter(~col("_is_record")).select(*probes.columns, "_match.*")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], compact: bool = False
) -> tuple[DataFrame, int]:
    """Sort into similarly sized range partitions, adding `_range` and the global `_position`.

    Range boundaries are sampled and differ between evaluations, so the sorted rows are materialized
    before they are counted. Using the input partition id as the last sort key lets a long run of
    identical rows span several ranges.
    """
    partitioned = repartition_even_ranges(
        df.withColumn("_input", spark_partition_id()), [*order_by, "_input"]
    )
    numbered = partitioned.select(
        *df.columns, monotonically_increasing_id().alias("_id")
    )
    materialized = materialize(numbered, compact)
    materialized = materialized.withColumn(
        "_range", shiftright("_id", _ROW_BITS).cast("int")
    )
    range_sizes = dict(materialized.groupBy("_range").count().collect())
    range_ids = range(max(range_sizes, default=0) + 1)
    *offsets, row_count = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range_ids), initial=0
    )
    offset = lit(np.array(offsets, dtype=np.int64))[col("_range")]
    position = offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    return materialized.withColumn("_position", position).drop("_id"), row_count
