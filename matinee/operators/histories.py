"""Bounded, mergeable lists of each user's latest watches.

The latest N watches overall can be computed from the latest N of each subset. A history can
therefore be pre-aggregated per partition, stored as streaming state, and carried across periods.
"""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from matinee.functions.times import SECONDS_PER_HOUR, start_of_period
from matinee.operators.blocks import lookup_by_group
from matinee.operators.ordering import top_n_per_key
from matinee.operators.skew import LookupTable
from matinee.session import get_task_count
from matinee.sources.scratch import materialize

# Numeric representation of a watch; sorts by event time, then by event id.
WATCH_DTYPE = np.dtype(
    [("micros", "i8"), ("event_id", "i8"), ("movie_id", "i8"), ("seconds", "f8")]
)
WATCH_SCHEMA = "micros bigint, event_id bigint, movie_id bigint, seconds double"

# Each user's log is split on hour boundaries into spans of roughly this many watches.
SPAN_WATCHES = 2000

_SPAN_KEYS = ["user_id", "span"]
_LISTS_PER_BATCH = 1000


def numeric_watch_columns() -> list[Column]:
    """Return expressions that convert watch log columns to the `WATCH_DTYPE` fields."""
    seconds = coalesce("watch_duration_seconds", lit(0.0))
    columns = (unix_micros("event_time"), col("event_id"), col("movie_id"), seconds)
    return [column.alias(name) for name, column in zip(WATCH_DTYPE.names, columns)]


def to_watch_log_schema(numeric_df: DataFrame) -> DataFrame:
    with_event_time = numeric_df.withColumn(
        "event_time", timestamp_micros("micros")
    ).drop("micros")
    return with_event_time.withColumnRenamed("seconds", "watch_duration_seconds")


def pack_watches(fields: Sequence[np.ndarray]) -> np.ndarray:
    watches = np.empty(len(fields[0]), WATCH_DTYPE)
    for name, values in zip(WATCH_DTYPE.names, fields):
        watches[name] = values
    return watches


def merge_latest_watches(
    existing: np.ndarray, incoming: np.ndarray, count: int
) -> np.ndarray:
    combined = np.frombuffer(existing.tobytes() + incoming.tobytes(), WATCH_DTYPE)
    return combined[np.lexsort((combined["event_id"], combined["micros"]))[-count:]]


def build_histories_by_minute(
    watches: DataFrame, count: int, tables: Sequence[LookupTable] = ()
) -> DataFrame:
    """Return one row for each of a user's latest `count` watches as of each `refresh_time`.

    A refresh occurs at the first minute boundary after a watch arrives. This is a two-level prefix
    scan: a scan over one list per span computes each span's initial state, then all spans process
    their minutes in parallel. A watch remains among the latest for one contiguous interval of
    refreshes, so it is kept as a single row and only exploded after the last shuffle and the left
    join with `tables`. All rows of a history share the same `BLOCK_COLUMN` value.
    """
    arrivals = materialize(_assign_spans(watches, count))
    initial_states = _exclusive_prefix_scan(
        _lists(arrivals, _SPAN_KEYS, count), ["user_id"], "span", count
    )
    candidates = arrivals.unionByName(
        initial_states.select(*_SPAN_KEYS, inline("watches")), True
    )
    minutes = arrivals.groupBy(_SPAN_KEYS).agg(
        sort_array(collect_set("minute")).alias("minutes")
    )
    intervals = materialize(_compute_retention_intervals(candidates, count))
    joined = lookup_by_group(
        intervals, [LookupTable(minutes, _SPAN_KEYS), *tables], _SPAN_KEYS
    )
    refresh_times = explode(F.slice("minutes", "first", "refreshes"))
    exploded = joined.withColumn("refresh_time", refresh_times)
    return to_watch_log_schema(exploded.drop("span", "minutes", "first", "refreshes"))


def _assign_spans(watches: DataFrame, count: int) -> DataFrame:
    """Keep watches that can be among the latest, adding their `span` and first refresh `minute`."""
    minute = start_of_period(col("created_at"), 60, ahead=1)
    arrivals = watches.select(
        "user_id", minute.alias("minute"), *numeric_watch_columns()
    )
    hour = start_of_period(col("minute"), SECONDS_PER_HOUR).alias("hour")
    candidates = _get_latest_watches(arrivals, ["user_id", "minute"], count).select(
        *arrivals.columns, hour
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy("hour")
    ) - col("count")
    span = floor(preceding_count / SPAN_WATCHES).alias("span")
    spans = arrivals.groupBy("user_id", hour).count().select("user_id", "hour", span)
    return candidates.join(spans, ["user_id", "hour"]).drop("hour")


def _compute_retention_intervals(candidates: DataFrame, count: int) -> DataFrame:
    """Compute the interval of refreshes within its span for which each watch is retained.

    `first` is the 1-based index of the first such refresh and `refreshes` is the interval length.
    Watches with a null `minute` were carried over from earlier spans.
    """

    @arrow_udf("array<struct<first: int, refreshes: int>>")
    def compute_intervals(spans: pa.Array) -> pa.Array:
        fields = spans.flatten().flatten()
        minutes, micros, ids = (field.fill_null(0).to_numpy() for field in fields[:3])
        is_new = fields[0].is_valid().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(spans.value_lengths())).astype(np.int32)
        starts, stops = np.empty((2, len(minutes)), np.int32)
        for span in map(slice, offsets, offsets[1:]):
            refresh_times = np.unique(minutes[span][is_new[span]])
            starts[span] = 1 + is_new[span] * np.searchsorted(
                refresh_times, minutes[span]
            )
            stops[span] = 1 + len(refresh_times)
            stops[span][_find_evicted_indices(micros[span], ids[span], count)] = starts[
                span
            ][count:]
        interval_structs = pa.StructArray.from_arrays(
            [starts, stops - starts], ["first", "refreshes"]
        )
        return pa.ListArray.from_arrays(offsets, interval_structs)

    sorted_watches = sort_array(collect_list(struct("minute", *WATCH_DTYPE.names)))
    spans = (
        candidates.groupBy(_SPAN_KEYS)
        .agg(sorted_watches.alias("watch"))
        .withColumn("run", compute_intervals("watch"))
    )
    intervals = spans.select(*_SPAN_KEYS, inline(arrays_zip("watch", "run")))
    fields = (f"watch.{name}" for name in WATCH_DTYPE.names)
    return intervals.select(*_SPAN_KEYS, *fields, "run.*").filter(col("refreshes") > 0)


def _find_evicted_indices(micros: np.ndarray, ids: np.ndarray, count: int) -> list[int]:
    """Return the index of the watch evicted by each arrival after the first `count`."""
    watches = list(zip(micros.tolist(), ids.tolist(), range(len(ids))))
    heap = watches[:count]
    heapify(heap)
    return [heappushpop(heap, watch)[-1] for watch in watches[count:]]


def _get_latest_watches(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    return top_n_per_key(df, keys, [desc("micros"), desc("event_id")], count, "rank")


def _lists(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    watches = collect_list(struct(*WATCH_DTYPE.names)).alias("watches")
    return _get_latest_watches(df, keys, count).groupBy(keys).agg(watches)


def _exclusive_prefix_scan(
    watch_lists: DataFrame, keys: list[str], order_column: str, count: int
) -> DataFrame:
    """Replace each list with the latest `count` watches from the preceding lists of the same key."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in (
            b
            for input_batch in batches
            for b in pa.table(input_batch).to_batches(_LISTS_PER_BATCH)
        ):
            list_array = batch["watches"]
            watches = pack_watches(
                [field.to_numpy() for field in list_array.flatten().flatten()]
            )
            watches_by_row = np.split(watches, np.cumsum(list_array.value_lengths()))
            results = []
            for key, row_watches in zip(
                zip(*(batch[name].to_numpy() for name in keys)), watches_by_row
            ):
                prefix = state if key == current_key else row_watches[:0]
                current_key = key
                state = merge_latest_watches(prefix, row_watches, count)
                results.append(prefix)
            offsets = np.cumsum([0, *map(len, results)], dtype=np.int32)
            flattened = np.frombuffer(
                b"".join(result.tobytes() for result in results), WATCH_DTYPE
            )
            values = pa.StructArray.from_arrays(
                [flattened[name] for name in WATCH_DTYPE.names], WATCH_DTYPE.names
            )
            scanned = pa.ListArray.from_arrays(offsets, values)
            yield batch.select([*keys, order_column]).append_column("watches", scanned)

    column_types = dict(watch_lists.dtypes) | {
        "watches": f"array<struct<{WATCH_SCHEMA}>>"
    }
    schema = ", ".join(
        f"{name} {column_types[name]}" for name in (*keys, order_column, "watches")
    )
    repartitioned = watch_lists.repartition(
        get_task_count(watch_lists.sparkSession), *keys
    )
    return repartitioned.sortWithinPartitions(*keys, order_column).mapInArrow(
        scan_partition, schema
    )
