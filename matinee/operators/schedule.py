"""Assign log rows to scheduled exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from matinee.functions.binding import evaluate_once
from matinee.functions.times import parse_export_name
from matinee.operators.ordering import as_of_join

# Schedules with up to this many exports are inlined in the query plan, at eight bytes per export.
MAX_INLINE_EXPORTS = 50_000


def build_export_schedule(runs: DataFrame) -> DataFrame:
    """Return one row per distinct `export_time` in `runs`, with its lowest `export_version`."""
    return (
        runs.groupBy(parse_export_name(col("export_version")).alias("export_time"))
        .agg(F.min("export_version").alias("export_version"))
        .filter(col("export_time").isNotNull())
    )


def assign_exports(log_df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add `export_time`, the earliest export at or after each row's `created_at`.

    Rows that arrive after the last export are dropped. Schedules of up to `MAX_INLINE_EXPORTS`
    exports use a per-row binary search to avoid a shuffle. Longer ones use an as-of join.
    """
    seconds_df = schedule.select(unix_seconds("export_time")).orderBy("export_time")
    export_seconds = [row[0] for row in seconds_df.take(MAX_INLINE_EXPORTS + 1)]
    if not export_seconds:
        return log_df.limit(0).withColumn("export_time", lit(None).cast("timestamp"))
    if len(export_seconds) > MAX_INLINE_EXPORTS:
        return _as_of_join_schedule(log_df, schedule)
    eligible_df = log_df.filter(
        col("created_at") <= timestamp_seconds(lit(export_seconds[-1]))
    )
    return _binary_search_schedule(eligible_df, export_seconds)


def _binary_search_schedule(log_df: DataFrame, sorted_seconds: list[int]) -> DataFrame:
    """Find each row's next export with a binary search unrolled into power-of-two steps."""
    export_times = from_json(lit(str(sorted_seconds)), "array<timestamp>")
    offset = col("_skipped")
    df = log_df.withColumn("_skipped", lit(0))
    for power in reversed(range(len(sorted_seconds).bit_length())):
        too_early = get(export_times, offset + (2**power - 1)) < col("created_at")
        df = df.withColumn("_skipped", offset + when(too_early, 2**power).otherwise(0))
    return df.withColumn("export_time", evaluate_once(get(export_times, offset))).drop(
        "_skipped"
    )


def _as_of_join_schedule(log_df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find each row's next export by running a backward as-of join on negated timestamps."""
    constant_key = lit(0).alias("_sequence")
    matched = as_of_join(
        log_df.select("*", constant_key),
        schedule.select("export_time", constant_key),
        ["_sequence"],
        probe_time=1 - unix_micros("created_at"),
        record_time=-unix_micros("export_time"),
        tie_break=lit(0),
    )
    return matched.filter(col("export_time").isNotNull()).drop("_sequence")
