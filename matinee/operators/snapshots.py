"""Stored snapshots of user vectors. Each version holds only the users updated in that minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    last,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from matinee.errors import find_first_column, require_columns
from matinee.functions.binding import evaluate_once
from matinee.functions.times import parse_snapshot_name, utc_day
from matinee.functions.vectors import cosine, parse_vector_column
from matinee.operators.ordering import OrderedGroups
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.settings import OnlineSettings
from matinee.sources.scratch import materialize_with_metrics

# Candidate names of the vector column, in order of preference.
VECTOR_COLUMNS = ("user_embedding", "embedding", "long_term_embedding")

_SOURCE_DESCRIPTION = "the snapshot table"
_VERSION_KEY = ("version_time", "snapshot_id")


def filter_readable_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Return the rows whose vector can be parsed, with the vector in the array `embedding`."""
    return _with_vector(
        ensure_parallelism(_coalesce_vector_columns(raw_snapshots))
    ).filter(col("embedding").isNotNull())


def load_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Return the latest readable vector per user and `version_time`, skipping invalid versions."""
    return (
        _with_version_time(filter_readable_snapshots(raw_snapshots))
        .groupBy("user_id", "version_time")
        .agg(
            F.max("snapshot_id").alias("snapshot_id"),
            max_by("embedding", "snapshot_id").alias("embedding"),
        )
    )


def get_version_times(raw_snapshots: DataFrame) -> DataFrame:
    """Return the distinct minutes parsed from version names, even if the vectors are unreadable."""
    return (
        _with_version_time(_coalesce_vector_columns(raw_snapshots))
        .select("version_time")
        .distinct()
    )


def get_current_vectors(raw_snapshots: DataFrame) -> DataFrame:
    """Return each user's latest snapshot. If unreadable, `embedding` is null, never an older one."""
    latest = max_by(
        struct("snapshot_id", "embedding_version", "embedding"), "snapshot_id"
    )
    latest_per_user = (
        _coalesce_vector_columns(raw_snapshots)
        .groupBy("user_id")
        .agg(latest.alias("last"))
    )
    return _with_vector(latest_per_user.select("user_id", "last.*"))


def build_snapshot_lineage(raw_snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's per-user sequence number and cosine similarity to the previous one."""
    snapshots = _coalesce_vector_columns(raw_snapshots).select(
        "snapshot_id", "user_id", "embedding_version", "embedding"
    )
    lineage = (
        OrderedGroups.of(snapshots, ["user_id"], ["snapshot_id"])
        .with_row_number("sequence_no", "chain_length")
        .transform(_with_vector)
        .with_previous("previous", struct("embedding_version", "embedding"))
    )
    return lineage.rows().select(
        "snapshot_id",
        "user_id",
        col("sequence_no").cast("int"),
        "embedding_version",
        col("previous.embedding_version").alias("previous_version"),
        (col("sequence_no") == col("chain_length")).alias("is_current"),
        cosine("embedding", "previous.embedding").alias("cosine_to_previous"),
    )


def match_snapshots(
    exported_watches: DataFrame,
    snapshots: DataFrame,
    target_coverage: float = OnlineSettings.snapshot_coverage,
) -> DataFrame:
    """Return `watch_rows` and the matching snapshot, or nulls, for each export and user.

    Each user is matched to their latest version at or before the export. To exclude stale vectors,
    an export looks back only as far as needed to cover the `target_coverage` share of its watches.
    """
    latest, metrics = materialize_with_metrics(
        _get_latest_versions(exported_watches, snapshots), rows=count("*")
    )
    export_window = Window.partitionBy("export_time")
    covered_rows = F.sum("rows").over(
        export_window.orderBy(desc_nulls_last("version_time"))
    )
    cutoffs = (
        latest.groupBy("export_time", "version_time")
        .agg(F.sum("watch_rows").alias("rows"))
        .withColumn(
            "enough",
            covered_rows / F.sum("rows").over(export_window) >= target_coverage,
        )
        .groupBy("export_time")
        .agg(F.max(when(col("enough"), col("version_time"))).alias("stop_time"))
    )
    within_lookback = col("stop_time").isNull() | (
        col("version_time") >= col("stop_time")
    )
    return lookup_join(
        latest, cutoffs, ["export_time"], table_bytes=48 * metrics["rows"]
    ).select(
        "export_time",
        "user_id",
        "watch_rows",
        *[when(within_lookback, col(name)).alias(name) for name in _VERSION_KEY],
    )


def snapshot_coverage(
    matches: DataFrame,
    versions: DataFrame,
    target_coverage: float = OnlineSettings.snapshot_coverage,
) -> DataFrame:
    """Report per export how many watches matched a vector and which `versions` were searched."""
    matched_rows = F.sum(
        when(col("snapshot_id").isNotNull(), col("watch_rows")).otherwise(0)
    )
    match_rate = matched_rows / F.sum("watch_rows")
    totals = matches.groupBy("export_time").agg(
        F.sum("watch_rows").alias("watch_rows"),
        matched_rows.alias("matched_rows"),
        match_rate.alias("coverage"),
        when(match_rate >= target_coverage, F.min("version_time")).alias("stop_time"),
    )
    first_version = versions.agg(F.min("version_time")).scalar()
    oldest = coalesce("stop_time", first_version)
    intervals = totals.withColumn(
        "oldest_version_time", when(oldest <= col("export_time"), oldest)
    )

    # The number of versions in an interval is the difference between the cumulative counts at its
    # endpoints, plus one for the version at its start.
    endpoints = intervals.withColumn(
        "time", explode(array("export_time", "oldest_version_time"))
    )
    running_count = col("versions_so_far")
    num_consulted = when(
        col("oldest_version_time").isNotNull(),
        F.max(running_count) - F.min(running_count) + 1,
    )
    report_columns = ["export_time", "watch_rows", "matched_rows", "coverage"]
    return (
        _with_cumulative_version_count(endpoints, versions)
        .groupBy(*report_columns, "oldest_version_time")
        .agg(num_consulted.otherwise(0).alias("versions_consulted"))
        .select(*report_columns, "versions_consulted", "oldest_version_time")
    )


def _get_latest_versions(
    exported_watches: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """As-of join on watch counts, so a user has at most one row per export and per version."""
    watch_counts = exported_watches.groupBy("user_id", "export_time").agg(
        count("*").alias("watch_rows")
    )
    user_versions = snapshots.select("user_id", *_VERSION_KEY)
    as_of_window = (
        Window.partitionBy("user_id")
        .orderBy(coalesce("version_time", "export_time"), asc_nulls_first("watch_rows"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(as_of_window) for name in _VERSION_KEY
    }
    combined = watch_counts.unionByName(user_versions, allowMissingColumns=True)
    return combined.withColumns(forward_filled).filter(col("export_time").isNotNull())


def _with_cumulative_version_count(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the number of versions at or before each row's `time`.

    Versions from the same day are counted with a window, and earlier ones from daily totals.
    """
    day = utc_day(col("time"))
    version_rows = versions.select(
        col("version_time").alias("time"), lit(True).alias("is_version")
    )
    daily_counts = (
        version_rows.groupBy(day.alias("day"))
        .count()
        .agg(collect_list(struct("day", "count")))
    )
    prior_days_count = aggregate(
        "daily",
        lit(0).cast("bigint"),
        lambda acc, x: acc + when(x["day"] < day, x["count"]).otherwise(0),
    )
    same_day_count = count("is_version").over(Window.partitionBy(day).orderBy("time"))
    return (
        df.unionByName(version_rows, allowMissingColumns=True)
        .withColumn("on_the_day", same_day_count)
        .filter(col("is_version").isNull())
        .withColumn("daily", evaluate_once(daily_counts.scalar()))
        .withColumn("versions_so_far", prior_days_count + col("on_the_day"))
    )


def _coalesce_vector_columns(raw_snapshots: DataFrame) -> DataFrame:
    """Coalesce the vector columns into `embedding`, as a string if any of them is a string."""
    require_columns(
        raw_snapshots,
        ("snapshot_id", "user_id", "embedding_version"),
        _SOURCE_DESCRIPTION,
    )
    find_first_column(raw_snapshots, VECTOR_COLUMNS, _SOURCE_DESCRIPTION)
    dtypes = {
        name: dict(raw_snapshots.dtypes)[name]
        for name in VECTOR_COLUMNS
        if name in raw_snapshots.columns
    }
    has_string = "string" in dtypes.values()
    candidates = (
        to_json(c) if has_string and t.startswith("array") else c
        for c, t in dtypes.items()
    )
    return raw_snapshots.withColumn("embedding", coalesce(*candidates))


def _with_vector(rows: DataFrame) -> DataFrame:
    return parse_vector_column(rows, "embedding")


def _with_version_time(rows: DataFrame) -> DataFrame:
    parsed = rows.withColumn(
        "version_time", evaluate_once(parse_snapshot_name(col("embedding_version")))
    )
    return parsed.filter(col("version_time").isNotNull())
