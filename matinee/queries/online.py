"""Queries that export the watch log and build the online training set from the exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from matinee.functions.labels import capped_seconds, watch_label
from matinee.functions.times import parse_export_name
from matinee.operators import samples, snapshots
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.schedule import assign_exports, build_export_schedule
from matinee.operators.watches import WATCH_COLUMNS
from matinee.plans.events import export_events
from matinee.plans.models import train_ranker
from matinee.plans.runs import run_online
from matinee.plans.samples import IncrementalWatchReader, build_online_samples
from matinee.plans.splits import read_splits
from matinee.plans.workspace import Workspace
from matinee.queries.common import (
    movie_vectors,
    create_workspace,
    union_all,
    vectors_path,
)
from matinee.schemas import LOG_ID_COLUMNS
from matinee.session import run_concurrently
from matinee.sources.datasets import DatasetVersion
from matinee.sources.exports import VERSION_NAME_FORMAT
from matinee.sources.scratch import materialize
from matinee.sources.tables import Tables, create_empty_df
from matinee.streaming.exports import labelled_samples

# Export cursor left by a previous run, used by the queries that demonstrate incremental reads.
EXPORT_CURSOR = datetime(2025, 4, 1, tzinfo=timezone.utc)

_ID_SCHEMA = "user_id bigint, movie_id bigint"
_EMBEDDING_SCHEMA = "user_embedding array<double>, movie_embedding array<double>"


def event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both logs according to the schedule and return each version's registry metadata."""
    *logs, export_runs = Tables(spark, data_dir).read_all(
        *LOG_ID_COLUMNS, "export_runs"
    )
    workspace = create_workspace(spark)
    export_events(dict(zip(LOG_ID_COLUMNS, logs)), export_runs, workspace)
    auth_stats, watch_stats = (col("logs")[log_name] for log_name in LOG_ID_COLUMNS)
    return workspace.exports.contents().select(
        parse_export_name(col("version")).alias("export_time"),
        coalesce(auth_stats["rows"], lit(0)).alias("auth_rows"),
        coalesce(watch_stats["rows"], lit(0)).alias("watch_rows"),
        auth_stats["last_id"].alias("last_auth_event_id"),
        watch_stats["last_id"].alias("last_event_id"),
    )


def new_exports_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the watch log, then read only the version directories after a consumer's cursor."""
    workspace = _create_workspace_with_exports(Tables(spark, data_dir))
    cursor_path = workspace.consumers / "export_reader" / "cursor.json"
    cursor_path.write_json({"version": EXPORT_CURSOR.strftime(VERSION_NAME_FORMAT)})
    with workspace.exports.unread_watches(cursor_path) as unread_df:
        return materialize(
            unread_df.select("event_id", "export_time", "user_id", *WATCH_COLUMNS[1:])
        )


def snapshot_asof_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each user in each export to a snapshot using an as-of join."""
    tables = Tables(spark, data_dir)
    snapshots_df = snapshots.load_snapshots(tables.read("user_snapshots"))
    return snapshots.match_snapshots(_get_scheduled_watches(tables)(None), snapshots_df)


def snapshot_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per export, the fraction of watch events matched to a user vector and the lookback."""
    version_times = snapshots.get_version_times(
        Tables(spark, data_dir).read("user_snapshots")
    )
    return snapshots.snapshot_coverage(
        snapshot_asof_match(spark, data_dir), version_times
    )


def online_samples_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every exported watch event with its movie vector and its user vector as of export time."""
    tables = Tables(spark, data_dir)
    inputs = (
        _get_scheduled_watches(tables),
        tables.read("user_snapshots"),
        vectors_path(tables),
    )
    version = build_online_samples(*inputs, create_workspace(spark))
    schema = f"event_id bigint, export_time timestamp, {_ID_SCHEMA}, {_EMBEDDING_SCHEMA}, label double"
    return _union_with_schema(spark, schema, [version.read()] if version else [])


def online_samples_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build online samples whose user vector predates the watch event, to prevent data leakage."""
    tables = Tables(spark, data_dir)
    watch_log, snapshots_df = tables.read_all("user_events", "user_snapshots")
    return samples.build_point_in_time_samples(
        watch_log, snapshots_df, movie_vectors(tables)
    )


def online_samples_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the watch log, then stream the exports into a dataset of labelled samples."""
    tables = Tables(spark, data_dir)
    workspace, movies = run_concurrently(
        spark,
        [lambda: _create_workspace_with_exports(tables), lambda: movie_vectors(tables)],
    )
    return labelled_samples(
        lambda: tables.read("user_snapshots"), movies, workspace
    ).catch_up()


def watch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every watch event with its capped duration and a label between 0 and 1."""
    duration_seconds = col("watch_duration_seconds")
    return (
        Tables(spark, data_dir)
        .read("user_events")
        .select(
            "event_id",
            "user_id",
            "movie_id",
            capped_seconds(duration_seconds).alias("seconds_capped"),
            watch_label(duration_seconds).alias("label"),
        )
    )


def online_dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the online samples, then a labelled 70/10/20 train/val/test split in export order."""
    versions = publish_training_sets(Tables(spark, data_dir), create_workspace(spark))
    schema = f"event_id bigint, {_ID_SCHEMA}, {_EMBEDDING_SCHEMA}, label double, dataset_split string"
    return _union_with_schema(
        spark, schema, [read_splits(version) for version in versions]
    )


def watch_ranker_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an engagement model on the online train split and return its held-out predictions."""
    workspace = create_workspace(spark)
    versions = publish_training_sets(Tables(spark, data_dir), workspace)
    predictions = [train_ranker(version, workspace).read() for version in versions]
    schema = f"event_id bigint, {_ID_SCHEMA}, dataset_split string, label double, prediction double"
    return _union_with_schema(spark, schema, predictions)


def online_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online pipeline three times as exports arrive and summarize the rows each run added."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    summaries = [
        read_splits(version)
        .groupBy(lit(run_no).alias("run_no"), "dataset_split")
        .agg(
            count("*").alias("row_count"),
            avg("label").alias("avg_label"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
        )
        for run_no, until in enumerate((EXPORT_CURSOR, None, None), start=1)
        for version in publish_training_sets(tables, workspace, until)
    ]
    schema = """
        run_no int, dataset_split string, row_count bigint, avg_label double,
        first_event_id bigint, last_event_id bigint
    """
    return _union_with_schema(spark, schema, summaries)


def build_all_samples(tables: Tables, movies: MovieVectors) -> DataFrame:
    """Build the online samples for all exports without publishing them."""
    loaders = [
        lambda: _get_scheduled_watches(tables)(None),
        lambda: materialize(snapshots.load_snapshots(tables.read("user_snapshots"))),
    ]
    return samples.online_samples(*run_concurrently(tables.spark, loaders), movies)


def publish_training_sets(
    tables: Tables, workspace: Workspace, until: datetime | None = None
) -> list[DatasetVersion]:
    """Run the online pipeline once over the exports scheduled up to `until`."""
    snapshots_df = tables.read("user_snapshots")
    return run_online(
        _get_scheduled_watches(tables, until),
        snapshots_df,
        vectors_path(tables),
        workspace,
    )


def _get_scheduled_watches(
    tables: Tables, until: datetime | None = None
) -> IncrementalWatchReader:
    """Return a reader that derives the exports from the watch log and schedule without copying the log."""
    watch_log, export_runs = tables.read_all("user_events", "export_runs")
    schedule = build_export_schedule(export_runs)
    if until:
        schedule = schedule.filter(col("export_time") <= until)
    exported_df = assign_exports(watch_log, schedule)
    # The cursor is an export timestamp, so later exports contain exactly the events created after it.
    return lambda cursor: (
        exported_df.filter(col("created_at") > cursor) if cursor else exported_df
    )


def _create_workspace_with_exports(tables: Tables) -> Workspace:
    watch_log, export_runs = tables.read_all("user_events", "export_runs")
    workspace = create_workspace(tables.spark)
    export_events({"user_events": watch_log}, export_runs, workspace)
    return workspace


def _union_with_schema(
    spark: SparkSession, schema: str, dfs: list[DataFrame]
) -> DataFrame:
    """Union `dfs` on the columns of `schema`, or return an empty DataFrame if nothing was published."""
    empty_df = create_empty_df(spark, schema)
    return union_all([df.select(empty_df.columns) for df in dfs] or [empty_df])
