"""Batch queries on requests, event logs and user vector snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.functions.times import parse_snapshot_name
from matinee.operators import activity, ingest, snapshots, watches
from matinee.operators.constraints import count_constraint_violations
from matinee.plans import events as jobs
from matinee.plans import retention
from matinee.queries.common import AS_OF, movie_vectors, create_workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize
from matinee.sources.tables import Tables


def ingest_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status (accepted, rejected or empty) and the reason for it."""
    return ingest.build_request_audit(_read_validated_requests(Tables(spark, data_dir)))


def event_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each event log constraint among incoming events."""
    return ingest.build_constraint_report(
        _read_validated_requests(Tables(spark, data_dir))
    )


def event_ingest_transactional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each request atomically, enforcing session ownership, and return the outcomes."""
    requests = Tables(spark, data_dir).read("ingest_requests")
    return jobs.ingest_transactions(requests, create_workspace(spark)).read()


def user_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the users table from the auth and watch logs."""
    workspace = create_workspace(spark)
    jobs.rebuild_users(*Tables(spark, data_dir).read_all(*LOG_ID_COLUMNS), workspace)
    return workspace.users.read().drop("change_kind")


def user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the users table, then upsert the accepted events from newer requests."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    jobs.rebuild_users(*tables.read_all(*LOG_ID_COLUMNS), workspace)
    jobs.upsert_users(
        ingest.extract_accepted_events(_read_validated_requests(tables)), workspace
    )
    return workspace.users.read().drop("status")


def table_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, referential integrity and range violations in the logs and derived tables."""
    auth_log, watch_log = Tables(spark, data_dir).read_all(*LOG_ID_COLUMNS)
    events = activity.union_activity_logs(auth_log, watch_log)
    builders = {
        "users": lambda: materialize(activity.build_user_states(events)),
        "sessions": lambda: materialize(activity.build_session_states(events)),
        "window_stats": lambda: materialize(
            activity.compute_watch_window_stats(watch_log)
        ),
        "popular_movies": lambda: materialize(watches.popular_movies(watch_log)),
    }
    derived_tables = dict(zip(builders, run_concurrently(spark, builders.values())))
    return count_constraint_violations(
        {"auth_events": auth_log, "user_events": watch_log, **derived_tables}
    )


def events_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch events after the snapshot cursor, in log order."""
    watch_log, snapshots_df = Tables(spark, data_dir).read_all(
        "user_events", "user_snapshots"
    )
    return watches.with_read_position(
        watches.get_events_after_cursor(
            watch_log, jobs.get_snapshot_cursor(snapshots_df)
        )
    )


def recent_watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 200 most recent watch events from the last 30 days."""
    return watches.get_recent_history(
        Tables(spark, data_dir).read("user_events"), AS_OF
    )


def online_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's preference vector from their recent watch time."""
    loaders = [
        lambda: recent_watch_history(spark, data_dir),
        lambda: movie_vectors(Tables(spark, data_dir)),
    ]
    return watches.compute_online_user_vectors(*run_concurrently(spark, loaders))


def user_snapshots_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored snapshots as one typed vector per user and version."""
    return snapshots.load_snapshots(Tables(spark, data_dir).read("user_snapshots"))


def current_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector from each user's latest snapshot."""
    return snapshots.get_current_vectors(Tables(spark, data_dir).read("user_snapshots"))


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's snapshot lineage, with the cosine similarity of consecutive versions."""
    return snapshots.build_snapshot_lineage(
        Tables(spark, data_dir).read("user_snapshots")
    )


def user_vector_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the vectors of users with new watch events and return every user's current version."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    watch_log, snapshots_df = tables.read_all("user_events", "user_snapshots")
    movies, _ = run_concurrently(
        spark,
        [
            lambda: movie_vectors(tables),
            lambda: jobs.bootstrap_vector_store(snapshots_df, workspace),
        ],
    )
    bootstrap_cursor = workspace.user_vectors.cursor()
    jobs.refresh_user_vectors(watch_log, movies, workspace, AS_OF)
    return workspace.user_vectors.current().select(
        "user_id",
        (col("snapshot_id") > bootstrap_cursor).alias("refreshed"),
        "embedding_version",
        "previous_version",
        "embedding",
    )


def user_vector_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every historical version of each user's vector using new movie vectors."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    jobs.backfill_user_vectors(
        tables.read("user_events"), movie_vectors(tables), workspace
    )
    return workspace.user_vectors.all_snapshots().select(
        "user_id",
        col("created_at").alias("refresh_time"),
        parse_snapshot_name(col("previous_version")).alias("previous_refresh_time"),
        "embedding",
        "source_event_count",
        "source_event_max_id",
    )


def inactive_users_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user tables, purge users inactive for 30 days and return the changed rows."""
    workspace = create_workspace(spark)
    retention.publish_user_tables(Tables(spark, data_dir), workspace)
    return retention.purge_inactive_users(workspace, AS_OF - timedelta(days=30)).read(
        retention.CHANGES
    )


def _read_validated_requests(tables: Tables) -> DataFrame:
    return ingest.validate_requests(tables.read("ingest_requests"))
