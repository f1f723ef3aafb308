"""Batch jobs that process requests and event logs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from matinee.operators import activity, ingest, snapshots, watches
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.schedule import assign_exports, build_export_schedule
from matinee.operators.skew import lookup_join, filter_by_key_membership
from matinee.operators.transactions import (
    committed_events,
    quarantined,
    request_outcomes,
)
from matinee.plans.workspace import Workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.session import run_concurrently
from matinee.settings import OnlineSettings
from matinee.sources.datasets import MAIN_OUTPUT, DatasetVersion
from matinee.sources.exports import export_time
from matinee.sources.scratch import materialize, materialize_with_metrics
from matinee.sources.vector_store import PARTITION_FORMATS

logger = logging.getLogger(__name__)


def ingest_transactions(requests: DataFrame, workspace: Workspace) -> DatasetVersion:
    """Publish request outcomes, event logs for committed requests, and quarantined failures.

    Requests are replayed from an empty session state, and log IDs start at 1.
    """
    outcomes_df = request_outcomes(materialize(ingest.validate_requests(requests)))
    committed_df = materialize(committed_events(outcomes_df))
    logs = run_concurrently(
        workspace.spark,
        [
            partial(ingest.as_log, committed_df, log_name, 0)
            for log_name in LOG_ID_COLUMNS
        ],
    )
    outcome_columns = ["request_id", "outcome", "failed_position"]
    outputs = {
        MAIN_OUTPUT: outcomes_df.select(
            *outcome_columns, "auth_written", "watch_written"
        ),
        "quarantine": quarantined(outcomes_df),
        **{log_name: df for log_name, (df, _) in zip(LOG_ID_COLUMNS, logs)},
    }
    draft = workspace.transactions.draft()
    run_concurrently(
        workspace.spark,
        [partial(draft.write, df, name) for name, df in outputs.items()],
    )
    return draft.commit(
        counts={name: output["rows"] for name, output in draft.outputs.items()}
    )


def rebuild_users(
    auth_log: DataFrame, watch_log: DataFrame, workspace: Workspace
) -> None:
    """Overwrite the users table with the state derived from the auth and watch logs."""
    users = activity.build_user_states(
        activity.union_activity_logs(auth_log, watch_log)
    )
    workspace.users.replace(users.withColumn("change_kind", lit("unchanged")))


def upsert_users(events: DataFrame, workspace: Workspace) -> int:
    """Upsert ingested events into the users table; `change_kind` records each user's last change.

    The last applied request ID is committed atomically with the data, and requests up to that ID
    are skipped. Requests must therefore be applied in arrival order, and replays are idempotent.
    Returns the number of skipped events, and logs a warning if there are any.
    """
    last_applied_id = workspace.users.position()
    is_new = (
        lit(True)
        if last_applied_id is None
        else col("arrival.request_id") > last_applied_id
    )
    events_with_arrival, metrics = materialize_with_metrics(
        events.select(
            "user_id",
            "log_name",
            "event_type",
            "event_time",
            struct("request_id", "event_position").alias("arrival"),
        ),
        last_request=F.max(when(is_new, col("arrival.request_id"))),
        skipped=count_if(~is_new),
    )
    if metrics["skipped"]:
        logger.warning(
            "skipped %d events of requests up to %d",
            metrics["skipped"],
            last_applied_id,
        )
    if metrics["last_request"] is not None:
        new_events = events_with_arrival.filter(is_new)
        changes = activity.merge_user_states(
            workspace.users.read_for(new_events), activity.build_user_states(new_events)
        )
        workspace.users.upsert(changes, metrics["last_request"])
    return metrics["skipped"]


def export_events(
    logs: Mapping[str, DataFrame], runs: DataFrame, workspace: Workspace
) -> None:
    """Export rows after each log's cursor, assigning each to the first run at or after its arrival.

    `logs` maps 'auth_events' and 'user_events' to their DataFrames. Published exports are
    immutable, so late-arriving rows go into the next export.
    """
    last_manifest = workspace.exports.last_manifest()
    schedule = build_export_schedule(runs)
    if last_manifest:
        schedule = schedule.filter(
            col("export_time") > export_time(last_manifest["version"])
        )

    def assign_pending_rows(log_name: str, df: DataFrame) -> DataFrame:
        if cursor := last_manifest.get("cursors", {}).get(log_name):
            is_after_export = col("created_at") > export_time(cursor["version"])
            df = df.filter(
                is_after_export | (col(LOG_ID_COLUMNS[log_name]) > cursor["last_id"])
            )
        return lookup_join(assign_exports(df, schedule), schedule, ["export_time"])

    assigned_dfs = run_concurrently(
        workspace.spark,
        [partial(assign_pending_rows, log_name, df) for log_name, df in logs.items()],
    )
    workspace.exports.write(dict(zip(logs, assigned_dfs)))


def get_snapshot_cursor(stored_snapshots: DataFrame) -> int:
    """Return the highest event ID covered by any stored snapshot, or 0 if there is none."""
    return stored_snapshots.agg(F.max("upto_event_id")).first()[0] or 0


def bootstrap_vector_store(stored_snapshots: DataFrame, workspace: Workspace) -> None:
    """Initialize the vector store from a table of existing snapshots, if the store is empty."""
    if workspace.user_vectors.cursor() is None:
        current_vectors = snapshots.get_current_vectors(stored_snapshots)
        workspace.user_vectors.adopt(
            current_vectors, get_snapshot_cursor(stored_snapshots)
        )


def refresh_user_vectors(
    watch_log: DataFrame,
    movies: MovieVectors,
    workspace: Workspace,
    as_of: datetime,
    settings: OnlineSettings = OnlineSettings(),
) -> None:
    """Recompute and publish vectors only for users with watch events since the last refresh."""
    new_events = watches.get_events_after_cursor(
        watch_log, workspace.user_vectors.cursor() or 0
    )
    last_event_id = new_events.agg(F.max("event_id")).first()[0]
    if last_event_id is None:
        return
    affected_user_events = filter_by_key_membership(watch_log, new_events, "user_id")
    history = watches.get_recent_history(affected_user_events, as_of, settings)
    vectors = materialize(
        watches.compute_online_user_vectors(history, movies, settings)
    )
    workspace.user_vectors.publish(vectors, as_of, last_event_id)


def backfill_user_vectors(
    watch_log: DataFrame,
    movies: MovieVectors,
    workspace: Workspace,
    settings: OnlineSettings = OnlineSettings(),
) -> None:
    """Replace all snapshots with per-minute snapshots recomputed from `movies`.

    Run this after the movie vectors change. Subsequent refreshes resume from the end of the log.
    """
    arrival_seconds = unix_seconds("created_at")
    aggregates = F.max("event_id"), count("*") / (
        F.max(arrival_seconds) - F.min(arrival_seconds) + 60
    )
    cursor, watches_per_second = watch_log.agg(*map(zeroifnull, aggregates)).first()
    eligible_intervals = (
        interval
        for interval in PARTITION_FORMATS
        if interval * watches_per_second >= settings.partition_watches
    )
    historical_vectors = watches.compute_historical_user_vectors(
        watch_log, movies, settings
    )
    workspace.user_vectors.backfill(
        historical_vectors,
        cursor,
        min(eligible_intervals, default=max(PARTITION_FORMATS)),
    )
