"""One iteration of the online loop, from ingesting pending requests to publishing candidate lists."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.snapshots import get_current_vectors
from matinee.plans.recommendations import publish_candidates
from matinee.plans.workspace import Workspace
from matinee.settings import Settings
from matinee.sources.datasets import DatasetVersion
from matinee.sources.files import utc_now
from matinee.sources.request_queue import RequestSource
from matinee.sources.tables import Tables
from matinee.streaming import state
from matinee.streaming.ingest import commit_requests
from matinee.streaming.runner import run
from matinee.streaming.user_vectors import user_vectors

# Batch ID of the bootstrap snapshot, which precedes the stream's batch 0.
_BOOTSTRAP_BATCH_ID = -1


def bootstrap_from_tables(tables: Tables, workspace: Workspace) -> None:
    """Initialize the logs and user vectors from `tables`, unless they are already initialized."""
    workspace.logs.start(tables)
    if workspace.streamed_user_vectors.cursor() is None:
        initial_vectors = get_current_vectors(tables.read("user_snapshots"))
        workspace.streamed_user_vectors.adopt(initial_vectors, _BOOTSTRAP_BATCH_ID)


def turn(
    requests: RequestSource,
    movies: MovieVectors,
    workspace: Workspace,
    settings: Settings = Settings(),
    clock: Callable[[], datetime] = utc_now,
) -> DatasetVersion:
    """Commit new requests, update users, popularity and vectors, and publish candidates.

    Each step resumes from its own cursor, so an interrupted iteration is safe to rerun.
    """
    run([commit_requests(requests, workspace, settings.online)])
    auth = workspace.logs.stream("auth_events")
    watch_log = workspace.logs.stream("user_events")
    last_historical_id = workspace.logs.earlier_last_ids()["user_events"]
    users_consumer = state.users(auth, watch_log, workspace)
    popularity_consumer = state.popular_movies(watch_log, workspace, settings.online)
    vectors_consumer = user_vectors(
        watch_log, movies, workspace, settings.online, clock, last_historical_id
    )
    run([users_consumer, popularity_consumer, vectors_consumer])
    user_ids = users_consumer.read().select("user_id")
    ranking = popularity_consumer.read()
    return publish_candidates(
        user_ids,
        vectors_consumer.read(),
        movies,
        ranking,
        workspace,
        settings.candidates,
    )


def get_refreshed_users(workspace: Workspace) -> DataFrame:
    """Return the users whose current vector was computed by the online loop."""
    pointers = workspace.streamed_user_vectors.pointers.read()
    return pointers.filter(pointers["snapshot_id"] > _BOOTSTRAP_BATCH_ID).select(
        "user_id"
    )
