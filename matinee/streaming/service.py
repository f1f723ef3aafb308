"""The set of streaming consumers that run together on the two event logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from matinee.operators.movie_vectors import MovieVectors
from matinee.plans.workspace import Workspace
from matinee.settings import OnlineSettings
from matinee.sources.files import utc_now
from matinee.streaming import state
from matinee.streaming.exports import exported_events
from matinee.streaming.runner import Consumer
from matinee.streaming.user_vectors import user_vectors


def create_online_consumers(
    auth: DataFrame,
    watch_log: DataFrame,
    movies: MovieVectors,
    workspace: Workspace,
    settings: OnlineSettings = OnlineSettings(),
    clock: Callable[[], datetime] = utc_now,
) -> list[Consumer]:
    """Create one consumer per output table, each with its own cursor so they run independently."""
    return [
        state.users(auth, watch_log, workspace),
        state.sessions(auth, watch_log, workspace),
        state.window_stats(watch_log, workspace, settings),
        state.popular_movies(watch_log, workspace, settings),
        user_vectors(watch_log, movies, workspace, settings, clock),
        exported_events(auth, watch_log, workspace, clock),
    ]
