"""Streaming consumer that recomputes the vectors of users with new watch events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.watches import is_recent, compute_online_user_vectors
from matinee.plans.workspace import Workspace
from matinee.settings import OnlineSettings
from matinee.sources.files import utc_now
from matinee.sources.scratch import materialize
from matinee.streaming.keyed_state import track_watch_histories
from matinee.streaming.runner import Consumer, each_batch


def user_vectors(
    watch_log: DataFrame,
    movies: MovieVectors,
    workspace: Workspace,
    settings: OnlineSettings = OnlineSettings(),
    clock: Callable[[], datetime] = utc_now,
    after_id: int | None = None,
) -> Consumer:
    """Publish one snapshot per micro-batch, containing only that batch's users.

    An event evicted from a user's recent history can never re-enter it, so the bounded history is
    the only streaming state and the log is never reread. Events up to `after_id` count as history
    but do not trigger a refresh. A user whose history no longer yields a vector reverts to the
    state before their first refresh, so the result does not depend on batch boundaries.
    """
    store = workspace.streamed_user_vectors

    def refresh_vectors(batch: DataFrame, batch_id: int) -> None:
        history, now = materialize(batch), clock()
        recent_history = history.filter(is_recent(lit(now), settings))
        store.publish(
            compute_online_user_vectors(recent_history, movies, settings),
            now,
            batch_id,
            history,
        )

    writer = each_batch(
        track_watch_histories(watch_log, settings.history_watches, after_id),
        refresh_vectors,
    )
    return Consumer(
        workspace.consumers / "user_vectors", writer, store.current, interval_seconds=60
    )
