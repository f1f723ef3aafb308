"""Operators on the watch log: new events, recent histories, online user vectors and popularity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from matinee.functions.times import start_of_period
from matinee.operators.blocks import BLOCK_COLUMN, reduce_in_blocks
from matinee.operators.histories import build_histories_by_minute
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.ordering import (
    OrderedGroups,
    top_n_overall,
    top_n_per_key,
    with_position,
)
from matinee.operators.skew import HotKeys, lookup_join
from matinee.operators.vector_sums import compute_weighted_means
from matinee.session import get_task_count
from matinee.settings import OnlineSettings
from matinee.sources.scratch import materialize

WATCH_COLUMNS = ("event_id", "movie_id", "event_time", "watch_duration_seconds")


def get_events_after_cursor(
    events: DataFrame,
    cursor: int = 0,
    id_column: str = "event_id",
    limit: int | None = None,
) -> DataFrame:
    """Return the events after a consumer's `cursor`, or only the next `limit` of them if set."""
    new_events = events.filter(col(id_column) > cursor)
    return new_events if limit is None else new_events.orderBy(id_column).limit(limit)


def affected_users(new_events: DataFrame) -> DataFrame:
    """Return the users whose vectors the events invalidate, with their `user_new_events` count."""
    return new_events.groupBy("user_id").agg(F.count("*").alias("user_new_events"))


def with_read_position(new_events: DataFrame) -> DataFrame:
    """Add each event's 1-based `read_position` and its user's number of new events."""
    numbered, _ = with_position(
        new_events.select("user_id", *WATCH_COLUMNS), ["event_id"], "place"
    )
    return lookup_join(numbered, affected_users(numbered), ["user_id"]).select(
        "event_id",
        (col("place") + 1).alias("read_position"),
        "user_id",
        "movie_id",
        "event_time",
        "watch_duration_seconds",
        "user_new_events",
    )


def is_recent(now: Column, settings: OnlineSettings = OnlineSettings()) -> Column:
    """Return whether a watch is recent enough, as of `now`, to be included in a history."""
    if settings.history_hours is None:
        return lit(True)
    lookback_micros = timedelta(hours=settings.history_hours) // timedelta(
        microseconds=1
    )
    return col("event_time") >= timestamp_micros(unix_micros(now) - lookback_micros)


def get_recent_history(
    watches: DataFrame, as_of: datetime, settings: OnlineSettings = OnlineSettings()
) -> DataFrame:
    """Return each user's latest watches in the lookback window, with a 1-based `recency_rank`.

    The window is measured back from `as_of`. Later watches are included too, since client clocks
    can run ahead. To limit skew, a hot user's watches are first reduced to the top N per salt.
    """
    recent = watches.select("user_id", *WATCH_COLUMNS).filter(
        is_recent(lit(as_of), settings)
    )
    if hot_users := HotKeys.of(recent, ["user_id"]):
        hot_watches, other_watches = hot_users.separate(recent)
        salt = pmod(xxhash64("event_id"), lit(get_task_count(watches.sparkSession)))
        latest_per_salt = _get_latest_watches(
            hot_watches.withColumn("salt", salt), ["user_id", "salt"], settings
        )
        recent = other_watches.unionByName(latest_per_salt.select(recent.columns))
    return _get_latest_watches(recent, ["user_id"], settings).select(
        "user_id", "recency_rank", *WATCH_COLUMNS
    )


def compute_online_user_vectors(
    history: DataFrame,
    movies: MovieVectors,
    settings: OnlineSettings = OnlineSettings(),
    key: str = "user_id",
) -> DataFrame:
    """Average each user's watched movie vectors, weighted by watch time with a minimum weight.

    Users who only watched movies without a vector are omitted. The vectors are joined in, unless
    the history is already in blocks that include them, as from `build_histories_by_minute`.
    """
    weight = greatest("watch_duration_seconds", lit(settings.min_watch_weight))

    def compute_means(df: DataFrame, keys: list[str]) -> DataFrame:
        return compute_weighted_means(
            df,
            keys,
            "movie_embedding",
            movies.dimension,
            {"embedding": weight},
            source_event_count=F.count("*").cast("int"),
            source_event_max_id=F.max("event_id"),
        ).filter(col("embedding").isNotNull())

    if {BLOCK_COLUMN, "movie_embedding"} <= set(history.columns):
        return compute_means(history, [BLOCK_COLUMN, key]).drop(BLOCK_COLUMN)
    return reduce_in_blocks(history, movies.by_id(), key, compute_means)


def compute_historical_user_vectors(
    watches: DataFrame,
    movies: MovieVectors,
    settings: OnlineSettings = OnlineSettings(),
) -> DataFrame:
    """Backfill from the log every vector that a refresh at each whole minute would have produced.

    A user is refreshed at the first `refresh_time` after each watch arrives, using the watches
    that had arrived by then. Each row also has the user's `previous_refresh_time` and their number
    of `later_refreshes`, considering only refreshes that produced a vector.
    """
    refresh_time = col("refresh_time")
    histories = build_histories_by_minute(
        watches, settings.history_watches, [movies.by_id()]
    )
    recent_history = histories.filter(is_recent(refresh_time, settings))
    versioned_history = recent_history.withColumn(
        "version", struct("user_id", refresh_time)
    )
    vectors = compute_online_user_vectors(
        versioned_history, movies, settings, "version"
    )
    flattened = vectors.select("version.*", *vectors.columns[1:])
    user_minutes = watches.select(
        "user_id", start_of_period(col("created_at"), 60)
    ).distinct()
    hot_users = HotKeys.of(user_minutes, ["user_id"])
    return (
        OrderedGroups.around(
            hot_users,
            materialize(flattened) if hot_users else flattened,
            ["user_id"],
            ["refresh_time"],
        )
        .with_row_number("number", "refreshes")
        .with_previous("previous_refresh_time", refresh_time)
        .rows()
        .withColumn("later_refreshes", col("refreshes") - col("number"))
        .drop("number", "refreshes")
    )


def get_most_watched(
    watches: DataFrame, count: int = OnlineSettings.popular_movies
) -> DataFrame:
    """Return the top movies by total watch time, as `score`. Supports streaming input."""
    totals = watches.groupBy("movie_id").agg(
        F.sum("watch_duration_seconds").alias("score"),
        F.count("*").alias("event_count"),
    )
    return totals.orderBy(_popularity_order()).limit(count)


def rank_popular(
    totals: DataFrame, count: int = OnlineSettings.popular_movies
) -> DataFrame:
    """Add `rank_position` to the output of `get_most_watched`."""
    ranked = top_n_overall(totals, _popularity_order(), count, "rank_position")
    return ranked.select("rank_position", "movie_id", "score", "event_count")


def popular_movies(
    watches: DataFrame, count: int = OnlineSettings.popular_movies
) -> DataFrame:
    return rank_popular(get_most_watched(watches, count), count)


def _get_latest_watches(
    watches: DataFrame, keys: list[str], settings: OnlineSettings
) -> DataFrame:
    order = [desc("event_time"), desc("event_id")]
    return top_n_per_key(watches, keys, order, settings.history_watches, "recency_rank")


def _popularity_order() -> list[Column]:
    return [desc("score"), desc("event_count"), asc("movie_id")]
