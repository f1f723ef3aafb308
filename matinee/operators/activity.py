"""User, session and playback health aggregations over the auth and watch logs.

State that a service would update per event is expressed as the first or last event of a given type
in arrival order. These aggregates are partially computed before the shuffle, so hot users and
sessions do not cause skew. They also produce the same results in batch and streaming, regardless
of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from matinee.operators.skew import lookup_join
from matinee.settings import OnlineSettings

AUTH, WATCH = "auth", "watch"
LOGIN = "login"
LOGOUT = "logout"
FINISH = "finish"


def union_activity_logs(auth: DataFrame, watches: DataFrame) -> DataFrame:
    """Union both logs and add an `arrival` sort key: arrival time, auth before watch, then id."""
    merged = _to_activity_schema(auth, AUTH, "auth_event_id").unionByName(
        _to_activity_schema(watches, WATCH, "event_id"), allowMissingColumns=True
    )
    return merged.withColumn(
        "arrival", struct("created_at", "log_name", "log_event_id")
    )


def build_auth_activity(auth: DataFrame) -> DataFrame:
    """Convert the auth log to the activity schema, using the event id as the `arrival` sort key."""
    return _to_activity_schema(auth, AUTH, "auth_event_id").withColumns(
        {
            "arrival": col("log_event_id"),
            "watch_duration_seconds": lit(None).cast("double"),
        }
    )


def build_user_states(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per user.

    `last_seen_at` comes from the last event to arrive, even if its event time is out of order.
    """
    return events.groupBy("user_id").agg(
        lit("active").alias("status"),
        count_if(_is_event_type(AUTH, LOGIN)).alias("login_count"),
        count_if(col("log_name") == WATCH).alias("watch_count"),
        min_by("event_time", "arrival").alias("first_seen_at"),
        _latest_value_where("event_time", _is_event_type(AUTH, LOGIN)).alias(
            "last_login_at"
        ),
        max_by("event_time", "arrival").alias("last_seen_at"),
    )


def merge_user_states(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert for the users in `updates`.

    All events in `updates` must have arrived after those in `existing`. `change_kind` marks each
    user as 'inserted' or 'updated'.
    """
    previous = existing.select("user_id", struct(*existing.columns).alias("old"))
    summed_counts = {
        name: col(name) + coalesce(f"old.{name}", lit(0))
        for name in ("login_count", "watch_count")
    }
    merged = updates.join(previous, "user_id", "left").withColumns(
        {
            **summed_counts,
            "first_seen_at": coalesce("old.first_seen_at", "first_seen_at"),
            "last_login_at": coalesce("last_login_at", "old.last_login_at"),
            "change_kind": when(col("old").isNull(), "inserted").otherwise("updated"),
        }
    )
    return merged.drop("old")


def build_login_states(events: DataFrame) -> DataFrame:
    """Aggregate logins and logouts per user. Other event types only ensure the user has a row."""
    is_login = _is_event_type(AUTH, LOGIN)
    return events.groupBy("user_id").agg(
        count_if(is_login).alias("login_count"),
        _latest_value_where("event_time", is_login).alias("last_login_at"),
        _latest_value_where(
            "event_time", is_login | _is_event_type(AUTH, LOGOUT)
        ).alias("last_seen_at"),
    )


def fallback_session_id(auth_event_id: Column) -> Column:
    """Build a synthetic session id for an auth event that has none."""
    return concat_ws("-", lit("fallback"), "user_id", auth_event_id)


def extract_session_events(events: DataFrame) -> DataFrame:
    """Return logins, logouts and finished watches with their resolved `session_id`.

    Auth events without a session id get a unique fallback id; watches without one are dropped.
    """
    fallback = fallback_session_id(col("log_event_id"))
    session_id = when(_has_session(), col("session_id")).otherwise(fallback)
    is_session_event = (
        _is_event_type(AUTH, LOGIN)
        | _is_event_type(AUTH, LOGOUT)
        | (_is_event_type(WATCH, FINISH) & _has_session())
    )
    return events.filter(is_session_event).withColumn("session_id", session_id)


def build_session_states(events: DataFrame) -> DataFrame:
    """Return one row per session with at least one login or finished watch.

    A session is closed if its last logout arrived after both its first event and its last login: a
    login reopens it, but a watch does not. Sessions have explicit ids and never time out.
    """
    is_login = _is_event_type(AUTH, LOGIN)
    is_logout = _is_event_type(AUTH, LOGOUT)
    is_watch = _is_event_type(WATCH, FINISH)

    def arrival_where(condition: Column) -> Column:
        return when(condition, col("arrival"))

    open_arrival = greatest(
        F.min(arrival_where(is_login | is_watch)), F.max(arrival_where(is_login))
    )
    is_closed = F.max(arrival_where(is_logout)) > open_arrival
    first_event = min_by(
        struct("user_id", "event_time"), arrival_where(is_login | is_watch)
    )
    watch_seconds = when(is_watch, col("watch_duration_seconds")).otherwise(0.0)
    sessions = (
        extract_session_events(events)
        .groupBy("session_id")
        .agg(
            coalesce(
                _latest_value_where("user_id", is_login), first_event["user_id"]
            ).alias("user_id"),
            when(is_closed, "closed").otherwise("active").alias("status"),
            first_event["event_time"].alias("session_start_time"),
            when(is_closed, _latest_value_where("event_time", is_logout)).alias(
                "session_end_time"
            ),
            _latest_value_where("event_time", is_watch).alias("last_event_time"),
            count_if(is_watch).alias("event_count"),
            F.sum(watch_seconds).alias("total_watch_duration_seconds"),
        )
    )
    return sessions.filter(col("session_start_time").isNotNull())


def with_session_counts(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `active_sessions` and `closed_sessions` counts for each user."""
    conditions = {
        f"{status}_sessions": col("status") == status for status in ("active", "closed")
    }
    session_counts = sessions.groupBy("user_id").agg(
        *[count_if(c).alias(n) for n, c in conditions.items()]
    )
    return users.join(session_counts, "user_id", "left").fillna(0, list(conditions))


def aggregate_session_watches(watches: DataFrame) -> DataFrame:
    """Aggregate finished watches per session: count, total duration and last event by id."""
    return (
        watches.filter((col("event_type") == FINISH) & _has_session())
        .groupBy("session_id")
        .agg(
            count("*").alias("event_count"),
            F.sum("watch_duration_seconds").alias("total_watch_duration_seconds"),
            F.max("event_id").alias("last_event_id"),
            max_by("event_time", "event_id").alias("last_event_time"),
        )
    )


def get_last_watch_times(watches: DataFrame) -> DataFrame:
    """Return the time of each user's last watch event, by event id, as `last_seen_at`."""
    return watches.groupBy("user_id").agg(
        max_by("event_time", "event_id").alias("last_seen_at")
    )


def compute_watch_window_stats(
    watches: DataFrame, settings: OnlineSettings = OnlineSettings()
) -> DataFrame:
    """Count total and abnormally short finished watches per event-time window."""
    return count_watches_per_window(assign_watch_windows(watches, settings))


def assign_watch_windows(
    watches: DataFrame, settings: OnlineSettings = OnlineSettings()
) -> DataFrame:
    """Assign each finished watch a window and an `is_short` flag. Windows restart every UTC hour."""
    window_micros = settings.window_minutes * 60_000_000
    event_micros = unix_micros("event_time")
    start_micros = event_micros - pmod(event_micros, lit(3_600_000_000)) % window_micros
    return watches.filter(col("event_type") == FINISH).select(
        timestamp_micros(start_micros).alias("window_start_time"),
        timestamp_micros(start_micros + window_micros).alias("window_end_time"),
        (col("watch_duration_seconds") < settings.short_watch_seconds).alias(
            "is_short"
        ),
    )


def count_watches_per_window(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start_time", "window_end_time").agg(
        count("*").alias("total_count"), count_if("is_short").alias("abnormal_count")
    )


def extract_session_claims(events: DataFrame) -> DataFrame:
    """Return session ownership claims: login and watch events that have a session id."""
    claims = events.filter(
        (_is_event_type(AUTH, LOGIN) | (col("log_name") == WATCH)) & _has_session()
    )
    return claims.select(
        "log_name", "log_event_id", "session_id", "user_id", "event_time", "arrival"
    )


def get_first_claims(claims: DataFrame) -> DataFrame:
    """Return the `user_id` and `arrival` of each session's first claim, which determines its owner."""
    return claims.groupBy("session_id").agg(
        min_by("user_id", "arrival").alias("user_id"), F.min("arrival").alias("arrival")
    )


def flag_claim_conflicts(claims: DataFrame, owners: DataFrame) -> DataFrame:
    """Add `owner_user_id` to each claim and set `is_conflict` when it differs from `user_id`."""
    owner_lookup = owners.select("session_id", col("user_id").alias("owner_user_id"))
    return lookup_join(claims, owner_lookup, ["session_id"]).select(
        "log_name",
        "log_event_id",
        "session_id",
        "user_id",
        "owner_user_id",
        "event_time",
        (col("user_id") != col("owner_user_id")).alias("is_conflict"),
    )


def session_conflicts(events: DataFrame) -> DataFrame:
    """Return login and watch events whose session is owned by another user."""
    claims = extract_session_claims(events)
    return (
        flag_claim_conflicts(claims, get_first_claims(claims))
        .filter("is_conflict")
        .drop("is_conflict")
    )


def _to_activity_schema(log: DataFrame, log_name: str, id_column: str) -> DataFrame:
    return log.withColumnRenamed(id_column, "log_event_id").withColumn(
        "log_name", lit(log_name)
    )


def _is_event_type(log_name: str, event_type: str) -> Column:
    return (col("log_name") == log_name) & (col("event_type") == event_type)


def _has_session() -> Column:
    return col("session_id") != ""


def _latest_value_where(column: str, condition: Column) -> Column:
    return max_by(column, when(condition, col("arrival")))
