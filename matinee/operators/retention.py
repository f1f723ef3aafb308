"""Cascade user deletions to the tables that reference those users or their sessions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from matinee.operators.skew import lookup_join, materialize_with_size
from matinee.schemas import LOG_ID_COLUMNS

DELETED, DETACHED = "deleted", "detached"

# Tables that contain user data, mapped to their primary key columns.
USER_TABLES = {
    "users": "user_id",
    "sessions": "session_id",
    **LOG_ID_COLUMNS,
    "user_snapshots": "snapshot_id",
}


def find_inactive_users(users: DataFrame, cutoff: datetime) -> DataFrame:
    return users.filter(col("last_seen_at") < cutoff).select("user_id")


def with_purge_actions(
    tables: Mapping[str, DataFrame], purged_users: DataFrame
) -> dict[str, DataFrame]:
    """Add an `action` column to each table describing how the purge affects each row.

    `purged_users` must be distinct. Their rows, including the sessions they own, are marked as
    deleted. Other users' events in those sessions are marked as detached. The action is null for
    all remaining rows.
    """
    users, user_bytes = materialize_with_size(
        purged_users.select("user_id", lit(DELETED).alias("action"))
    )
    marked = {
        name: lookup_join(df, users, ["user_id"], "left", user_bytes).select(
            *df.columns, "action"
        )
        for name, df in tables.items()
    }
    deleted = marked["sessions"].filter(col("action") == DELETED)
    sessions, session_bytes = materialize_with_size(
        deleted.select("session_id", lit(DETACHED).alias("else"))
    )
    for log_name in LOG_ID_COLUMNS:
        events = lookup_join(
            marked[log_name], sessions, ["session_id"], "left", session_bytes
        )
        action = coalesce("action", "else").alias("action")
        marked[log_name] = events.select(*tables[log_name].columns, action)
    return marked


def apply_purge_actions(marked: DataFrame) -> DataFrame:
    """Apply `with_purge_actions` output: drop deleted rows and null out detached session IDs."""
    retained = marked.filter(~col("action").eqNullSafe(DELETED))
    if "session_id" in retained.columns:
        retained = retained.withColumn(
            "session_id", when(isnull("action"), col("session_id"))
        )
    return retained.drop("action")


def changed_rows(marked: DataFrame, table: str) -> DataFrame:
    return marked.filter(col("action").isNotNull()).select(
        lit(table).alias("table_name"),
        col(USER_TABLES[table]).cast("string").alias("row_key"),
        "user_id",
        "action",
    )
