"""Database-style integrity constraints for the online tables, reported as violation counts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, NOT NULL columns, SQL CHECK constraints and foreign keys.

    As in SQL, a null satisfies both CHECK and foreign key constraints.
    """

    key: str
    not_null: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


ONLINE_TABLE_CONSTRAINTS = {
    "users": Constraints(
        key="user_id",
        not_null=("status", "login_count"),
        checks={"login_count": "login_count >= 0"},
    ),
    "sessions": Constraints(
        key="session_id",
        not_null=("user_id", "session_start_time", "status"),
        checks={"status": "status IN ('active', 'closed')"},
        foreign_keys={"user_id": "users"},
    ),
    "auth_events": Constraints(
        key="auth_event_id",
        not_null=("user_id", "event_type", "event_time", "metadata_json"),
        checks={"event_type": "event_type IN ('login', 'logout')"},
        foreign_keys={"user_id": "users", "session_id": "sessions"},
    ),
    "user_events": Constraints(
        key="event_id",
        not_null=(
            "user_id",
            "movie_id",
            "event_type",
            "event_time",
            "watch_duration_seconds",
        ),
        checks={
            "event_type": "event_type = 'finish'",
            "duration": "watch_duration_seconds >= 0",
        },
        foreign_keys={"user_id": "users", "session_id": "sessions"},
    ),
    "popular_movies": Constraints(
        key="rank_position",
        not_null=("movie_id", "score"),
        checks={"rank_position": "rank_position BETWEEN 1 AND 50"},
    ),
    "window_stats": Constraints(
        key="window_start_time",
        not_null=("window_end_time", "total_count", "abnormal_count"),
        checks={"counts": "abnormal_count BETWEEN 0 AND total_count"},
    ),
}


def count_constraint_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] = ONLINE_TABLE_CONSTRAINTS,
) -> DataFrame:
    """Return the number of violating rows for each `table_name` and `rule_name`."""
    reports = []
    for name, df in tables.items():
        table_reports = [
            _count_row_violations(df, constraints[name]),
            _count_unique_violations(df, constraints[name].key),
        ]
        for column, parent in constraints[name].foreign_keys.items():
            table_reports.append(
                _count_foreign_key_violations(
                    df, column, tables[parent], constraints[parent].key
                )
            )
        reports += [
            report.select(lit(name).alias("table_name"), "*")
            for report in table_reports
        ]
    return reduce(DataFrame.unionByName, reports)


def row_violation_conditions(constraints: Constraints) -> dict[str, Column]:
    """Map each row-level constraint's name to a condition that is true when a row violates it."""
    null_conditions = {
        f"not_null:{name}": isnull(name)
        for name in (constraints.key, *constraints.not_null)
    }
    return null_conditions | {
        f"check:{name}": ~expr(predicate)
        for name, predicate in constraints.checks.items()
    }


def _count_row_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    return _aggregate_violations(
        df,
        {
            name: count_if(c)
            for name, c in row_violation_conditions(constraints).items()
        },
    )


def _count_unique_violations(df: DataFrame, key: str) -> DataFrame:
    return _aggregate_violations(
        df, {f"unique:{key}": count(key) - count_distinct(key)}
    )


def _count_foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    orphans = counts.join(
        parent_df.select(col(parent_key).alias(column)), column, "left_anti"
    )
    return _aggregate_violations(
        orphans, {f"foreign_key:{column}": coalesce(F.sum("count"), lit(0))}
    )


def _aggregate_violations(
    df: DataFrame, violation_aggs: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(*[agg.alias(name) for name, agg in violation_aggs.items()])
    return totals.unpivot([], None, "rule_name", "violations")
