"""Retention job that purges long-inactive users from the five tables that hold their data.

The tables are outputs of a single dataset version, so they are updated atomically. Earlier
versions still contain the purged data until they are expired.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from matinee.operators import activity, retention
from matinee.plans.workspace import Workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.session import run_concurrently
from matinee.sources.datasets import DatasetVersion
from matinee.sources.tables import Tables

CHANGES = "changes"


def publish_user_tables(tables: Tables, out: Workspace) -> DatasetVersion:
    """Publish both logs, the vector snapshots, and the users and sessions derived from the logs."""
    input_paths = tables.paths(*LOG_ID_COLUMNS, "user_snapshots")
    outputs = dict(zip(input_paths, tables.read_all(*input_paths)))
    events = activity.union_activity_logs(
        *(outputs[log_name] for log_name in LOG_ID_COLUMNS)
    )
    outputs |= {
        "users": activity.build_user_states(events),
        "sessions": activity.build_session_states(events),
    }
    return _publish_tables(outputs, out, inputs=input_paths)


def purge_inactive_users(out: Workspace, cutoff: datetime) -> DatasetVersion:
    """Publish the tables without users last seen before `cutoff`, plus a `changes` audit table."""
    source_version = out.user_tables.version()
    current_tables = {name: source_version.read(name) for name in retention.USER_TABLES}
    flagged_tables = retention.with_purge_actions(
        current_tables, retention.find_inactive_users(current_tables["users"], cutoff)
    )
    changes = reduce(
        DataFrame.union,
        map(retention.changed_rows, flagged_tables.values(), flagged_tables),
    )
    outputs = {
        name: retention.apply_purge_actions(df) for name, df in flagged_tables.items()
    }
    commit_kwargs = {
        "parameters": {"cutoff": cutoff},
        "source_version": source_version.name,
    }
    return _publish_tables(outputs | {CHANGES: changes}, out, **commit_kwargs)


def _publish_tables(
    outputs: Mapping[str, DataFrame], out: Workspace, **commit_kwargs: object
) -> DatasetVersion:
    draft = out.user_tables.draft()
    run_concurrently(
        out.spark, [partial(draft.write, df, name) for name, df in outputs.items()]
    )
    counts = {name: output["rows"] for name, output in draft.outputs.items()}
    return draft.commit(counts=counts, row_count=counts["users"], **commit_kwargs)
