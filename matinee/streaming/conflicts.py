"""Streaming consumer that flags events whose session belongs to another user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from matinee.operators import activity
from matinee.operators.skew import fetch_by_keys
from matinee.plans.workspace import Workspace
from matinee.schemas import get_dataframe_ddl
from matinee.sources.datasets import Dataset
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize_with_metrics
from matinee.streaming.keyed_state import track_session_conflicts
from matinee.streaming.runner import Consumer, each_batch

_CONFLICT_SCHEMA = """
    log_name string, log_event_id bigint, session_id string, user_id bigint, owner_user_id bigint,
    event_time timestamp, is_conflict boolean
"""


def session_conflicts(
    auth: DataFrame, watch_log: DataFrame, workspace: Workspace
) -> Consumer:
    """Maintain a table of login and watch events whose session another user claimed first.

    Session owners live in streaming state, so a batch normally reads no stored table. However, one
    log can lag behind the other, so an earlier claim may arrive in a later batch and change the
    owner. Claims are persisted for this case: the session's claims are reloaded from the batches
    that contained them and re-evaluated.
    """
    consumer_dir = workspace.consumers / "session_conflicts"
    claims = activity.extract_session_claims(
        activity.union_activity_logs(auth, watch_log)
    )
    stream = claims.unionByName(
        track_session_conflicts(claims), allowMissingColumns=True
    )
    claim_history = Dataset(consumer_dir / "claims")
    conflicts_table = KeyedTable(
        consumer_dir / "flagged", ["log_name", "log_event_id"], _CONFLICT_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_claim = col("log_name").isNotNull()
        rows, metrics = materialize_with_metrics(
            batch,
            claims=count_if(is_claim),
            first=F.min("revise_from"),
            last=F.max("revise_to"),
        )
        new_claims = rows.filter(is_claim).select(claims.columns)
        owners = rows.filter(~is_claim)
        updates = activity.flag_claim_conflicts(new_claims, owners).filter(
            "is_conflict"
        )
        if metrics["first"] is not None:
            versions = claim_history.versions_between(
                _name(metrics["first"]), _name(metrics["last"])
            )
            changed_owners = owners.filter(col("revise_from").isNotNull())
            previous_claims = claim_history.read_all(
                get_dataframe_ddl(claims), versions=versions
            )
            affected_claims = fetch_by_keys(
                previous_claims, changed_owners, ["session_id"]
            )
            updates = updates.unionByName(
                activity.flag_claim_conflicts(affected_claims, changed_owners)
            )
        conflicts_table.upsert(updates, batch_id)
        if metrics["claims"] and claim_history.latest_name() != _name(batch_id):
            claim_history.publish(
                new_claims.sortWithinPartitions("session_id"), _name(batch_id)
            )

    def read_conflicts() -> DataFrame:
        return conflicts_table.read().filter("is_conflict").drop("is_conflict")

    return Consumer(consumer_dir, each_batch(stream, process_batch), read_conflicts)


def _name(batch_id: int) -> str:
    return f"batch-{batch_id:08d}"
