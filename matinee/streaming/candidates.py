"""Streaming consumer that updates candidate lists as vector snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.search import search_exact
from matinee.operators.snapshots import get_current_vectors
from matinee.plans.workspace import Workspace
from matinee.settings import CandidateSettings
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize
from matinee.streaming.runner import Consumer, each_batch

_CANDIDATE_LIST_SCHEMA = """
    user_id bigint, snapshot_id bigint,
    candidates array<struct<rank_position: int, movie_id: bigint, score: double>>
"""


def candidate_lists(
    snapshots_df: DataFrame,
    movie_vectors: MovieVectors,
    workspace: Workspace,
    count: int = CandidateSettings.nearest,
) -> Consumer:
    """Build a consumer that recomputes candidates for users whose latest snapshot is in the batch.

    Each user's latest snapshot ID is kept in streaming state, so a late-arriving older snapshot
    never restores stale candidates. Each list is stored as one row and replaced in full; an invalid
    vector produces an empty list.
    """
    folder = workspace.consumers / "candidate_lists"
    table = KeyedTable(folder / "table", ["user_id"], _CANDIDATE_LIST_SCHEMA)

    def upsert_candidates(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        is_state_row = col("latest_id").isNotNull()
        latest_ids_df = materialized_df.filter(is_state_row).selectExpr(
            "user_id", "latest_id AS snapshot_id"
        )
        vectors_df = get_current_vectors(materialized_df.filter(~is_state_row))
        changed_df = materialize(
            vectors_df.join(latest_ids_df, ["user_id", "snapshot_id"], "left_semi")
        )
        ranked_candidates = sort_array(
            collect_list(struct("rank_position", "movie_id", "score"))
        )
        neighbors_df = search_exact(changed_df, movie_vectors, count)
        candidates_df = neighbors_df.groupBy("user_id").agg(
            ranked_candidates.alias("candidates")
        )
        pointers_df = changed_df.select("user_id", "snapshot_id")
        table.upsert(pointers_df.join(candidates_df, "user_id", "left"), batch_id)

    def read_candidates() -> DataFrame:
        return table.read().select("user_id", inline("candidates"), "snapshot_id")

    state_df = snapshots_df.groupBy("user_id").agg(
        F.max("snapshot_id").alias("latest_id")
    )
    stream_df = snapshots_df.unionByName(state_df, allowMissingColumns=True)
    return Consumer(
        folder,
        each_batch(stream_df, upsert_candidates, "update"),
        read_candidates,
        interval_seconds=60,
    )
