"""Jobs that generate per-user candidate lists and per-movie similarity lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from matinee.operators import search
from matinee.operators.candidates import recommend, with_embeddings
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.snapshots import get_current_vectors
from matinee.plans import catalog
from matinee.plans.workspace import Workspace
from matinee.settings import CandidateSettings
from matinee.sources.datasets import DatasetVersion
from matinee.sources.scratch import materialize


def find_nearest_movies(
    users: DataFrame,
    stored_snapshots: DataFrame,
    movies: MovieVectors,
    settings: CandidateSettings = CandidateSettings(),
) -> DataFrame:
    """Return the nearest movies for each of the distinct `users` that has a current vector."""
    user_vectors = get_current_vectors(stored_snapshots).join(
        users, "user_id", "left_semi"
    )
    return search.search_exact(user_vectors, movies, settings.nearest)


def publish_candidates(
    users: DataFrame,
    stored_snapshots: DataFrame,
    movies: MovieVectors,
    popular_df: DataFrame,
    workspace: Workspace,
    settings: CandidateSettings = CandidateSettings(),
) -> DatasetVersion:
    """Publish candidates by exact search; users without a usable vector get popular movies."""
    nearest_df = materialize(
        find_nearest_movies(users, stored_snapshots, movies, settings)
    )
    return _publish_candidate_lists(
        recommend(users, nearest_df, popular_df, settings.popular), workspace, settings
    )


def serve_candidates(
    users: DataFrame,
    stored_snapshots: DataFrame,
    popular_df: DataFrame,
    workspace: Workspace,
    settings: CandidateSettings = CandidateSettings(),
) -> DatasetVersion:
    """Publish candidates from the stored search index, with their user and movie embeddings.

    Users without a usable vector get popular movies. The index is built from the latest search
    table only if none has been published.
    """
    if workspace.search_index.latest_name() is None:
        catalog.build_search_index(workspace)
    index_version = workspace.search_index.version()
    user_vectors = materialize(
        get_current_vectors(stored_snapshots).join(users, "user_id", "left_semi")
    )
    nearest_df = search.search_approximate(
        user_vectors, catalog.read_cell_index(index_version), settings.nearest
    )
    candidates_df = recommend(
        users, materialize(nearest_df), popular_df, settings.popular
    )
    enriched_df = with_embeddings(
        candidates_df, user_vectors, catalog.read_indexed_vectors(index_version)
    )
    return _publish_candidate_lists(enriched_df, workspace, settings, index_version)


def publish_similar_movies(
    workspace: Workspace, count: int = CandidateSettings.nearest
) -> DatasetVersion:
    """Publish each movie's nearest neighbors, excluding itself, using the latest cell index."""
    index_version = workspace.cell_index.version()
    return workspace.similar_movies.publish(
        search.similar_movies(catalog.read_cell_index(index_version), count),
        inputs={"cell_index": index_version.folder},
        source_version=index_version.name,
    )


def _publish_candidate_lists(
    candidates_df: DataFrame,
    workspace: Workspace,
    settings: CandidateSettings,
    index_version: DatasetVersion | None = None,
) -> DatasetVersion:
    is_top_ranked = col("rank_position") == 1
    draft = workspace.candidates.draft()
    counts = draft.write(
        candidates_df,
        users=count_if(is_top_ranked),
        users_without_vector=count_if(is_top_ranked & (col("category") == "popular")),
    )
    inputs = index_version and {"search_index": index_version.folder}
    return draft.commit(
        inputs, {"candidates": settings}, counts, index_version and index_version.name
    )
