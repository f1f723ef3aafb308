"""Queries that generate, rank and evaluate candidate movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.functions.bounded_search import INNER_PRODUCT, L2
from matinee.operators import candidates, search
from matinee.operators.cells import COARSE_TOLERANCE, build_cells
from matinee.operators.profiles import preferred_profiles
from matinee.operators.snapshots import get_current_vectors
from matinee.operators.watches import popular_movies
from matinee.plans import catalog, models
from matinee.plans.recommendations import (
    find_nearest_movies,
    publish_candidates,
    serve_candidates,
)
from matinee.plans.search import publish_metric_indexes, search_metric_index
from matinee.queries.common import (
    movie_vectors,
    create_workspace,
    union_all,
    vectors_path,
)
from matinee.queries.offline import OfflineSampleInputs
from matinee.queries.online import publish_training_sets
from matinee.queries.profiles import compute_user_profiles
from matinee.session import run_concurrently
from matinee.settings import CandidateSettings
from matinee.sources.scratch import materialize
from matinee.sources.tables import Tables


def candidates_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies nearest to each user's current vector, using exact search."""
    tables = Tables(spark, data_dir)
    user_vectors = get_current_vectors(tables.read("user_snapshots"))
    return search.search_exact(user_vectors, movie_vectors(tables))


def metric_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish inner-product and Euclidean indexes and run an exact search on each for all users."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    user_vectors = materialize(get_current_vectors(tables.read("user_snapshots")))
    indexes = publish_metric_indexes(
        vectors_path(tables), workspace, [INNER_PRODUCT, L2]
    )
    results = [search_metric_index(user_vectors, index, workspace) for index in indexes]
    return union_all(
        result.read().select(
            lit(result.manifest["parameters"]["metric"]).alias("metric"), "*"
        )
        for result in results
    )


def candidates_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest movies per user, probing only the closest index cells."""
    tables = Tables(spark, data_dir)
    user_vectors = get_current_vectors(tables.read("user_snapshots"))
    return search.search_approximate(
        user_vectors, build_cells(movie_vectors(tables), COARSE_TOLERANCE)
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten similar movies for each movie, using approximate nearest-neighbor search."""
    movies = movie_vectors(Tables(spark, data_dir)).without_zeros()
    return search.similar_movies(build_cells(movies, COARSE_TOLERANCE))


def candidates_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback list of the 20 most-watched movies for every user in the logs."""
    return candidates.build_popular_candidates(
        *_load_users_and_popular_movies(Tables(spark, data_dir))
    )


def recommend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's nearest movies, or popular movies if the user has no usable vector."""
    tables = Tables(spark, data_dir)
    users, popular_df = _load_users_and_popular_movies(tables)
    stored_snapshots = tables.read("user_snapshots")
    movies = movie_vectors(tables)
    return publish_candidates(
        users, stored_snapshots, movies, popular_df, create_workspace(spark)
    ).read()


def candidates_serve_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a search index and retrieve each user's candidates, with embeddings for ranking."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    catalog.build_search_table(vectors_path(tables), workspace)
    catalog.build_search_index(workspace)
    users, popular_df = _load_users_and_popular_movies(tables)
    return serve_candidates(
        users, tables.read("user_snapshots"), popular_df, workspace
    ).read()


def candidates_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the engagement model, then rank each user's candidates with the saved model."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    users, popular_df = _load_users_and_popular_movies(tables)
    stored_snapshots = tables.read("user_snapshots")
    movies = movie_vectors(tables)

    def train_model() -> None:
        if training_sets := publish_training_sets(tables, workspace):
            models.train_ranker(training_sets[-1], workspace)
        else:
            models.publish_neutral_ranker(workspace)

    run_concurrently(
        spark,
        [
            train_model,
            lambda: publish_candidates(
                users, stored_snapshots, movies, popular_df, workspace
            ),
        ],
    )
    return models.score_candidates(stored_snapshots, movies, workspace).read()


def candidates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest movies, padded with popular movies up to 20 candidates."""
    tables = Tables(spark, data_dir)
    users, popular_df = _load_users_and_popular_movies(tables)
    nearest_df = find_nearest_movies(
        users, tables.read("user_snapshots"), movie_vectors(tables)
    )
    return candidates.merge_candidates(
        candidates.build_embedding_candidates(nearest_df),
        candidates.build_popular_candidates(users, popular_df),
        CandidateSettings.popular,
    )


def candidates_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the recommended candidates by each user's rating profile plus a small noise term."""
    tables = Tables(spark, data_dir)
    input_loaders = [
        lambda: recommend_candidates(spark, data_dir),
        lambda: preferred_profiles(compute_user_profiles(tables)),
        lambda: movie_vectors(tables),
    ]
    return candidates.rerank(*run_concurrently(spark, input_loaders))


def candidates_offline_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each user's history-based vector on the movies they later liked."""
    inputs = OfflineSampleInputs.of(Tables(spark, data_dir))
    liked_movies = candidates.get_liked_movies(inputs.future)
    user_vectors = inputs.users().withColumnRenamed("user_embedding", "embedding")
    eval_user_vectors = user_vectors.join(
        liked_movies.select("user_id").distinct(), "user_id", "left_semi"
    )
    return candidates.compute_hit_rates(
        search.search_exact(eval_user_vectors, inputs.movies), liked_movies
    )


def _load_users_and_popular_movies(tables: Tables) -> tuple[DataFrame, DataFrame]:
    auth_log, watch_log = tables.read_all("auth_events", "user_events")
    return candidates.get_known_users(auth_log, watch_log), popular_movies(watch_log)
