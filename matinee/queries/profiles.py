"""Queries on ratings and the user profiles built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import profiles, ratings
from matinee.operators.sampling import sample_rows
from matinee.plans import profiles as jobs
from matinee.queries.common import movie_vectors, create_workspace, vectors_path
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize
from matinee.sources.tables import Tables

USER_SAMPLE_SIZE = 120


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete, valid ratings along with counts of the dropped rows."""
    return jobs.publish_clean_ratings(
        Tables(spark, data_dir), create_workspace(spark)
    ).read()


def ratings_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user and movie."""
    return ratings.keep_latest(
        ratings.clean_ratings(Tables(spark, data_dir).read("ratings"))
    )


def ratings_history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's ratings chronologically into history (first 70%) and future (the rest)."""
    return _load_rating_timeline(Tables(spark, data_dir)).select(
        *ratings.TIMELINE_COLUMNS
    )


def history_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history ratings with a positive flag, a user-centred rating and a time-decay weight."""
    history = ratings.history_events(_load_rating_timeline(Tables(spark, data_dir)))
    return history.drop("event_time", "is_recent")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating counts, rating statistics and activity span."""
    return ratings.compute_user_stats(_load_rating_timeline(Tables(spark, data_dir)))


def user_profiles_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profile job and return each user's long-term and short-term vectors."""
    tables = Tables(spark, data_dir)
    version = jobs.bootstrap_profiles(
        tables, vectors_path(tables), create_workspace(spark)
    )
    return version.read(jobs.USER_PROFILES).drop("profile_version", "built_at")


def preferred_profiles_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profiles, then export one vector per user, preferring the long-term vector."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    jobs.bootstrap_profiles(tables, vectors_path(tables), workspace)
    return jobs.export_preferred_profiles(workspace).read()


def user_vectors_fuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each user's long-term and short-term vectors into the one used in training samples."""
    return profiles.fuse_profiles(compute_user_profiles(Tables(spark, data_dir)))


def profile_build_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of all ratings and users in the profile build."""
    tables = Tables(spark, data_dir)
    return profiles.build_profile_funnel(
        tables.read("ratings"), compute_user_profiles(tables)
    )


def profile_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic test sample of 120 users who have a preference vector."""
    preferred_df = profiles.preferred_profiles(
        compute_user_profiles(Tables(spark, data_dir))
    )
    return sample_rows(
        preferred_df.select("user_id", "embedding"), ["user_id"], USER_SAMPLE_SIZE
    )


def compute_user_profiles(tables: Tables) -> DataFrame:
    """Compute the user profiles without publishing them."""
    timeline, movies = run_concurrently(
        tables.spark,
        [lambda: _load_rating_timeline(tables), lambda: movie_vectors(tables)],
    )
    history = ratings.history_events(timeline).select(*profiles.HISTORY_COLUMNS)
    return profiles.user_profiles(materialize(history), movies)


def _load_rating_timeline(tables: Tables) -> DataFrame:
    return ratings.build_rating_timeline(tables.read("ratings"))
