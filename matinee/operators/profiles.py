"""User preference embeddings built from rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
    zip_with,
)

from matinee.operators.blocks import reduce_in_blocks
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.ratings import count_ratings_per_user, validation_count_aggs
from matinee.operators.vector_sums import compute_weighted_means
from matinee.settings import BlendWeights, ProfileSettings, RatingSettings

LONG_TERM_COLUMN = "long_term_embedding"
SHORT_TERM_COLUMN = "short_term_embedding"

HISTORY_COLUMNS = ("user_id", "movie_id", "rating", "time_weight", "is_recent")

# Memory per user and vector component while both means are aggregated and assembled.
_BYTES_PER_COMPONENT = 40


def rating_weight(settings: ProfileSettings = ProfileSettings()) -> Column:
    """Return a rating's time-decayed excess over the anchor rating, or null if it is not positive."""
    weight = (col("rating") - settings.anchor_rating) * col("time_weight")
    return when(weight > 0, weight)


def user_profiles(
    history: DataFrame,
    movies: MovieVectors,
    settings: ProfileSettings = ProfileSettings(),
) -> DataFrame:
    """Return one row per user with long-term and short-term weighted means of liked movies' embeddings.

    The short-term vector uses only the user's most recent ratings. A vector is null if its total
    weight is negligible. The `HISTORY_COLUMNS` are read more than once, so `history` should be
    materialized.
    """
    weight = col("weight")
    has_vector = col("movie_embedding").isNotNull()

    def aggregate_profiles(df: DataFrame, keys: list[str]) -> DataFrame:
        return compute_weighted_means(
            df,
            keys,
            "movie_embedding",
            movies.dimension,
            {
                LONG_TERM_COLUMN: weight,
                SHORT_TERM_COLUMN: when(col("is_recent"), weight),
            },
            settings.min_weight,
            num_embedded=count(when(has_vector, weight)),
            num_missing=count_if(~has_vector),
            rating_bias=avg("rating"),
            activity_level=count("*").cast("double"),
        )

    # Ratings with a null weight only need an existence check, not the movie vector itself.
    weighted = history.withColumn("weight", rating_weight(settings))
    bytes_per_user = _BYTES_PER_COMPONENT * movies.dimension
    means = reduce_in_blocks(
        weighted,
        movies.by_id(),
        "user_id",
        aggregate_profiles,
        bytes_per_user,
        weight.isNotNull(),
    )
    dimension = lit(movies.dimension).alias("embedding_dim")
    return means.select(*means.columns[:3], dimension, *means.columns[3:])


def get_profile_eligible_users(
    history: DataFrame,
    movies: MovieVectors,
    settings: ProfileSettings = ProfileSettings(),
) -> DataFrame:
    """Return the users who would get a vector from `user_profiles`, using only the weights."""
    ratings_by_user = movies.attach(history, "left_semi").groupBy("user_id")
    totals = ratings_by_user.agg(F.sum(rating_weight(settings)).alias("weight"))
    return totals.filter(col("weight") > settings.min_weight).select("user_id")


def fuse_profiles(
    profiles: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Compute `user_embedding` as the weighted sum of both vectors; if only one exists, use it unchanged."""
    long_term = col(LONG_TERM_COLUMN)
    short_term = col(SHORT_TERM_COLUMN)
    blended = zip_with(
        long_term,
        short_term,
        lambda x, y: weights.long_term * x + weights.short_term * y,
    )
    source = (
        when(array_size(long_term) == array_size(short_term), "both")
        .when(long_term.isNotNull() & short_term.isNull(), "long_term")
        .when(long_term.isNull() & short_term.isNotNull(), "short_term")
    )
    return profiles.select(
        "user_id",
        coalesce(blended, long_term, short_term).alias("user_embedding"),
        source.alias("blend_source"),
    ).filter(col("blend_source").isNotNull())


def preferred_profiles(profiles: DataFrame) -> DataFrame:
    """Select each user's long-term `embedding`, falling back to short-term; drop users with neither."""
    has_long = size(LONG_TERM_COLUMN) > 0
    has_short = size(SHORT_TERM_COLUMN) > 0
    return profiles.filter(has_long | has_short).select(
        "user_id",
        when(has_long, col(LONG_TERM_COLUMN))
        .otherwise(col(SHORT_TERM_COLUMN))
        .alias("embedding"),
        when(has_long, "long_term").otherwise("short_term").alias("vector_source"),
    )


def build_profile_funnel(
    raw_ratings: DataFrame,
    profiles: DataFrame,
    settings: RatingSettings = RatingSettings(),
) -> DataFrame:
    """Return a one-row summary of the ratings and users that the profile build kept or dropped."""
    return build_funnel_from_counts(
        count_ratings_per_user(raw_ratings, settings), profiles
    )


def build_funnel_from_counts(user_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the profile funnel from `count_ratings_per_user` output, without rescanning the ratings."""
    history_count = col("activity_level").cast("bigint")
    users_seen = count_if(col("rows_out") > 0)
    users_kept = count(history_count)
    totals = {
        **{name: F.sum(name) for name in validation_count_aggs()},
        "users_seen": users_seen,
        "users_kept": users_kept,
        "users_skipped": users_seen - users_kept,
        "history_events": F.sum(history_count),
        "future_events": F.sum(col("events") - history_count),
        "users_with_long_embedding": count_if("has_long"),
        "users_with_short_embedding": count_if("has_short"),
    }
    profile_stats = profiles.select(
        "user_id",
        "activity_level",
        col(LONG_TERM_COLUMN).isNotNull().alias("has_long"),
        col(SHORT_TERM_COLUMN).isNotNull().alias("has_short"),
    )
    return user_counts.join(profile_stats, "user_id", "left").agg(
        *[coalesce(total, lit(0)).alias(name) for name, total in totals.items()]
    )
