"""Tests for ratings, rating timelines and user profile vectors."""

import math
import uuid

import pytest

from matinee.errors import InputError
from matinee.operators import profiles, ratings
from matinee.operators.sampling import sample_rows
from matinee.settings import BlendWeights
from matinee.sources.tables import Tables
from tests.support import movie_vectors, table, collect_sorted_tuples, create_vector_df

SECONDS_PER_DAY = 86_400
VECTORS = {1: [1, 0], 2: [1, 1], 3: [0, 1]}
PROFILE_SCHEMA = "user_id long, long_term_embedding array<double>, short_term_embedding array<double>"

HISTORY_RATINGS = [
    (1, 1, 4.5, 1),
    (1, 2, 3.0, 1 + 90 * SECONDS_PER_DAY),
    (1, 3, 5.0, 1 + 180 * SECONDS_PER_DAY),
]
FUTURE_RATINGS = [(1, 1, 1.0, 200 * SECONDS_PER_DAY), (1, 9, 5.0, 2**62)]
NEUTRAL_RATINGS = [(2, movie_id, 3.5, 5) for movie_id in (0, 1, 2, 3, 4)]
DROPPED_RATINGS = [
    (3, 1, 4.0, 5),
    (None, 1, 4.0, 5),
    (1, 1, math.nan, 5),
    (1, 1, 5.5, 5),
    (1, 1, 4.0, 0),
]


@pytest.fixture
def tables(spark, tmp_path):
    rows = HISTORY_RATINGS + FUTURE_RATINGS + NEUTRAL_RATINGS + DROPPED_RATINGS
    table(spark, "ratings", rows).write.parquet(str(tmp_path / "ratings.parquet"))
    create_vector_df(spark, VECTORS).write.parquet(str(tmp_path / "vectors"))
    return Tables(spark, tmp_path)


def test_clean_ratings_accepts_aliases_and_reports_missing_columns(spark):
    raw_df = spark.createDataFrame([("1", "12.0", "0.5", "7"), ("1", "2", "abc", "7")])
    raw_df = raw_df.toDF(" USERID", "movieId", "Rating", "timestamp")
    assert collect_sorted_tuples(ratings.clean_ratings(raw_df)) == [(1, 12, 0.5, 7)]
    with pytest.raises(InputError, match="movie_id, rating_ts"):
        ratings.clean_ratings(raw_df.drop("movieId", "timestamp"))


def test_history_and_future_split_sizes(spark, any_limits):
    rows = [(size, 1, 4.0, 5) for size in (4, 5, 10, 90) for _ in range(size)]
    stats_df = ratings.compute_user_stats(
        ratings.build_rating_timeline(table(spark, "ratings", rows))
    )
    assert collect_sorted_tuples(stats_df, "num_history", "num_future") == [
        (3, 2),
        (7, 3),
        (62, 28),
    ]


def test_short_term_window_is_selected_before_filtering_ratings(spark):
    rows = [(1, 1, 5.0, 1)] + [(1, 9, 5.0, timestamp) for timestamp in range(2, 17)]
    history_df = ratings.history_events(
        ratings.build_rating_timeline(table(spark, "ratings", rows))
    )
    profiles_df = profiles.user_profiles(history_df, movie_vectors(spark, VECTORS))
    assert collect_sorted_tuples(profiles_df) == [
        (1, [1.0, 0.0], None, 2, 1, 10, 5.0, 11.0)
    ]


def test_fused_and_preferred_vectors(spark):
    x, y = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, x, y), (2, x, None), (3, None, y), (4, None, None), (5, [], y)]
    profiles_df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    expected_fused = [
        (1, [0.4, 0.6], "both"),
        (2, x, "long_term"),
        (3, y, "short_term"),
    ]
    assert collect_sorted_tuples(profiles.fuse_profiles(profiles_df)) == expected_fused
    expected_preferred = [
        (1, x, "long_term"),
        *expected_fused[1:],
        (5, y, "short_term"),
    ]
    assert (
        collect_sorted_tuples(profiles.preferred_profiles(profiles_df))
        == expected_preferred
    )


@pytest.mark.parametrize("weights", [(-0.1, 1), (0, 0), (math.nan, 1)])
def test_rejects_invalid_blend_weights(weights):
    with pytest.raises(ValueError):
        BlendWeights(*weights)


def test_sampling_depends_on_seed_not_partitioning(spark):
    users_df = spark.range(1000)
    sample = collect_sorted_tuples(sample_rows(users_df, ["id"], 20))
    assert sample == collect_sorted_tuples(
        sample_rows(users_df.repartition(7), ["id"], 20)
    )
    assert sample != collect_sorted_tuples(sample_rows(users_df, ["id"], 20, seed=1))
