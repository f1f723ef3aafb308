"""Vectors that cannot be broadcast are shuffled once per block rather than once per rating."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from matinee import session
from matinee.operators.blocks import BLOCK_COLUMN
from matinee.operators.candidates import rerank
from matinee.operators.profiles import LONG_TERM_COLUMN, user_profiles
from matinee.operators.ratings import keep_latest, build_rating_timeline
from matinee.operators.samples import VECTOR_COLUMNS, offline_samples
from matinee.queries import offline
from matinee.settings import RatingSettings
from matinee.sources.scratch import materialize
from matinee.sources.tables import Tables
from tests.support import (
    configured,
    movie_vectors,
    collect_shuffle_and_sort_stats,
    traffic,
    collect_sorted_tuples,
    create_vector_df,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")


def create_sample_movie_vectors(spark, dimension=2):
    return movie_vectors(
        spark, {movie_id: [movie_id] * dimension for movie_id in range(5)}
    )


def create_sample_user_vectors(spark):
    return create_vector_df(
        spark, {user_id: [user_id, 1] for user_id in range(101)}, "user_id"
    )


def ratings(spark, *extra_exprs):
    key_exprs = "id % 101 AS user_id", "int(id) AS event_order", "id % 5 AS movie_id"
    return spark.range(5050).selectExpr(
        *key_exprs, "4.5D AS rating", "id AS rating_ts", *extra_exprs
    )


def samples(spark):
    users = create_sample_user_vectors(spark).withColumnRenamed(
        "embedding", "user_embedding"
    )
    return offline_samples(ratings(spark), users, create_sample_movie_vectors(spark))


def assert_vectors_not_shuffled_with(column, df, vector_columns=VECTOR_COLUMNS):
    column_sets = [
        columns
        for columns, _ in collect_shuffle_and_sort_stats(df)
        if column in columns
    ]
    assert column_sets and not any(
        columns & set(vector_columns) for columns in column_sets
    )


def test_sample_vectors_are_joined_after_last_shuffle_and_sort(spark):
    samples_df = samples(spark)
    assert samples_df.count() == 5050
    assert_vectors_not_shuffled_with("rating_ts", samples_df)


@pytest.mark.parametrize("dimension", [2, 70])
def test_profiles_are_aggregated_without_shuffling_partial_sums(spark, dimension):
    history = ratings(spark, "1D AS time_weight", "true AS is_recent")
    profiles_df = user_profiles(history, create_sample_movie_vectors(spark, dimension))
    assert collect_sorted_tuples(profiles_df, "user_id", LONG_TERM_COLUMN) == [
        (user_id, [2.0] * dimension) for user_id in range(101)
    ]
    for columns, row_count in collect_shuffle_and_sort_stats(profiles_df):
        assert "sum" not in columns
        assert (
            "movie_embedding" not in columns
            or row_count <= 10 * session.get_core_count(spark)
        )


def test_rerank_does_not_shuffle_vectors_with_candidates(spark):
    reranked_df = rerank(
        ratings(spark, "0D AS score"),
        create_sample_user_vectors(spark),
        create_sample_movie_vectors(spark),
    )
    assert reranked_df.count() == 505
    assert_vectors_not_shuffled_with(
        "score", reranked_df, ["embedding", "movie_embedding"]
    )


def test_many_users_with_few_movies_are_aggregated_across_many_blocks(spark):
    history = ratings(spark, "1D AS time_weight", "true AS is_recent")
    history = history.withColumn("user_id", col("rating_ts"))
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 200_000}):
        profiles_df = user_profiles(history, create_sample_movie_vectors(spark, 32))
    partition_sizes = [
        user_count
        for _, user_count in collect_sorted_tuples(
            profiles_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 5050 and max(partition_sizes) < 250


@pytest.mark.parametrize("hot_rows", [10_000, 200])
def test_deduplicating_ratings_adds_no_extra_shuffle(spark, hot_rows):
    key_exprs = "if(id < 300, 0, id % 101) AS user_id", "id % 47 AS movie_id"
    ratings_df = spark.range(5050).selectExpr(
        *key_exprs, "double(1 + id % 4) AS rating", "id + 1 AS rating_ts"
    )
    with configured(spark, {session.HOT_KEY_ROWS_CONF: hot_rows}), traffic(
        spark
    ) as metrics:
        actual = build_rating_timeline(
            ratings_df, RatingSettings(keep_latest_only=True)
        ).collect()
    assert sorted(actual) == sorted(
        build_rating_timeline(keep_latest(ratings_df)).collect()
    )
    assert metrics["shuffled_rows"] < 5500 + 101 * session.get_core_count(spark)


def test_materialized_user_vectors_are_not_rewritten(spark):
    users = materialize(
        create_sample_user_vectors(spark).withColumnRenamed(
            "embedding", "user_embedding"
        )
    )
    with traffic(spark) as metrics:
        samples_df = offline_samples(
            ratings(spark), users, create_sample_movie_vectors(spark), users_stored=True
        )
    assert (
        collect_sorted_tuples(samples_df) == collect_sorted_tuples(samples(spark))
        and metrics["written_rows"] == 0
    )


def test_zero_weight_ratings_do_not_increase_block_count(spark):
    movies = movie_vectors(
        spark, {movie_id: [movie_id] * 32 for movie_id in range(500)}
    )
    history = ratings(spark, "1D AS time_weight", "true AS is_recent").withColumns(
        {
            "movie_id": expr("rating_ts % 505"),
            "rating": expr("if(rating_ts < 101, 5D, 1D)"),
        }
    )
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 50_000}):
        profiles_df = user_profiles(history, movies)
    assert profiles_df.rdd.getNumPartitions() <= max(session.get_core_count(spark), 4)
    assert collect_sorted_tuples(profiles_df, "user_id", LONG_TERM_COLUMN) == [
        (user_id, [user_id] * 32) for user_id in range(101)
    ]
    assert collect_sorted_tuples(
        profiles_df.agg(F.sum("num_embedded"), F.sum("num_missing"))
    ) == [(101, 50)]


def test_incremental_load_shuffles_only_referenced_movie_vectors(
    spark, tmp_path, monkeypatch
):
    second_load_ts = int(offline.SECOND_LOAD_START.timestamp())
    rating_exprs = "id % 50 AS user_id", "id DIV 50 AS movie_id", "5D AS rating"
    ratings_df = spark.range(1000).selectExpr(
        *rating_exprs, f"{second_load_ts} - 19 + id DIV 50 AS rating_ts"
    )
    ratings_df.write.parquet(str(tmp_path / "ratings.parquet"))
    movies = create_vector_df(
        spark, {movie_id: [movie_id, 1] for movie_id in range(20)}, "movie_id"
    )
    movies.write.parquet(str(tmp_path / "movie_embeddings.parquet"))
    vector_counts = []
    original_append = offline.append_to_table

    def append_spy(df, *args):
        stats = collect_shuffle_and_sort_stats(df)
        vector_counts.append(
            sum(
                n
                for columns, n in stats
                if {BLOCK_COLUMN, "movie_embedding"} <= columns
            )
        )
        original_append(df, *args)

    monkeypatch.setattr(offline, "append_to_table", append_spy)
    load_stats_df = offline.samples_table_append(spark, str(tmp_path))
    assert collect_sorted_tuples(load_stats_df, "load_no", "rows_appended") == [
        (1, 250),
        (2, 50),
    ]
    assert vector_counts[0] == 5 * vector_counts[1] > 0


def test_materialized_timeline_uses_under_two_bytes_per_rating(spark, tmp_path):
    rating_exprs = (
        "id DIV 50 AS user_id",
        "id % 50 AS movie_id",
        "5D AS rating",
        "id + 1 AS rating_ts",
    )
    spark.range(100_000).selectExpr(*rating_exprs).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    create_sample_movie_vectors(spark).rows.write.parquet(
        str(tmp_path / "movie_embeddings.parquet")
    )
    with traffic(spark) as metrics:
        inputs = offline.OfflineSampleInputs.of(Tables(spark, tmp_path))
    assert (inputs.history.count(), inputs.future.dropna().count()) == (70_000, 30_000)
    assert 0 < metrics["written_bytes"] < 2 * 100_000
