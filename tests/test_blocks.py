"""Test that block-partitioned lookups return the same results as plain joins."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size, spark_partition_id

from matinee import session
from matinee.operators.blocks import BLOCK_COLUMN, lookup_in_blocks, reduce_in_blocks
from matinee.operators.skew import LookupTable
from tests.support import (
    configured,
    movie_vectors,
    collect_shuffle_and_sort_stats,
    traffic,
    collect_sorted_tuples,
)


def create_skewed_join_inputs(spark):
    """Build fact and lookup tables. Half the facts are duplicates; some keys are null or unmatched."""
    facts_df = spark.range(400, numPartitions=3).selectExpr(
        "int(if(id < 200, 1, nullifzero(id % 31))) AS user",
        "if(id < 200, 2, nullifzero(id % 47)) AS movie",
        "greatest(id, 199) AS place",
    )
    users_df = spark.range(28).selectExpr("id AS user", "array(id, 0.5D) AS taste")
    movies_df = spark.range(40).selectExpr("id AS movie", "array(id, 1.5D) AS vector")
    return facts_df, LookupTable(users_df, ["user"]), LookupTable(movies_df, ["movie"])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_joins_and_is_sorted_within_partitions(
    spark, any_limits, how
):
    facts_df, users, movies = create_skewed_join_inputs(spark)
    actual_df = lookup_in_blocks(facts_df, [users, movies], ["user"], ["place"], how)
    expected_df = facts_df.join(users.rows, "user", how).join(movies.rows, "movie", how)
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    sort_keys = actual_df.select(spark_partition_id(), "place").collect()
    assert sort_keys == sorted(sort_keys)


def test_reduce_returns_one_row_per_key(spark, any_limits):
    def aggregate(df, keys):
        return df.groupBy(keys).agg(count("*"), F.sum(get("vector", 0)))

    facts_df, _, movies = create_skewed_join_inputs(spark)
    expected_df = aggregate(facts_df.join(movies.rows, "movie", "left"), ["user"])
    assert collect_sorted_tuples(
        reduce_in_blocks(facts_df, movies, "user", aggregate)
    ) == collect_sorted_tuples(expected_df)


def test_block_count_scales_with_lookup_table_size(spark, no_broadcast):
    facts_df = spark.range(4000).selectExpr("id AS user", "id AS movie")
    movies = LookupTable(spark.range(4000).toDF("movie"), ["movie"], 400_000, 100)
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 10_000}):
        actual_df = lookup_in_blocks(facts_df, [movies], ["user"])
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            actual_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 150


def test_large_lookup_table_uses_many_blocks_despite_few_fact_rows(spark, no_broadcast):
    users = LookupTable(spark.range(4000).toDF("user"), ["user"], 400_000, 100)
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 10_000}):
        actual_df = lookup_in_blocks(spark.range(5).toDF("user"), [users], ["user"])
    assert actual_df.count() == 5 and actual_df.rdd.getNumPartitions() >= 40


def lookup_all_movies_for_users(users_df, vectors):
    movies_df = users_df.sparkSession.createDataFrame(
        enumerate(vectors), "movie int, vector array<double>"
    )
    facts_df = users_df.selectExpr(
        "id AS user", f"explode(sequence(0, {len(vectors) - 1})) AS movie"
    )
    return lookup_in_blocks(facts_df, [LookupTable(movies_df, ["movie"])], ["user"])


def test_lookup_preserves_vectors_exactly(spark, no_broadcast):
    edge_values = [0.5, 0.1, -0.0, 1e300, 1e-320, -1e-60, math.inf, math.nan, None]
    vectors = [None, [], edge_values, *([value, 0.25] for value in edge_values)]
    rows = (
        lookup_all_movies_for_users(spark.range(1), vectors).orderBy("movie").collect()
    )
    assert repr([row.vector for row in rows]) == repr(vectors)


def test_single_precision_vectors_shuffle_as_four_bytes_per_element(
    spark, no_broadcast
):
    vectors = np.random.default_rng(1).normal(size=(20, 1000)).astype(np.float32)
    num_cores = session.get_core_count(spark)
    actual_df = lookup_all_movies_for_users(
        spark.range(10 * num_cores), vectors.tolist()
    )
    with traffic(spark) as metrics:
        actual_df.write.format("noop").mode("overwrite").save()
    assert metrics["shuffled_bytes"] < 1.2 * (num_cores + 1) * vectors.nbytes


def test_hot_user_does_not_shuffle_user_table_twice(spark, no_broadcast):
    facts_df = spark.range(3000).selectExpr(
        "greatest(id - 1000, 0) AS user", "id AS place"
    )
    users = LookupTable(
        spark.range(2000).selectExpr("id AS user", "-id AS taste"), ["user"]
    )
    with configured(spark, {session.HOT_KEY_ROWS_CONF: 500}):
        actual_df = lookup_in_blocks(facts_df, [users], ["user"], ["place"])
    assert collect_sorted_tuples(actual_df, "place", "taste") == collect_sorted_tuples(
        facts_df.selectExpr("place", "-user")
    )
    shuffled_rows = sum(
        n
        for columns, n in collect_shuffle_and_sort_stats(actual_df)
        if "taste" in columns
    )
    assert shuffled_rows < 2000 + session.get_core_count(spark)


def test_movies_shared_across_users_do_not_increase_block_count(spark, no_broadcast):
    facts_df = spark.range(4000).selectExpr("id AS user", "id % 50 AS movie")
    movies_df = spark.range(4000).selectExpr("id AS movie", "-id AS vector")
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 10_000}):
        actual_df = lookup_in_blocks(
            facts_df, [LookupTable(movies_df, ["movie"], 400_000, 100)], ["user"]
        )
    assert collect_sorted_tuples(actual_df, "user", "vector") == collect_sorted_tuples(
        facts_df.selectExpr("user", "-movie")
    )
    shuffled_rows = sum(
        n
        for columns, n in collect_shuffle_and_sort_stats(actual_df)
        if {BLOCK_COLUMN, "vector"} <= columns
    )
    assert 0 < shuffled_rows <= 50 * session.get_core_count(spark)


def test_hot_user_does_not_shuffle_movie_table_twice(spark, no_broadcast):
    def aggregate(df, keys):
        return df.groupBy(keys).agg(F.sum(size("movie_embedding")))

    vectors = np.random.default_rng(2).normal(size=(300, 500))
    movies = movie_vectors(spark, dict(enumerate(vectors.tolist()))).by_id()
    facts_df = spark.range(602).selectExpr(
        "greatest(id - 599, 0) AS user", "id % 300 AS movie_id"
    )
    with configured(spark, {session.HOT_KEY_ROWS_CONF: 500}), traffic(spark) as metrics:
        rows = collect_sorted_tuples(
            reduce_in_blocks(facts_df, movies, "user", aggregate)
        )
    assert rows == [(0, 600 * 500), (1, 500), (2, 500)]
    assert metrics["shuffled_bytes"] < 1.5 * vectors.nbytes


def test_lookup_key_requests_are_batched_across_blocks(spark, no_broadcast):
    def aggregate(df, keys):
        return df.groupBy(keys).agg(F.sum(get("vector", 0)), count("vector"))

    facts_df = spark.range(0, 4000, 1, 2).selectExpr("id AS user", "id % 50 AS movie")
    movies_df = spark.range(50).selectExpr("id AS movie", "array(double(id)) AS vector")
    movies = LookupTable(movies_df, ["movie"], 5000, 100)
    is_even = col("movie") % 2 == 0
    with configured(spark, {session.JOIN_BLOCK_BYTES_CONF: 10_000}):
        actual_df = reduce_in_blocks(facts_df, movies, "user", aggregate, 200, is_even)
    expected = {(user, None if user % 2 else user % 50, 1) for user in range(4000)}
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
    assert actual_df.rdd.getNumPartitions() > 64
    shuffled_key_rows = sum(
        n
        for columns, n in collect_shuffle_and_sort_stats(actual_df)
        if not columns & {"user", "vector"}
    )
    assert 0 < shuffled_key_rows <= 6 * 50
