"""Search replication and peak memory stay small relative to the input vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matinee import session
from matinee.functions import matrices
from matinee.operators import search
from matinee.operators.tiles import cogroup_tiles, partition_into_tiles
from tests.support import (
    configured,
    movie_vectors,
    collect_sorted_tuples,
    create_vector_df,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def measure_peak_memory(action) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def tile(id_column, vectors):
    return pa.table(
        {
            id_column: np.arange(len(vectors))[::-1],
            "embedding": matrices.to_list_array(vectors),
        }
    )


def test_more_shuffle_partitions_do_not_increase_movie_replication(spark):
    queries, movies = (
        spark.range(50).selectExpr(f"id AS {id_column}", "0 AS cell_id")
        for id_column in ("query_id", "movie_id")
    )
    cell_sizes = np.array([100_000])
    with configured(
        spark, {"spark.sql.shuffle.partitions": 20 * session.get_core_count(spark)}
    ):
        tiles = cogroup_tiles(queries, movies, cell_sizes, cell_sizes, 32)
        replicated_df = tiles.applyInArrow(
            lambda _, movie_tile: movie_tile.select(["movie_id"]), "movie_id bigint"
        )
        assert replicated_df.count() <= 50 * (session.get_core_count(spark) + 1)


def test_tile_scoring_peak_memory_is_below_movie_table_size():
    rng = np.random.default_rng(2)
    queries = tile("query_id", rng.normal(size=(200, 32)))
    movies = tile("movie_id", rng.normal(size=(200_000, 32)))
    assert (
        measure_peak_memory(lambda: search._compute_matches(queries, movies, 32, 10))
        < movies.nbytes
    )


def test_ties_across_chunks_are_broken_by_lowest_id(monkeypatch):
    users, items = np.random.default_rng(3).integers(-1, 2, (2, 150, 3)).astype(float)
    tables = tile("query_id", users), tile("movie_id", items)
    unchunked_matches = search._compute_matches(*tables, 3, 10)
    monkeypatch.setattr(matrices, "_NUMBERS_PER_SLAB", 7 * 16)
    assert search._compute_matches(*tables, 3, 10) == unchunked_matches


def test_streaming_peak_memory_does_not_grow_with_movie_count():
    rng = np.random.default_rng(5)
    queries = tile("query_id", rng.normal(size=(50, 32)))

    def measure_streaming_peak(num_batches):
        movies = (
            tile("movie_id", rng.normal(size=(10_000, 32))) for _ in range(num_batches)
        )
        return measure_peak_memory(
            lambda: list(search._stream_matches(queries, movies, 32, 10))
        )

    assert measure_streaming_peak(40) < 1.2 * measure_streaming_peak(8)


@pytest.mark.parametrize("stream", ["stream_movies", "stream_queries"])
def test_streamed_side_respects_batch_size_and_produces_each_pair_once(spark, stream):
    """Cell 0 has no movies and cell 3 has no queries."""

    def cross_join_batches(buffered_table, streamed_batches):
        for batch in streamed_batches:
            rows = [
                a | b for a in buffered_table.to_pylist() for b in batch.to_pylist()
            ]
            pairs = pa.Table.from_pylist(rows).select(["query_id", "movie_id"])
            yield pairs.append_column("batch_rows", [np.full(len(pairs), len(batch))])

    queries = spark.range(90).selectExpr("id AS query_id", "int(id % 3) AS cell_id")
    movies = spark.range(90).selectExpr("id AS movie_id", "int(1 + id % 3) AS cell_id")
    with configured(
        spark, SMALL_BATCH_CONF | {session.SEARCH_BLOCK_BYTES_CONF: 8 * 15}
    ):
        tiles = partition_into_tiles(queries, movies, np.full(4, 30), np.full(4, 30), 1)
        schema = "query_id bigint, movie_id bigint, batch_rows bigint"
        actual = collect_sorted_tuples(
            getattr(tiles, stream)(cross_join_batches, schema)
        )
    expected = collect_sorted_tuples(
        queries.join(movies, "cell_id"), "query_id", "movie_id"
    )
    assert [row[:2] for row in actual] == expected and max(
        row[2] for row in actual
    ) <= 7


@pytest.mark.parametrize("pruned_from", [1, search.PRUNED_FROM_PAIRS])
def test_small_batch_search_matches_brute_force(spark, monkeypatch, pruned_from):
    monkeypatch.setattr(search, "PRUNED_FROM_PAIRS", pruned_from)
    users, items = np.random.default_rng(6).integers(-1, 2, (2, 150, 3)).astype(float)
    queries = create_vector_df(spark, dict(enumerate(users.tolist())), "user_id")
    movies = movie_vectors(spark, dict(enumerate(items.tolist())))
    with configured(
        spark, SMALL_BATCH_CONF | {session.SEARCH_BLOCK_BYTES_CONF: 24 * 40}
    ):
        actual = collect_sorted_tuples(
            search.search_exact(queries, movies).drop("score")
        )
    similarities = (
        matrices.normalize_rows(users) @ matrices.normalize_rows(items).T
    ).round(9)
    top_k = np.argsort(-similarities, kind="stable")[:, :10]
    assert sorted(actual) == [
        (user, index + 1, movie) for (user, index), movie in np.ndenumerate(top_k)
    ]
