"""Batch k-nearest-neighbour search over movie vectors by cosine similarity.

Queries and movies are partitioned into tiles of bounded size. Each task scores a tile by matrix
multiplication and emits only the top k matches per query. The cross join is never materialized,
and neither side is collected or broadcast. Small exact searches scan all movies, while large ones
use `metric_search`. Approximate search uses an inverted file (IVF) index (Jegou et al., 2011) and
routes each query only to the tiles of its nearest cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from matinee.functions.bounded_search import COSINE
from matinee.functions.matrices import (
    top_k_cosine,
    rebatch_tables,
    score_chunk_slices,
    batch_slices,
    to_matrix,
    normalize_rows,
)
from matinee.functions.vectors import is_zero
from matinee.operators.cells import CellIndex
from matinee.operators.metric_search import MetricIndex, nearest_by_metric
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.sampling import sample_distinct
from matinee.operators.tiles import (
    top_matches_per_query,
    cogroup_tiles,
    partition_into_tiles,
    rows_per_block,
    materialize_valid_queries,
)
from matinee.sources.scratch import materialize

# Number of sampled queries that are also searched exactly to calibrate how many cells to probe.
CALIBRATION_QUERIES = 400

# Minimum number of query-movie pairs at which exact search builds an index to prune most movies.
PRUNED_FROM_PAIRS = 2**36

_MATCH_SCHEMA = "query_id bigint, rank_position int, movie_id bigint, score double"


def search_exact(
    queries: DataFrame, movies: MovieVectors, count: int = 10, key: str = "user_id"
) -> DataFrame:
    """Find the top `count` movies by cosine similarity to each query's `embedding`.

    Returns `key`, `rank_position`, `movie_id` and `score`. Ties are broken by the lower movie ID.
    Zero vectors score 0. Queries that are null, non-finite or of the wrong dimension are dropped.
    """
    valid_queries, query_count = materialize_valid_queries(
        queries, key, movies.dimension
    )
    # Indexing n movies costs about as much as running a small multiple of sqrt(n) queries.
    worth_indexing = query_count**2 > 100 * movies.max_rows
    if worth_indexing and query_count * movies.max_rows >= PRUNED_FROM_PAIRS:
        result = nearest_by_metric(
            valid_queries, MetricIndex.of(movies, COSINE), count, "query_id"
        )
        return result.matches.withColumnRenamed("query_id", key)
    tiles = partition_into_tiles(
        valid_queries.withColumn("cell_id", lit(0)),
        movies.rows.select("movie_id", "embedding", lit(0).alias("cell_id")),
        np.array([query_count]),
        np.array([movies.max_rows]),
        movies.dimension,
    )
    score_tile = partial(_stream_matches, dimension=movies.dimension, count=count)
    matches = tiles.stream_movies(score_tile, _MATCH_SCHEMA)
    if movies.max_rows > rows_per_block(queries, movies.dimension):
        matches = top_matches_per_query(matches, count)
    return matches.withColumnRenamed("query_id", key)


def search_approximate(
    queries: DataFrame,
    index: CellIndex,
    count: int = 10,
    key: str = "user_id",
    target_recall: float = 0.97,
) -> DataFrame:
    """Find approximate nearest neighbours by searching only each query's nearest cells.

    Returns as many rows as `search_exact`, with exact scores. Probes the fewest cells that achieve
    `target_recall` on a sample of the queries.
    """
    valid_queries, query_count = materialize_valid_queries(
        queries, key, index.centroids.shape[1]
    )
    probes = _calibrate_probe_count(
        valid_queries, query_count, index, count, target_recall
    )
    matches = _search_index(valid_queries, index, count, probes)
    return top_matches_per_query(matches, count).withColumnRenamed("query_id", key)


def similar_movies(
    index: CellIndex, count: int = 10, target_recall: float = 0.97
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each indexed movie, excluding itself."""
    queries = index.members.select(col("movie_id").alias("query_id"), "embedding")
    probes = _calibrate_probe_count(
        queries, index.sizes.sum(), index, count + 1, target_recall
    )
    matches = _search_index(queries, index, count + 1, probes)
    neighbours = top_matches_per_query(
        matches.filter(col("query_id") != col("movie_id")), count
    )
    return neighbours.toDF("movie_id", "rank_position", "similar_movie_id", "score")


def _search_cells(
    queries: DataFrame,
    movies: DataFrame,
    queries_per_cell: np.ndarray,
    movies_per_cell: np.ndarray,
    dimension: int,
    count: int,
) -> DataFrame:
    """Return each query's top `count` matches within every tile of its `cell_id`."""

    def score_tile(tile_queries: pa.Table, tile_movies: pa.Table) -> pa.Table:
        return _compute_matches(tile_queries, tile_movies, dimension, count)

    queries = queries.select("query_id", "embedding", "cell_id")
    movies = movies.select("movie_id", "embedding", "cell_id")
    tiles = cogroup_tiles(queries, movies, queries_per_cell, movies_per_cell, dimension)
    return tiles.applyInArrow(score_tile, _MATCH_SCHEMA)


def _compute_matches(
    queries: pa.Table, movies: pa.Table, dimension: int, count: int
) -> pa.Table:
    return pa.concat_tables(_stream_matches(queries, [movies], dimension, count))


def _stream_matches(
    queries: pa.Table, movies: Iterable[pa.Table], dimension: int, count: int
) -> Iterator[pa.Table]:
    """Score movies one batch at a time, keeping only a running top `count` for each query."""
    query_chunks = [
        queries[span] for span in batch_slices(max(len(queries), 1), dimension)
    ]
    top_k = [
        (np.empty((len(chunk), 0), np.int64), np.empty((len(chunk), 0)))
        for chunk in query_chunks
    ]
    for batch in rebatch_tables(movies, dimension):
        ids = batch["movie_id"].to_numpy()
        vectors = to_matrix(batch["embedding"], dimension)
        for i, (chunk, (top_ids, scores)) in enumerate(zip(query_chunks, top_k)):
            indices, cosines = top_k_cosine(
                to_matrix(chunk["embedding"], dimension), vectors, ids, count
            )
            top_ids, scores = np.hstack([top_ids, ids[indices]]), np.hstack(
                [scores, cosines]
            )
            top_indices = np.lexsort((top_ids, -scores))[:, :count]
            top_k[i] = tuple(
                np.take_along_axis(x, top_indices, axis=1) for x in (top_ids, scores)
            )
    for chunk, (top_ids, scores) in zip(query_chunks, top_k):
        ranks = np.arange(1, top_ids.shape[1] + 1, dtype=np.int32)
        yield pa.table(
            {
                "query_id": chunk["query_id"].take(
                    np.arange(len(chunk)).repeat(len(ranks))
                ),
                "rank_position": np.tile(ranks, len(chunk)),
                "movie_id": top_ids.ravel(),
                "score": scores.ravel(),
            }
        )


def _search_index(
    queries: DataFrame, index: CellIndex, count: int, probes: int
) -> DataFrame:
    """Return each query's top matches in each of its `probes` nearest cells."""
    unit_centroids = normalize_rows(index.centroids)
    sizes = index.sizes

    def assign_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in score_chunk_slices(len(batch), len(sizes)):
                nearest = _rank_cells(
                    batch[chunk], unit_centroids, sizes, max(probes, count)
                )
                # Probe additional cells until the selected cells contain at least `count` movies.
                probe_mask = sizes[nearest].cumsum(axis=1) - sizes[nearest] < count
                probe_mask[:, :probes] = True
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                cells = pa.ListArray.from_arrays(
                    offsets, nearest[probe_mask].astype(np.int32)
                )
                yield batch[chunk].append_column("cells", cells)

    schema = "query_id bigint, embedding array<double>, cells array<int>"
    assigned = materialize(queries.mapInArrow(assign_probe_cells, schema))
    exploded = assigned.withColumn("cell_id", explode("cells"))
    cell_counts = exploded.groupBy("cell_id").count().toArrow()
    queries_per_cell = np.bincount(
        cell_counts["cell_id"], cell_counts["count"], len(sizes)
    )
    return _search_cells(
        exploded, index.members, queries_per_cell, sizes, unit_centroids.shape[1], count
    )


def _calibrate_probe_count(
    queries: DataFrame,
    query_count: int,
    index: CellIndex,
    count: int,
    target_recall: float,
) -> int:
    """Estimate the probe count needed for `target_recall` by exact search on a bounded sample."""
    nonzero_queries = queries.filter(~is_zero(col("embedding")))
    sample = sample_distinct(
        nonzero_queries, ["query_id"], CALIBRATION_QUERIES, int(query_count)
    )
    if not len(sample) or not index.sizes.any():
        return 1
    sample = sample.set_column(0, "query_id", pa.array(np.arange(len(sample))))
    dimension = index.centroids.shape[1]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.table(batch)
            matches = _compute_matches(sample, members, dimension, count)
            indices = pc.index_in(matches["movie_id"], members["movie_id"])
            yield from matches.append_column(
                "cell_id", members["cell_id"].take(indices)
            ).to_batches()

    ground_truth = top_matches_per_query(
        index.members.mapInArrow(search_batches, f"{_MATCH_SCHEMA}, cell_id int"), count
    )
    true_cells = ground_truth.select("query_id", "cell_id").toArrow()
    cell_order = _rank_cells(
        sample, normalize_rows(index.centroids), index.sizes, len(index.sizes)
    )
    cell_ranks = cell_order.argsort(axis=1)[
        true_cells["query_id"].to_numpy(), true_cells["cell_id"].to_numpy()
    ]
    return int(np.quantile(cell_ranks, target_recall, method="higher")) + 1


def _rank_cells(
    queries: pa.Table | pa.RecordBatch,
    unit_centroids: np.ndarray,
    sizes: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return each query's `count` nearest cells, sorted by distance with empty cells last."""
    vectors = normalize_rows(to_matrix(queries["embedding"], unit_centroids.shape[1]))
    distances = np.where(sizes > 0, -vectors @ unit_centroids.T, np.inf)
    nearest = np.argpartition(distances, min(count, len(sizes)) - 1, axis=1)[:, :count]
    sort_order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, sort_order, axis=1)
