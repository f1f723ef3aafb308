"""Partitioning of queries and movies into tiles of bounded size, shared by all search methods."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, size

from matinee import session
from matinee.functions.vectors import is_valid_vector
from matinee.operators.ordering import top_n_per_key
from matinee.sources.scratch import materialize_with_metrics

# Computing fewer scores than this does not justify a separate task.
_MIN_SCORES_PER_TILE = 2**23

# Yields the matches of a tile, given its buffered side and the batches of its streamed side.
TileSearch = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def materialize_valid_queries(
    queries: DataFrame, key: str, dimension: int
) -> tuple[DataFrame, int]:
    """Materialize the queries that have a valid vector, and return them with their count."""
    vector = col("embedding").cast("array<double>")
    valid_queries = queries.where(
        (size(vector) == dimension) & is_valid_vector(vector)
    ).select(col(key).cast("bigint").alias("query_id"), vector)
    materialized, metrics = materialize_with_metrics(valid_queries, rows=F.count("*"))
    return materialized, metrics["rows"]


def top_matches_per_query(matches: DataFrame, count: int) -> DataFrame:
    return top_n_per_key(
        matches, ["query_id"], [desc("score"), "movie_id"], count, "rank_position"
    )


def rows_per_block(df: DataFrame, dimension: int) -> int:
    return max(session.get_search_block_bytes(df.sparkSession) // (8 * dimension), 1)


@dataclass(frozen=True)
class Tiles:
    """Queries and movies, with one row per `tile` they belong to, and the number of partitions.

    The Python worker buffers one side of a tile in full and streams the other lazily in batches.
    """

    queries: DataFrame
    movies: DataFrame
    partitions: int

    def stream_movies(self, search: TileSearch, schema: str) -> DataFrame:
        return self._stream(self.queries, self.movies, search, schema)

    def stream_queries(self, search: TileSearch, schema: str) -> DataFrame:
        return self._stream(self.movies, self.queries, search, schema)

    def _stream(
        self, buffered: DataFrame, streamed: DataFrame, search: TileSearch, schema: str
    ) -> DataFrame:
        columns = [side.drop("tile").columns for side in (buffered, streamed)]

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, pa.Table]]:
            for batch in filter(len, batches):
                tiles = batch["tile"].to_numpy()
                sides = batch["side"].to_numpy()
                boundaries = np.flatnonzero(np.diff(tiles) | np.diff(sides)) + 1
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                    chunk = pa.Table.from_batches([batch[start:stop]])
                    yield tiles[start], sides[start], chunk.select(
                        columns[sides[start]]
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tile in groupby(split_batches(batches), itemgetter(0)):
                sides = groupby(tile, itemgetter(1))
                is_streamed, first_side = next(sides)
                if is_streamed:
                    continue
                streamed_chunks = (chunk for _, side in sides for *_, chunk in side)
                for matches in search(
                    pa.concat_tables(chunk for *_, chunk in first_side), streamed_chunks
                ):
                    yield from matches.to_batches()

        combined = buffered.withColumn("side", lit(0)).unionByName(
            streamed.withColumn("side", lit(1)), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(self.partitions, "tile")
        return partitioned.sortWithinPartitions("tile", "side").mapInArrow(
            search_partition, schema
        )


def cogroup_tiles(
    queries: DataFrame,
    movies: DataFrame,
    query_counts: np.ndarray,
    movie_counts: np.ndarray,
    dimension: int,
) -> PandasCogroupedOps:
    """Cogroup the tiles from `partition_into_tiles`, loading both sides in full, for small cells."""
    tiles = partition_into_tiles(queries, movies, query_counts, movie_counts, dimension)
    grouped_queries, grouped_movies = (
        side.repartitionById(tiles.partitions, "tile").groupBy("tile")
        for side in (tiles.queries, tiles.movies)
    )
    return grouped_queries.cogroup(grouped_movies)


def partition_into_tiles(
    queries: DataFrame,
    movies: DataFrame,
    query_counts: np.ndarray,
    movie_counts: np.ndarray,
    dimension: int,
) -> Tiles:
    """Assign tiles so that each query is paired exactly once with each movie in its `cell_id`.

    The counts are per cell. A cell's movies are split into shards and its queries into blocks,
    enough to bound each tile's memory and share of the work, so a large or heavily queried cell
    becomes many tasks. Each extra block replicates the movies, so the work is only split into about
    one share per core.
    """
    cores = session.get_core_count(queries.sparkSession)
    block_rows = rows_per_block(queries, dimension)
    pair_counts = query_counts * movie_counts.astype(float)
    pairs_per_tile = max(pair_counts.sum() / cores, _MIN_SCORES_PER_TILE)
    shard_counts = np.maximum(np.ceil(movie_counts / block_rows), 1)
    block_counts = np.ceil(
        np.maximum(
            query_counts / block_rows, pair_counts / shard_counts / pairs_per_tile
        )
    )
    tile_counts = shard_counts * block_counts
    num_shards, num_blocks, tile_offset = (
        lit(per_cell.astype(np.int32))[col("cell_id")]
        for per_cell in (shard_counts, block_counts, tile_counts.cumsum() - tile_counts)
    )
    num_partitions = int(
        np.clip(tile_counts.sum(), 1, session.get_task_count(queries.sparkSession))
    )

    def assign_tiles(
        df: DataFrame, id_column: str, block: Column, shard: Column
    ) -> DataFrame:
        assigned = (
            df.where(num_blocks > 0)
            .withColumn("block", block)
            .withColumn("shard", shard)
        )
        tile = (tile_offset + col("block") * num_shards + col("shard")).alias("tile")
        return assigned.select(*df.drop("cell_id").columns, tile)

    def hash_bucket(num_buckets: Column, id_column: str) -> Column:
        return pmod(F.hash(id_column), num_buckets)

    def explode_buckets(num_buckets: Column) -> Column:
        return explode(sequence(lit(0), num_buckets - 1))

    tiled_queries = assign_tiles(
        queries,
        "query_id",
        hash_bucket(num_blocks, "query_id"),
        explode_buckets(num_shards),
    )
    tiled_movies = assign_tiles(
        movies,
        "movie_id",
        explode_buckets(num_blocks),
        hash_bucket(num_shards, "movie_id"),
    )
    return Tiles(tiled_queries, tiled_movies, num_partitions)
