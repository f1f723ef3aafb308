"""Inverted file (IVF) index of k-means cells for approximate nearest-neighbor movie search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from matinee.errors import InputError
from matinee.functions.matrices import score_chunk_slices, to_list_array, to_matrix
from matinee.functions.vectors import unit_length
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.sampling import sample_distinct
from matinee.operators.vector_sums import sum_over_partitions
from matinee.sources.scratch import materialize_with_metrics

# Convergence tolerances: default when cells are the final output, coarse when they only guide search.
DEFAULT_TOLERANCE = 0.009
COARSE_TOLERANCE = 0.05

# Every task holds all centroids in memory. This limit supports seven billion 384-dimensional vectors.
MAX_CENTROID_BYTES = 2**28


@dataclass(frozen=True)
class CellIndex:
    """A k-means index where row `i` of `centroids` and `sizes` corresponds to `cell_id` i.

    Each row of `members` has a `movie_id`, a unit-length `embedding`, its `cell_id` and its
    `squared_distance` to the centroid.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    members: DataFrame

    @classmethod
    def from_tables(cls, cells: DataFrame, members: DataFrame) -> CellIndex:
        """Load an index from its persisted `cells()` and `members` tables."""
        table = cells.toArrow().sort_by("cell_id")
        dimension = len(table["centroid"][0]) if len(table) else 1
        return cls(
            to_matrix(table["centroid"], dimension), table["size"].to_numpy(), members
        )

    def cells(self) -> DataFrame:
        columns = {
            "cell_id": np.arange(len(self.sizes), dtype=np.int32),
            "centroid": to_list_array(self.centroids),
            "size": self.sizes,
        }
        return self.members.sparkSession.createDataFrame(pa.table(columns))


def build_cells(
    movies: MovieVectors, tolerance: float = DEFAULT_TOLERANCE
) -> CellIndex:
    """Cluster n normalized movie embeddings into about sqrt(n) cells using k-means.

    Iterates until updating the centroids would reduce the sum of squared distances by a fraction
    of at most `tolerance`. Only the centroids are collected to the driver; raises `InputError` if
    they would exceed `MAX_CENTROID_BYTES`.
    """
    points, metrics = materialize_with_metrics(
        movies.rows.select(
            "movie_id", unit_length(col("embedding")).alias("embedding")
        ),
        rows=count("*"),
    )
    num_cells = math.ceil(math.sqrt(metrics["rows"]))
    if 8 * num_cells * movies.dimension > MAX_CENTROID_BYTES:
        raise InputError(
            f"{num_cells} centroids of {movies.dimension} components do not fit a task"
        )
    seeds = sample_distinct(
        points.select("embedding"), ["embedding"], num_cells, metrics["rows"]
    )
    centroids = to_matrix(seeds["embedding"], movies.dimension)
    while True:
        means, sizes, cost = _compute_cell_means(points, centroids)
        cost_reduction = sizes @ np.square(means - centroids).sum(axis=1)
        if cost_reduction <= tolerance * cost or cost < 1e-20 * sizes.sum():
            return CellIndex(centroids, sizes, _assign_cells(points, centroids))
        centroids = means


def _assign_cells(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["embedding"], centroids.shape[1])
            cell_ids, distances = _find_nearest_centroids(vectors, centroids)
            with_cell_ids = batch.append_column("cell_id", pa.array(cell_ids))
            yield with_cell_ids.append_column("squared_distance", pa.array(distances))

    return points.mapInArrow(
        assign_partition,
        "movie_id bigint, embedding array<double>, cell_id int, squared_distance double",
    )


def _compute_cell_means(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute cell means, cell sizes and total cost in one pass. Empty cells keep their centroid."""
    num_cells, dimension = centroids.shape

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((num_cells, dimension + 2))
        for batch in batches:
            vectors = to_matrix(batch["embedding"], dimension)
            cell_ids, distances = _find_nearest_centroids(vectors, centroids)
            np.add.at(
                sums,
                cell_ids,
                np.column_stack([vectors, np.ones(len(cell_ids)), distances]),
            )
        return sums

    totals = sum_over_partitions(
        points, aggregate_partition, (num_cells, dimension + 2)
    )
    sums = totals[:, :-2]
    sizes = totals[:, [-2]]
    costs = totals[:, -1]
    means = np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)
    return means, sizes.ravel().astype(np.int64), costs.sum()


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    cell_ids = np.empty(len(vectors), dtype=np.int32)
    for chunk in score_chunk_slices(len(vectors), len(centroids)):
        cell_ids[chunk] = (vectors[chunk] @ centroids.T - half_squared_norms).argmax(
            axis=1
        )
    return cell_ids, np.square(vectors - centroids[cell_ids]).sum(axis=1)
