"""NumPy helpers for processing batches of vectors as matrices in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SCORES_PER_CHUNK = 2**20
_NUMBERS_PER_SLAB = 2**19

# Cosine scores are rounded so that vectors with the same direction tie regardless of magnitude.
SCORE_DECIMALS = 12


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each. All must have the given dimension."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dimension)


def to_permuted_matrix(
    vectors: pa.ChunkedArray, dimension: int, order: np.ndarray
) -> np.ndarray:
    """Return `to_matrix(vectors, dimension)[order]` for a permutation, without a second copy."""
    matrix = np.empty((len(vectors), dimension))
    inverse_order = np.argsort(order)
    for batch in batch_slices(len(vectors), dimension):
        matrix[inverse_order[batch]] = to_matrix(vectors[batch], dimension)
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray, in_place: bool = False) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    normalized = (
        matrix if in_place else np.empty(matrix.shape, np.result_type(matrix, 1.0))
    )
    for batch in batch_slices(*matrix.shape):
        max_abs = np.abs(matrix[batch]).max(axis=1, keepdims=True)
        scaled = matrix[batch] / np.where(max_abs > 0, max_abs, 1)
        normalized[batch] = scaled / np.maximum(
            np.linalg.norm(scaled, axis=1, keepdims=True), 1
        )
    return normalized


def batch_slices(rows: int, width: int) -> Iterator[slice]:
    """Yield row slices of a few megabytes each, to bound the size of temporary copies."""
    batch_size = _rows_per_batch(width)
    return (slice(start, start + batch_size) for start in range(0, rows, batch_size))


def rebatch_tables(tables: Iterable[pa.Table], width: int) -> Iterator[pa.Table]:
    """Rebatch a stream of tables as `batch_slices` would slice their concatenation."""
    batch_size, buffer = _rows_per_batch(width), None
    for table in tables:
        buffer = pa.concat_tables([buffer, table]) if buffer else table
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def _rows_per_batch(width: int) -> int:
    return max(_NUMBERS_PER_SLAB // max(width, 16), 1)


def score_chunk_slices(rows: int, columns: int) -> Iterator[slice]:
    """Yield row slices that limit the size of a score matrix with `columns` columns."""
    chunk_size = max(128, _SCORES_PER_CHUNK // max(columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def top_k_cosine(
    queries: np.ndarray, items: np.ndarray, item_ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and cosine similarities of the top `count` items for each query.

    Ties are broken by lowest id. A float32 matrix product prunes most items, using a margin wider
    than its rounding error, and the remaining candidates are rescored in float64.
    """
    queries, items = normalize_rows(queries), normalize_rows(items)
    eligible_idx = limit_duplicate_vectors(items, np.argsort(item_ids), count)
    items, count = items[eligible_idx], min(count, len(eligible_idx))
    top_idx = np.empty((len(queries), count), dtype=np.int64)
    scores = np.empty((len(queries), count))
    for chunk, query_idx, item_idx in _candidate_pairs(queries, items, count):
        query_chunk = queries[chunk]
        exact_scores = np.concatenate(
            [
                np.einsum(
                    "ij,ij->i", query_chunk[query_idx[pairs]], items[item_idx[pairs]]
                )
                for pairs in score_chunk_slices(len(query_idx), items.shape[1])
            ]
        ).round(SCORE_DECIMALS)
        offsets = np.searchsorted(query_idx, np.arange(len(query_chunk)))
        top_pairs = np.lexsort((item_idx, -exact_scores, query_idx))[
            offsets[:, None] + np.arange(count)
        ]
        top_idx[chunk], scores[chunk] = (
            eligible_idx[item_idx[top_pairs]],
            exact_scores[top_pairs] + 0.0,
        )
    return top_idx, scores


def _candidate_pairs(
    queries: np.ndarray, items: np.ndarray, count: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield, per query chunk, the (query, item) index pairs that may rank in the top `count`.

    Items are assigned to groups round-robin. At least `count` items score at or above the
    `count`-th highest group maximum, so only groups that reach that threshold need to be scanned.
    """
    queries = queries.astype(np.float32)
    items = items.astype(np.float32)
    margin = (items.shape[1] + 2) * np.finfo(np.float32).eps
    num_groups = min(len(items), 64 * count)
    padded_size = -(-len(items) // num_groups) * num_groups
    buffer = None
    for chunk in score_chunk_slices(len(queries), len(items)):
        query_chunk = queries[chunk]
        if buffer is None:
            buffer = np.full((len(query_chunk), padded_size), -np.inf, dtype=np.float32)
        approx_scores = buffer[: len(query_chunk)]
        np.matmul(query_chunk, items.T, out=approx_scores[:, : len(items)])
        # All items tie for a zero query vector, so keep only the first `count`.
        approx_scores[~query_chunk.any(axis=1), count:] = -np.inf
        grouped_scores = approx_scores.reshape(len(query_chunk), -1, num_groups)
        group_max = grouped_scores.max(axis=1)
        threshold = np.partition(group_max, -count, axis=1)[:, [-count]] - margin
        query_idx, group_idx = np.nonzero(group_max >= threshold)
        pair_idx, member_idx = np.nonzero(
            grouped_scores[query_idx, :, group_idx] >= threshold[query_idx]
        )
        yield chunk, query_idx[pair_idx], member_idx * num_groups + group_idx[pair_idx]


def limit_duplicate_vectors(
    items: np.ndarray, order: np.ndarray, count: int
) -> np.ndarray:
    """Filter `order` to the first `count` copies of each vector; later ones miss the top k."""
    row_bytes = (
        np.ascontiguousarray(items).view(f"V{items.shape[1] * items.itemsize}").ravel()
    )
    sorted_idx = np.argsort(row_bytes, kind="stable")
    is_group_start = np.ones(len(items), dtype=bool)
    for batch in batch_slices(len(items) - 1, items.shape[1]):
        is_group_start[1:][batch] = (
            row_bytes[sorted_idx[1:][batch]] != row_bytes[sorted_idx[:-1][batch]]
        )
    group_ids = np.empty(len(items), dtype=np.int64)
    group_ids[sorted_idx] = is_group_start.cumsum()
    group_order = np.argsort(group_ids[order], kind="stable")
    sorted_groups = group_ids[order][group_order]
    excess_idx = group_order[count:][
        sorted_groups[count:] == sorted_groups[: max(len(sorted_groups) - count, 0)]
    ]
    return np.delete(order, excess_idx)
