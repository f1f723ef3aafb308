"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matinee.llm.words import GOLDEN_RATIO, hash_words, mix64

_LOW_32_MASK = np.uint64(2**32 - 1)
_HALF_BITS = np.uint64(32)
_MATRIX_COLUMNS = 4096
# Exceeds the float32 rounding error accumulated over `_MATRIX_COLUMNS` additions.
_ROUNDING_MARGIN = 1e-3


class Shingles(NamedTuple):
    """The sorted hashes of a text's distinct shingles, with their occurrence counts as weights."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(texts: list[bytes], shingle_size: int) -> list[Shingles]:
    """Return the shingles of each text. A text under `shingle_size` words is padded to one."""
    # The byte 0xFF never occurs in valid UTF-8, so the padding cannot collide with a real word.
    padded = [
        text + b" \xff" * (shingle_size - len(text.split(None, shingle_size)))
        for text in texts
    ]
    words = hash_words(padded)
    hashes_by_text = np.split(
        words.grams(shingle_size).hashes,
        np.cumsum(words.counts - shingle_size + 1)[:-1],
    )
    return [
        Shingles(*np.unique(hashes, return_counts=True)) for hashes in hashes_by_text
    ]


def compute_signatures(shingle_sets: list[Shingles], n_slots: int) -> np.ndarray:
    """Return one ProbMinHash signature of `n_slots` bytes per text.

    Two signatures match in a slot with probability about equal to the texts' similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Every arrival
    is assigned to a random slot, which stores a hash byte of the earliest shingle. A shingle is
    pruned once its arrival time passes the maximum over its text's slots, since it can no longer
    update any. A text therefore costs about one draw per shingle plus `n_slots * ln(n_slots)`,
    rather than their product.
    """
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    weights = np.concatenate([shingles.weights for shingles in shingle_sets])
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    last_times = np.zeros(len(hashes))
    min_times = np.full(len(shingle_sets) * n_slots, np.inf)
    signatures = np.zeros(len(shingle_sets) * n_slots, np.uint8)
    n_draws = 0
    while len(hashes):
        draw_ids = np.arange(n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64)
        random_bits = mix64(hashes + draw_ids[:, None] * GOLDEN_RATIO)
        intervals = (
            -np.log(((random_bits >> _HALF_BITS).view(np.int64) + 0.5) * 2.0**-32)
            / weights
        )
        arrival_times = last_times + intervals.cumsum(axis=0)
        slot_indices = (
            (random_bits & _LOW_32_MASK) * np.uint64(n_slots) >> _HALF_BITS
        ).view(np.int64)
        flat_indices = (text_indices * n_slots + slot_indices).ravel()
        np.minimum.at(min_times, flat_indices, arrival_times.ravel())
        new_minima = np.flatnonzero(arrival_times.ravel() == min_times[flat_indices])
        signatures[flat_indices[new_minima]] = _slot_hash_byte(
            hashes[new_minima % len(hashes)], flat_indices[new_minima] % n_slots
        )

        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = arrival_times[-1, active]
        n_draws = n_draws + len(draw_ids)
    return signatures.reshape(-1, n_slots)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / (the sum over all j of max(x_j / x_i, y_j / y_i)),
    which equals the ordinary Jaccard index when no shingle repeats. With the shared shingles sorted
    by x / y, the maximum is the y term up to i and the x term after it, so every inner sum can be
    computed from cumulative sums.
    """
    right_indices = np.searchsorted(right.hashes, left.hashes) % len(right.hashes)
    is_shared = right.hashes[right_indices] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sums = left.weights.sum() - x.cumsum()
    y_prefix_sums = right.weights.sum() - y.sum() + y.cumsum()
    return round(float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y))), 12)


def similarity_bounds(
    shingle_sets: list[Shingles], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Return pairwise similarity upper bounds between the texts in `left_mask` and `right_mask`.

    If the shared shingles make up fractions a and b of two texts' weight, their similarity is at
    most ab / (a + b - ab), with equality when no shingle repeats. Two matrix products give a and b.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    fractions = np.concatenate(
        [shingles.weights / shingles.weights.sum() for shingles in shingle_sets]
    )
    _, columns = np.unique(
        np.concatenate([shingles.hashes for shingles in shingle_sets]),
        return_inverse=True,
    )
    is_shared = np.bincount(columns) > 1
    for mask in (left_mask, right_mask):
        is_shared &= np.bincount(columns, mask[text_indices]) > 0
    in_shared_column = is_shared[columns]
    text_indices = text_indices[in_shared_column]
    fractions = fractions[in_shared_column]
    chunk_ids, columns = np.divmod(
        is_shared.cumsum()[columns[in_shared_column]] - 1, _MATRIX_COLUMNS
    )

    a, b = np.zeros((2, left_mask.sum(), right_mask.sum()))
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        weights = np.zeros((len(shingle_sets), columns[in_chunk].max() + 1), np.float32)
        weights[text_indices[in_chunk], columns[in_chunk]] = fractions[in_chunk]
        a += weights[left_mask] @ np.sign(weights[right_mask]).T
        b += np.sign(weights[left_mask]) @ weights[right_mask].T
    return a * b / np.maximum(a + b - a * b, 1e-12) + _ROUNDING_MARGIN


def _slot_hash_byte(hashes: np.ndarray, slot_indices: np.ndarray) -> np.ndarray:
    """Hash each shingle to one byte, salted by slot so that collisions are independent."""
    return mix64(hashes ^ slot_indices.astype(np.uint64)).astype(np.uint8)
