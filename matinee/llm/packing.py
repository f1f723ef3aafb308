"""Best-fit bin packing of pieces into fixed-capacity sequences, in bulk-synchronous passes."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from matinee.errors import InputError
from matinee.llm.columns import large_literal, pack_rows, unpack_rows
from matinee.operators.ordering import with_position
from matinee.sources.scratch import materialize, materialize_with_metrics


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a contiguous, zero-based `offset` in it.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns are carried through every sort,
    so omit the token ids and let `assemble_sequences` join them back. Raises `InputError` if a
    length is null or not between 1 and `capacity`. Ties are broken by `doc_id` and `piece`, and
    duplicate rows are placed separately. Empty input returns an empty result.

    Every piece longer than half the capacity starts a sequence. Until all are placed, each pass

    1. opens the minimum number of sequences the pending pieces need beyond the existing gaps;
    2. range-partitions and sorts the gaps and pending pieces together by descending size;
    3. scans that order, assigning each piece the smallest gap that fits and has not been taken by
       a higher-priority piece;
    4. subtracts the assigned lengths from the gaps.

    Only counts per size are collected to the driver. Rows of equal size can span range partitions.
    """
    packed_rows, metrics = materialize_with_metrics(
        pack_rows(
            pieces, order=-col("length"), doc_id=col("doc_id"), piece=col("piece")
        ),
        invalid=count_if(~coalesce(col("order").between(-capacity, -1), lit(False))),
        long=count_if(col("order") < -(capacity // 2)),
    )
    if metrics["invalid"]:
        raise InputError(
            f"{metrics['invalid']} pieces have no length between 1 and {capacity}"
        )
    ranked, _ = with_position(packed_rows, ["order", "doc_id", "piece"], "rank")
    ranked = ranked.select("row", "rank", (-col("order")).cast("int").alias("size"))

    size = col("size")
    pending = ranked.filter(size <= capacity // 2)
    placed = [
        ranked.filter(size > capacity // 2).withColumn("sequence_id", col("rank"))
    ]
    gaps = placed[0].select("sequence_id", (capacity - size).alias("size"))
    n_sequences = metrics["long"]
    while True:
        piece_counts, gap_counts = _count_by_size(pending, gaps, capacity)
        if not piece_counts.any():
            break
        first_new_id = n_sequences
        n_sequences = n_sequences + _min_additional_sequences(piece_counts, gap_counts)
        gaps = gaps.union(
            pieces.sparkSession.range(first_new_id, n_sequences).select(
                "id", lit(capacity)
            )
        )
        gap_counts[capacity] += n_sequences - first_new_id
        assignments = materialize(
            _assign_best_fit(pending, gaps, piece_counts, gap_counts)
        )
        pending = assignments.filter(col("sequence_id").isNull()).drop("sequence_id")
        placed.append(assignments.filter(col("sequence_id").isNotNull()))
        gap_deltas = gaps.union(placed[-1].select("sequence_id", -size))
        remaining_gaps = gap_deltas.groupBy("sequence_id").agg(
            F.sum(size).cast("int").alias("size")
        )
        gaps = materialize(
            remaining_gaps.filter(size >= int(np.flatnonzero(piece_counts)[0]))
        )

    end_offset = F.sum(size).over(Window.partitionBy("sequence_id").orderBy("rank"))
    placements = reduce(DataFrame.unionByName, placed).withColumn(
        "offset", end_offset - size
    )
    return unpack_rows(placements, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(placements: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`.

    Pieces are ordered by offset. `placements` is the output of `pack_pieces`, and `pieces` holds
    the `ids` for each `doc_id` and `piece`.
    """
    join_keys = ["doc_id", "piece"]
    placed = placements.select(*join_keys, "sequence_id", "offset")
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placed.join(pieces.select(*join_keys, "ids"), join_keys)
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_best_fit(
    pending: DataFrame,
    gaps: DataFrame,
    piece_counts: np.ndarray,
    gap_counts: np.ndarray,
) -> DataFrame:
    """Return the pending pieces with the `sequence_id` assigned in this pass, or null if none.

    A sequential scan by descending size would push each slot onto a stack and pop the top one, the
    smallest that fits, for each piece. The stack height at a row is the number of preceding slots
    minus preceding pieces, which can be derived from its position. Each piece therefore takes the
    preceding slot at the same height, and all heights can be processed in parallel. Each height
    partition holds at most one slot and one piece of each size.
    """
    size, position = col("size"), col("position")
    slots_per_gap = _slots_per_gap(piece_counts, gap_counts)
    slot_sizes = np.arange(len(slots_per_gap)) // np.maximum(slots_per_gap, 1)
    slot_counts = np.zeros_like(gap_counts)
    np.add.at(slot_counts, slot_sizes, gap_counts * slots_per_gap)
    slot_array = array_repeat(
        _lookup_by_size(slot_sizes).cast("int"),
        _lookup_by_size(slots_per_gap).cast("int"),
    )
    slots = gaps.select("sequence_id", explode(slot_array).alias("size"))

    # Slots have a null rank, so they sort before pieces of the same size.
    merged = pending.unionByName(slots, allowMissingColumns=True).withColumn(
        "order", -size
    )
    ordered, _ = with_position(merged, ["order", "rank", "sequence_id"], "position")
    is_piece = col("rank").isNotNull()
    slots_before = _lookup_by_size(_suffix_sums(slot_counts))
    pieces_before = _lookup_by_size(_suffix_sums(piece_counts) - piece_counts)
    height = when(is_piece, 2 * slots_before - position)
    height = height.otherwise(position - 2 * pieces_before + 1)
    best_fit_id = lag("sequence_id").over(
        Window.partitionBy("height").orderBy(position)
    )
    assignments = ordered.withColumn("height", height).withColumn(
        "sequence_id", best_fit_id
    )
    return assignments.filter(is_piece).select(*pending.columns, "sequence_id")


def _count_by_size(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    combined = pending.select(lit(0).alias("kind"), "size").union(
        gaps.select(lit(1), "size")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in combined.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, the pieces at least that long must fit both by token count and by piece count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    piece_sizes = np.flatnonzero(piece_counts)
    excess_tokens = _suffix_sums((piece_counts - gap_counts) * sizes)[piece_sizes]
    gaps_at_least = _suffix_sums(gap_counts)
    excess_pieces = _suffix_sums(piece_counts)[piece_sizes] - [
        gaps_at_least[size::size].sum() for size in piece_sizes
    ]
    return -int(
        min(
            0,
            (-excess_tokens // capacity).min(),
            (-excess_pieces // (capacity // piece_sizes)).min(),
        )
    )


def _slots_per_gap(piece_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return the number of equal slots to split a gap into, indexed by gap size.

    Splitting reduces the passes needed for short pieces. A gap gets as many slots as it can hold
    of the longest piece not covered by larger gaps. The total number of slots never exceeds the
    number of pieces plus gaps.
    """
    n_slots = np.ones_like(gap_counts)
    cumulative_counts = np.cumsum(piece_counts)
    n_unassigned = cumulative_counts[-1]
    for gap_size in np.flatnonzero(gap_counts)[::-1]:
        n_unassigned = min(n_unassigned, cumulative_counts[gap_size])
        if n_unassigned > 0:
            max_piece_size = np.searchsorted(cumulative_counts, n_unassigned)
            n_slots[gap_size] = min(
                gap_size // max_piece_size, -(-n_unassigned // gap_counts[gap_size])
            )
            n_unassigned -= n_slots[gap_size] * gap_counts[gap_size]
    return np.where(cumulative_counts > 0, n_slots, 0)


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _lookup_by_size(values: np.ndarray) -> Column:
    return large_literal(values.tolist(), "array<bigint>")[col("size")]
