"""A homomorphic hash of a document's multiset of paragraphs, using built-in functions only.

Each paragraph is hashed to a vector, and a fingerprint is their lane-wise sum modulo 2^32
(Bellare and Micciancio, 1997). The hash is order-independent, and a paragraph is inserted or deleted
by adding or subtracting its vector. Vector components are small and zero-centered, so the sum is
also a random projection of the paragraph counts, which can estimate document similarity.
Fingerprints detect accidental changes; they are not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    expr,
    greatest,
    lit,
    lower,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    substring_index,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from matinee.functions.binding import let
from matinee.llm.corpus import sanitize_text

LANES = 128

_COMPONENT_BITS = 16


def fingerprint(text: Column | str, separator: str = "\n") -> Column:
    """Compute the fingerprint of a text as an array of `LANES` signed 32-bit integers.

    The text is split into paragraphs on the regex `separator`, and each is trimmed of whitespace.
    Blank paragraphs are ignored, so a null, empty or blank text yields all zeros. Duplicate
    paragraphs are each counted.
    """
    trimmed = transform(
        split(sanitize_text(text), separator),
        lambda part: btrim(part, lit(" \t\n\r\f\v")),
    )
    paragraphs = array_remove(trimmed, "")

    def sum_lane(digests: Column, lane: Column) -> Column:
        def add_component(acc: Column, digest: Column) -> Column:
            return acc + shiftright(xxhash64(lane, digest), 64 - _COMPONENT_BITS)

        return _wrap_to_int32(aggregate(digests, lit(0).cast("bigint"), add_component))

    return let(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        lambda digests: transform(
            _lane_indices(), lambda lane: sum_lane(digests, lane)
        ),
    )


def inserted(base: Column, delta: Column) -> Column:
    """Return the fingerprint `base` after adding the paragraphs whose fingerprint is `delta`."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") + b))


def deleted(base: Column, delta: Column) -> Column:
    """Return the fingerprint `base` after removing the paragraphs whose fingerprint is `delta`."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("bigint") - b))


def splice_fingerprint(
    base: Column, prefix: Column, old: Column, new: Column, suffix: Column
) -> Column:
    """Update `base`, the fingerprint of `prefix` + `old` + `suffix`, when `new` replaces `old`.

    Each line is a paragraph, and only the lines affected by the edit are hashed. The edit may start
    or end mid-line, and may split or join lines. Null text arguments are treated as empty.
    """
    line_prefix = substring_index(sanitize_text(prefix), "\n", -1)
    line_suffix = substring_index(sanitize_text(suffix), "\n", 1)
    removed, added = (
        fingerprint(concat(line_prefix, sanitize_text(part), line_suffix))
        for part in (old, new)
    )
    return inserted(deleted(base, removed), added)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Dice coefficient, from 0 to 1, of the paragraphs behind two fingerprints.

    Equal fingerprints score exactly 1. The standard error is at most 1 / sqrt(`LANES`).
    """

    def sum_over_lanes(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(
            left, right, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    squared_distance = sum_over_lanes(lambda a, b: (a - b) * (a - b))
    sum_of_squares = sum_over_lanes(lambda a, b: a * a + b * b)
    return greatest(1 - squared_distance / greatest(sum_of_squares, lit(1.0)), lit(0.0))


def fingerprint_to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a string of eight lowercase hex digits per lane."""
    hex_lanes = transform(lanes, lambda lane: F.right(F.hex(lane + lit(2**33)), lit(8)))
    return lower(array_join(hex_lanes, ""))


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each row's full text, regardless of ID. Empty input yields no rows."""
    return docs.withColumn(output_col, fingerprint(text_col))


def sum_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `fingerprint` per key. The result is independent of how paragraphs are split across rows.

    Two copies of a source match if their sums do. Uses partial aggregation, so hot keys are safe.
    """
    lane_sums = expr(
        f"array({', '.join(f'sum(fingerprint[{lane}])' for lane in range(LANES))})"
    )
    totals = df.groupBy(*keys).agg(lane_sums.alias("fingerprint"))
    lanes = transform(
        "fingerprint", lambda total: _wrap_to_int32(coalesce(total, lit(0)))
    )
    return totals.withColumn("fingerprint", lanes)


def apply_edits(fingerprints: DataFrame, edits: DataFrame) -> DataFrame:
    """Incrementally update the stored `fingerprint` per `doc_id` without reading the documents.

    Each edit has a `doc_id` and the nullable texts `inserted` and `deleted`. An unknown document is
    treated as initially empty. Rows with the same ID, including null, are summed into one.
    """
    delta = deleted(fingerprint("inserted"), fingerprint("deleted"))
    combined = fingerprints.select("doc_id", "fingerprint").union(
        edits.select("doc_id", delta)
    )
    return sum_fingerprints(combined, ["doc_id"])


def _lane_indices() -> Column:
    return sequence(lit(0), lit(LANES - 1))


def _wrap_to_int32(value: Column) -> Column:
    return shiftright(shiftleft(value, 32), 32).cast("int")
