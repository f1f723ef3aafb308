"""Expressions for dense vectors stored as numeric arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lit,
    log10,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

from matinee.functions.binding import let, evaluate_once
from matinee.functions.numbers import is_finite
from matinee.functions.text import full_match_or_null

# Maximum number of components to unroll in one expression. Beyond this, the generated code is too
# large for the JVM to optimize.
COMPILED_WIDTH = 32

_FLAT_JSON_ARRAY = r"\s*+\[[^\]]++\]\s*+"


def parse_vector_column(df: DataFrame, column: str) -> DataFrame:
    """Convert an array or JSON string column to `array<double>`. Invalid vectors become null."""
    vector = col(column)
    if isinstance(df.schema[column].dataType, StringType):
        parsed = evaluate_once(
            from_json(full_match_or_null(vector, _FLAT_JSON_ARRAY), "array<double>")
        )
    else:
        parsed = vector.cast("array<double>")
    return df.withColumn(column, parsed).withColumn(
        column, when(is_valid_vector(vector), vector)
    )


def is_valid_vector(vector: Column) -> Column:
    """Return true only if the vector is non-empty and contains only finite numbers."""
    # `array_contains` returns null instead of false if the array contains a null.
    return is_finite(_max_abs(vector)) & ~array_contains(vector, math.inf)


def is_zero(vector: Column) -> Column:
    return _max_abs(vector) == 0


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the dimensions differ."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def cosine(left: str, right: str, dimension: int | None = None) -> Column:
    """Return the cosine similarity of two columns; null for null, zero or different-sized vectors.

    `dimension` is the expected vector size and only affects performance: Spark interprets
    lambdas, so for small dimensions the sums are unrolled to use code generation. Vectors whose
    squares would overflow or underflow are rescaled first.
    """
    x, y = col(left), col(right)
    if dimension and dimension <= COMPILED_WIDTH:
        xy, xx, yy = (
            expr(
                " + ".join(
                    f"get({a}, {i}) * double(get({b}, {i}))" for i in range(dimension)
                )
            )
            for a, b in ((left, right), (left, left), (right, right))
        )
        has_expected_size = (size(x) == dimension) & (size(y) == dimension)
        fast_path = when(has_expected_size, _safe_cosine(xy, sqrt(xx), sqrt(yy)))
    else:
        fast_path = let(
            array(norm(x), norm(y)),
            lambda norms: _safe_cosine(dot(x, y), norms[0], norms[1]),
        )
    return coalesce(
        fast_path, when(~is_zero(x) & ~is_zero(y), dot(unit_length(x), unit_length(y)))
    )


def unit_length(vector: Column) -> Column:
    """L2-normalize a vector. A zero vector stays zero.

    Dividing by the largest absolute component first prevents overflow and underflow when squaring.
    """
    scaled = let(vector, lambda v: _divide_vector(v, _max_abs(v)))
    return let(scaled, lambda v: _divide_vector(v, norm(v)))


def _safe_cosine(dot_product: Column, left_norm: Column, right_norm: Column) -> Column:
    """Divide the dot product by both norms; null if either is 0 or risks overflow or underflow."""
    log_magnitude = F.abs(log10(left_norm)) + F.abs(log10(right_norm))
    return when(log_magnitude < 140, try_divide(dot_product, left_norm * right_norm))


def _max_abs(vector: Column) -> Column:
    return greatest(array_max(vector), -array_min(vector))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(
        divisor,
        lambda d: when(d > 0, transform(vector, lambda x: x / d)).otherwise(vector),
    )
