"""Helpers that avoid re-evaluating an expensive expression that is referenced several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions across lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so that the optimizer does not inline it into downstream filters."""
    return explode(array(value))
