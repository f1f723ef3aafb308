"""Exceptions raised by the jobs, and helpers that validate input columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class InputError(ValueError):
    """An input is missing or invalid."""


class ResumeError(RuntimeError):
    """An interrupted run cannot be resumed because its input or parameters have changed."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `InputError` if any of `columns` are missing from `df`, listing all that are."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(f"{source} lacks the columns: {', '.join(missing)}")


def find_first_column(df: DataFrame, names: Sequence[str], source: str) -> str:
    """Return the first of `names` that is a column of `df`, or raise `InputError` if none is."""
    for name in names:
        if name in df.columns:
            return name
    raise InputError(f"{source} needs one of the columns: {', '.join(names)}")
