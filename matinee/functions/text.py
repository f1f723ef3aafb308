"""Cleaning of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Unicode white space and the separators U+001C to U+001F, as the inside of a character class.
WHITESPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_MARKUP_TAG = r"<[^>]++>"
_PLAIN_CHARS = "!-;=-~"


def clean_text(text: Column) -> Column:
    """Text without markup tags and NUL, with single spaces and trimmed ends; null gives ''."""
    return _replace_runs_with_space(text, rf"(?:[{WHITESPACE}\x00]|{_MARKUP_TAG})++")


def collapse_whitespace(text: Column) -> Column:
    """Text with single spaces and trimmed ends; null gives ''."""
    return _replace_runs_with_space(text, f"[{WHITESPACE}]+")


def strip(text: Column) -> Column:
    """Text without white space of any kind at its ends; `trim` removes plain spaces only."""
    return regexp_extract(text, rf"(?s)\A[{WHITESPACE}]*+(.*[^{WHITESPACE}])", 1)


def full_match_or_null(text: Column, pattern: str) -> Column:
    """The text if all of it matches `pattern`, else null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def format_with_label(label: str, value: Column) -> Column:
    """'Label: value', or null for an empty value."""
    return when(value != "", concat(lit(f"{label}: "), value))


def _replace_runs_with_space(text: Column, run: str) -> Column:
    # Most positions hold a plain character or a lone space; the look-aheads pass those quickly.
    pattern = f"(?![{_PLAIN_CHARS}])(?! [{_PLAIN_CHARS}]){run}"
    return trim(regexp_replace(coalesce(text, lit("")), pattern, " "))
