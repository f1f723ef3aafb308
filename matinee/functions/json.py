"""Expressions for parsing JSON with an unknown schema into Spark's variant type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from matinee.functions.binding import let

_QUOTED_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# A variant stores numbers with an exponent or more than 38 digits as doubles, losing precision.
_INEXACT_NUMBER = (
    r"-?(?=[\d.]{39}|[\d.]++[eE])(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
)
_PYTHON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}


def parse_json(text: Column, single_quotes: bool = False) -> Column:
    """Parse `text` as exactly one JSON value, returning null if it is invalid.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash as a sentinel, and is accepted only if the
    sentinel is parsed as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    options = {
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
    }
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return let(
        from_json(wrapped, "variant", options),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def parse_literal(text: Column) -> Column:
    """Parse like `parse_json`, but also accept single quotes, None, True and False."""
    normalized, has_constant = text, lit(False)
    for python_literal, json_literal in _PYTHON_CONSTANTS.items():
        literal_pattern = (
            rf"""\G((?:{_QUOTED_STRING}|(?!{python_literal})[^"'])*+){python_literal}"""
        )
        normalized = regexp_replace(normalized, literal_pattern, f"$1{json_literal}")
        has_constant |= text.contains(python_literal)
    as_json = when(has_constant, normalized).otherwise(text)
    return let(as_json, lambda json_text: parse_json(json_text, single_quotes=True))


def is_missing_or_null(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_to_text(value: Column, *types: str) -> Column:
    """Cast a JSON value to unquoted text. If `types` are given, other types return null."""
    text = value.try_cast("string")
    return when(schema_of_variant(value).isin(*types), text) if types else text


def with_sorted_keys(text: Column) -> Column:
    """Sort the keys of every object in JSON text. Non-JSON text is returned unchanged."""
    return coalesce(
        get(extract_lossless_json(text, array), 0), to_json(parse_json(text)), text
    )


def extract_lossless_json(text: Column, selector: Callable[[Column], Column]) -> Column:
    """Return the values `selector` extracts from `text` as JSON strings, without rounding numbers.

    Returns null if `parse_json` would lose no precision, so ordinary text is parsed only once.
    Inexact numbers pass through the parser as strings, prefixed with the text's hash as a marker.
    """
    marker = xxhash64(text).cast("string")
    skip_pattern = rf"""(?:{_QUOTED_STRING}|(?!{_INEXACT_NUMBER})[^"'])*+"""
    number_pattern = rf"\G({skip_pattern})({_INEXACT_NUMBER})(?=\s*+(?:[,\]}}]|\z))"
    marked_text = regexp_replace(
        text, lit(number_pattern), format_string('$1"%s $2"', marker)
    )

    def restore_numbers(value: Column) -> Column:
        return regexp_replace(
            to_json(value), format_string('"%s ([^"]*)"', marker), "$1"
        )

    has_inexact = text.rlike(rf"(?:\A|[:,\[])\s*+{_INEXACT_NUMBER}")
    return when(
        has_inexact, transform(selector(parse_json(marked_text)), restore_numbers)
    )
