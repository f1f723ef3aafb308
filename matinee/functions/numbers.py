"""Strict numeric parsing. A plain cast also accepts 'NaN', '1d' or '0x1p3'."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matinee.functions.text import WHITESPACE

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, returning null if invalid."""
    return _extract_trimmed(text, _INTEGER).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null if invalid."""
    number = _extract_trimmed(text, _DECIMAL).try_cast("double")
    return when(is_finite(number), number)


def parse_whole_part(text: Column) -> Column:
    """Parse the integer part of a decimal number, returning null if invalid or over 64 bits.

    Casts through a decimal type because a double cannot represent every 64-bit id.
    """
    digits = regexp_replace(_extract_trimmed(text, _DECIMAL), r"\.[0-9]*\z", ".0")
    integer_part = digits.try_cast("decimal(38,19)").try_cast("bigint")
    return (
        when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
        .when(F.abs(digits.try_cast("double")) < 1, 0)
        .otherwise(integer_part)
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return regexp_extract(text, rf"\A[{WHITESPACE}]*({pattern})[{WHITESPACE}]*\z", 1)
