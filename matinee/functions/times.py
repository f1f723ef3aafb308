"""Strict timestamp parsing and time helpers, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

from matinee.functions.binding import let
from matinee.functions.text import full_match_or_null, strip

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_MAX_EPOCH_SECONDS = 253_402_300_799
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_TIME = rf"(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.\d+)?"
_ZONE = f"(?:Z|[+-]{_HOUR_MINUTE})"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null if out of range (past year 9999)."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds))


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of_period(timestamp: Column, seconds: int, ahead: int = 0) -> Column:
    """Truncate `timestamp` to a UTC period of length `seconds`, then add `ahead` periods."""
    return timestamp_seconds(
        (floor(unix_seconds(timestamp) / seconds) + ahead) * seconds
    )


def format_snapshot_name(timestamp: Column) -> Column:
    """Format `timestamp` as YYYY-MM-DD-hh-mm in UTC."""
    minutes = floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / 60)
    time_suffix = format_string("-%02d-%02d", floor(minutes / 60), minutes % 60)
    return concat(utc_day(timestamp).cast("string"), time_suffix)


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an optional offset (default UTC); null if invalid."""

    def to_timestamp(valid_text: Column) -> Column:
        local_time = _to_utc_timestamp(regexp_extract(valid_text, _LOCAL_TIME, 0))
        sign = substring(valid_text, -6, 1)
        hours, minutes = (
            substring(valid_text, start, 2).try_cast("int") for start in (-5, -2)
        )
        offset = make_dt_interval(lit(0), hours, minutes)
        signed_offset = when(sign == "+", offset).when(sign == "-", -offset)
        return local_time - signed_offset.otherwise(make_dt_interval())

    return let(full_match_or_null(strip(text), f"{_LOCAL_TIME}{_ZONE}?"), to_timestamp)


def parse_export_name(name: Column) -> Column:
    """Parse an export name (YYYYMMDDhhmmss or YYMMDDhhmmss) as a timestamp; null if invalid."""
    return _parse_timestamp_name(
        name, r"(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"
    )


def parse_snapshot_name(name: Column) -> Column:
    """Parse a snapshot name ([YY]YY-MM-DD-hh-mm) as a timestamp; null if invalid."""
    return _parse_timestamp_name(
        name, r"-(\d\d)-(\d\d)-(\d\d)-(\d\d)", "$1-$2-$3T$4:$5:00"
    )


def _parse_timestamp_name(
    name: Column, suffix_pattern: str, iso_template: str
) -> Column:
    pattern = rf"((?!0000)\d{{4}}){suffix_pattern}"
    full_name = coalesce(
        full_match_or_null(name, pattern),
        full_match_or_null(concat(lit("20"), name), pattern),
    )
    return _to_utc_timestamp(regexp_replace(full_name, pattern, iso_template))


def _to_utc_timestamp(local_time: Column) -> Column:
    return concat(local_time, lit("Z")).try_cast("timestamp")
