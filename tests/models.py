"""Row-by-row Python reference implementations of the rules that SQL cannot express."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal

from matinee.schemas import METADATA_COLUMNS

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", re.ASCII
)
REQUIRED_FIELDS = {
    "auth": ("user_id", "session_id", "event_time", "event_type"),
    "watch": (
        "user_id",
        "session_id",
        "event_time",
        "movie_id",
        "watch_duration_seconds",
    ),
}


def compute_soft_label(user, movie, rating) -> tuple[float, float]:
    """Return the jittered rating and its soft label."""
    digest = hashlib.blake2b(f"{user}:{movie}".encode(), digest_size=8).hexdigest()
    jittered = min(max(rating + 0.2 * int(digest, 16) / (2**64 - 1) - 0.1, 0.5), 5.0)
    return jittered, 1 / (1 + math.exp(-5 * ((jittered - 0.5) / 4.5 - 0.5)))


def assign_split_names(count: int) -> list[str]:
    val_start = int(count * 0.7)
    test_start = int(count * (0.7 + 0.1))
    return [
        "train" if i < val_start else "val" if i < test_start else "test"
        for i in range(count)
    ]


def parse_rating_records(file_name: str, text: str) -> list[tuple]:
    header, *lines = _parse_csv_lines(text)
    columns = [h.strip().lower() for h in header]
    required_columns = ("userid", "movieid", "rating", "timestamp")
    rows = []
    for row_number, line in enumerate(
        lines if set(required_columns) <= set(columns) else [], start=1
    ):
        user, movie, rating, timestamp = (
            _parse_decimal(_get_cell(line, columns, name)) for name in required_columns
        )
        values = (
            _to_bigint(user),
            _to_bigint(movie),
            None if rating is None else float(rating),
            _to_bigint(timestamp),
        )
        if None in values:
            status = "null_value"
        else:
            status = "kept" if 0.5 <= values[2] <= 5 and values[3] > 0 else "invalid"
        rows.append((file_name, row_number, *values, status))
    return rows


def parse_metadata_records(file_name: str, text: str) -> list[tuple]:
    header, *lines = _parse_csv_lines(text)
    return [
        (file_name, row_number, _parse_integer(_get_cell(line, header, "id")))
        + tuple(_get_cell(line, header, column) or None for column in METADATA_COLUMNS)
        for row_number, line in enumerate(lines if "id" in header else [], start=1)
    ]


def validate_request(body: str | None) -> tuple[str, list[dict]]:
    """Return the request's status and its typed events, with invalid fields set to None."""
    try:
        payload = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "empty", []
    if not isinstance(payload, dict):
        return "rejected", []
    events, is_well_formed = [], True
    for log_name, key in (("auth", "auth_events"), ("watch", "user_events")):
        items = [] if payload.get(key) is None else payload[key]
        for item in items if isinstance(items, list) else [None]:
            if isinstance(item, dict):
                events.append(_parse_event(log_name, item))
            else:
                is_well_formed = False
    if not is_well_formed or any(find_invalid_fields(event) for event in events):
        return "rejected", events
    return "accepted" if events else "empty", events


def find_invalid_fields(event: dict) -> list[str]:
    return [name for name in REQUIRED_FIELDS[event["log_name"]] if event[name] is None]


def get_accepted_events(requests: dict[int, str | None]) -> list[dict]:
    validated = (
        (request_id, *validate_request(body))
        for request_id, body in sorted(requests.items())
    )
    return [
        {"request_id": request_id, "event_position": position, **event}
        for request_id, status, events in validated
        if status == "accepted"
        for position, event in enumerate(events, start=1)
    ]


def audit(requests: dict[int, str | None]) -> list[tuple]:
    validated = (
        (request_id, *validate_request(body)) for request_id, body in requests.items()
    )
    return [
        (i, status, *_count_events_by_log(events, status == "accepted"))
        for i, status, events in validated
    ]


def transactions(requests: dict[int, str | None], known_owners=()) -> list[tuple]:
    session_owners, rows = dict(known_owners), []
    for request_id, body in sorted(requests.items()):
        (outcome, events), failed_position = validate_request(body), None
        if outcome == "accepted":
            outcome, pending_owners = "committed", {}
            for position, event in enumerate(events, start=1):
                session = event["session_id"]
                user = event["user_id"]
                owner = session_owners.get(session, pending_owners.get(session))
                if event["event_type"] == "logout":
                    outcome = "unknown_session" if owner is None else outcome
                elif owner in (None, user):
                    pending_owners[session] = user
                else:
                    outcome = "session_conflict"
                if outcome != "committed":
                    failed_position = position
                    break
            else:
                session_owners.update(pending_owners)
        rows.append(
            (
                request_id,
                outcome,
                failed_position,
                *_count_events_by_log(events, outcome == "committed"),
            )
        )
    return rows


def constraint_report(requests: dict[int, str | None]) -> list[tuple]:
    events = [
        (request_id, e)
        for request_id, body in requests.items()
        for e in validate_request(body)[1]
    ]
    known_sessions = {
        e["session_id"] for _, e in events if e["event_type"] in ("login", "finish")
    } | {None}

    def violates_rule(event: dict, rule: str) -> bool:
        if rule == "known_session":
            return (
                event["event_type"] == "logout"
                and event["session_id"] not in known_sessions
            )
        return rule in find_invalid_fields(event)

    rows = []
    for log_name, rules in {
        **REQUIRED_FIELDS,
        "auth": (*REQUIRED_FIELDS["auth"], "known_session"),
    }.items():
        log_events = [
            (request_id, e) for request_id, e in events if e["log_name"] == log_name
        ]
        for rule in rules:
            violating_ids = [
                request_id
                for request_id, event in log_events
                if violates_rule(event, rule)
            ]
            rows.append(
                (
                    log_name,
                    rule,
                    len(log_events),
                    len(violating_ids),
                    len(set(violating_ids)),
                )
            )
    return rows


def _count_events_by_log(events: list[dict], is_written: bool) -> list[int]:
    return [
        is_written * sum(event["log_name"] == log_name for event in events)
        for log_name in REQUIRED_FIELDS
    ]


def _parse_event(log_name: str, raw_event: dict) -> dict:
    session, event_type, metadata = (
        raw_event.get(k) for k in ("session_id", "event_type", "metadata_json")
    )
    seconds = _parse_decimal(str(raw_event.get("watch_duration_seconds")))
    is_watch = log_name == "watch"
    has_valid_duration = is_watch and seconds is not None and seconds >= 0
    return {
        "log_name": log_name,
        "user_id": _parse_integer(str(raw_event.get("user_id"))),
        "session_id": session if isinstance(session, str) else None,
        "event_type": (
            "finish"
            if is_watch
            else event_type if event_type in ("login", "logout") else None
        ),
        "event_time": _time(str(raw_event.get("event_time")).strip()),
        "movie_id": (
            _parse_integer(str(raw_event.get("movie_id"))) if is_watch else None
        ),
        "watch_duration_seconds": float(seconds) if has_valid_duration else None,
        "metadata_json": None if is_watch else {} if metadata is None else metadata,
    }


def _time(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(
            text if TIMESTAMP_PATTERN.fullmatch(text) else ""
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_csv_lines(text: str) -> list[list[str]]:
    csv.field_size_limit(2**30)
    lines = csv.reader(io.StringIO(text.lstrip("\N{BYTE ORDER MARK}"), newline=""))
    return list(filter(None, lines)) or [[]]


def _get_cell(line: list[str], header: list[str], name: str) -> str:
    return line[header.index(name)] if name in header[: len(line)] else ""


def _parse_decimal(text: str) -> Decimal | None:
    text = text.strip()
    return (
        Decimal(text)
        if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def _to_bigint(number: Decimal | int | None) -> int | None:
    return (
        int(number) if number is not None and -(2**63) <= int(number) < 2**63 else None
    )


def _parse_integer(text: str) -> int | None:
    return _to_bigint(int(text)) if re.fullmatch("[+-]?[0-9]+", text.strip()) else None
