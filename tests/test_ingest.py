"""Tests for request and transaction ingestion. All request bodies, valid or not, are synthetic."""

import json
import random

import pytest

from matinee.operators import ingest
from matinee.plans import events as jobs
from matinee.sources.keyed_table import KeyedTable
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    auth,
    body,
    failing_once,
    requests,
    sent,
    table,
    collect_sorted_tuples,
)

EDGE_CASE_BODIES = [
    None,
    " ",
    "null",
    "[]",
    '"text"',
    "{}",
    '{"auth_events": null, "user_events": []}',
    '{"auth_events": {}}',
    '{"auth_events": "[]"}',
    '{"user_events": false}',
    '{"auth_events": [null]}',
    '{"user_events": [[]]}',
    body(sent("login")) + " trailing",
    body(sent("login"))[:-3],
    body(sent("login")).replace('"', "'"),
    body(sent("login")).replace('"user_id": 1', '"user_id": "x", "user_id": 2'),
    body(sent("login")).replace("user_id", "USER_ID"),
    json.dumps({"auth_events": [json.dumps(sent("login"))]}),
    json.dumps({"auth_events": 5, "user_events": [sent("watch", session="half")]}),
    body(sent("logout", session="half"), sent("logout", session="never")),
    body(
        sent("login", metadata_json={"b": [1, {"a": None}]}),
        sent("watch", event_type="pause"),
    ),
    *(body(sent("login", metadata_json=value)) for value in (None, "text", [1], 0)),
    *(
        body(sent("login", user=u))
        for u in ("7", -(2**63), 2**63, 1.5, 1.0, True, None, "", [1])
    ),
    *(body(sent("login", session=session)) for session in ("", 5, None, {})),
    *(
        body(sent("login", event_type=event_type))
        for event_type in ("LOGIN", "finish", None, ["login"])
    ),
    *(
        body(sent("watch", event_time=time))
        for time in (1744675200, "2025-04-31 00:00:00", None)
    ),
    *(
        body(sent("watch", watch_duration_seconds=duration))
        for duration in (0, "1e2", -0.1, "NaN", "1e999", True)
    ),
    body(sent("watch"), sent("watch", movie_id=None), sent("watch", movie_id="x")),
]


def test_validates_and_parses_edge_case_requests(spark):
    bodies = dict(enumerate(EDGE_CASE_BODIES))
    validated_df = ingest.validate_requests(requests(spark, bodies))
    assert collect_sorted_tuples(
        ingest.build_request_audit(validated_df).drop("reason")
    ) == models.audit(bodies)
    assert_same_rows(
        collect_sorted_tuples(ingest.build_constraint_report(validated_df)),
        models.constraint_report(bodies),
    )
    events = collect_sorted_tuples(
        ingest.extract_accepted_events(validated_df), *ingest.EVENT_COLUMNS
    )
    parsed_events = [(*row[:-1], json.loads(row[-1] or "null")) for row in events]
    assert_same_rows(parsed_events, models.get_accepted_events(bodies))


def test_failed_request_commits_no_sessions_or_events(spark, out):
    bodies = {
        1: body(sent("login", 1, "a"), sent("logout", 1, "unknown")),
        2: body(sent("login", 2, "a"), sent("watch", 2, "b")),
        3: body(sent("logout", 9, "a"), sent("watch", 1, "c"), sent("watch", 1, "a")),
        4: body(sent("watch", 3, "c"), sent("watch", 4, "c")),
        2**62: body(sent("login", 5, "c"), sent("logout", 6, "c")),
    }
    version = jobs.ingest_transactions(
        requests(spark, {**bodies, 5: "[]", 6: "{}"}), out
    )
    assert collect_sorted_tuples(
        version.read("quarantine"), "request_id", "outcome", "failed_position"
    ) == [
        (1, "unknown_session", 2),
        (3, "session_conflict", 3),
        (4, "session_conflict", 2),
        (5, "rejected", None),
    ]
    assert collect_sorted_tuples(version.read("auth_events"), "user_id") == [
        (2,),
        (5,),
        (6,),
    ]
    log_columns = ("event_id", "created_at", "request_id", "event_position")
    assert collect_sorted_tuples(version.read("user_events"), *log_columns) == [
        (1, at(0), 2, 2)
    ]


def test_upsert_users_is_idempotent_and_recovers_from_failed_commit(spark, out):
    logins_df = table(
        spark, "auth_events", [auth(1, "login", 1, minute=50), auth(2, "login", 2)]
    )
    jobs.rebuild_users(logins_df, table(spark, "user_events", []), out)
    initial_users = collect_sorted_tuples(out.users.read())
    bodies = {1: body(sent("watch", 1)), 2: body(sent("login", 3), sent("watch", 3))}
    events_df = ingest.extract_accepted_events(
        ingest.validate_requests(requests(spark, bodies))
    )
    with failing_once(KeyedTable, "_commit"):
        jobs.upsert_users(events_df, out)
    assert collect_sorted_tuples(out.users.read()) == initial_users
    batches = (events_df.filter("request_id = 1"), events_df, events_df)
    assert [jobs.upsert_users(batch_df, out) for batch_df in batches] == [0, 1, 3]
    assert collect_sorted_tuples(out.users.read().drop("status")) == [
        (1, 1, 1, at(50), at(50), at(0), "updated"),
        (2, 1, 0, at(0), at(0), at(0), "unchanged"),
        (3, 1, 1, at(0), at(0), at(0), "inserted"),
    ]


def test_metadata_preserves_numbers_not_representable_as_doubles(spark):
    values = [
        "1" * 41,
        "-1e999",
        "2E-999",
        "0." + "3" * 50,
        '"a\\":1e999"',
        "[1.5,1e400]",
        "7",
    ]
    metadata_texts = [f'{{"n":{value}}}' for value in values]
    template = body(sent("login"), sent("login", metadata_json="?"), sent("watch"))
    bodies = {
        request_id: template.replace('"?"', text)
        for request_id, text in enumerate(metadata_texts)
    }
    events_df = ingest.extract_accepted_events(
        ingest.validate_requests(requests(spark, bodies))
    )
    actual = [
        row[2]
        for row in collect_sorted_tuples(
            events_df, "request_id", "event_position", "metadata_json"
        )
    ]
    assert actual == [
        metadata for text in metadata_texts for metadata in ("{}", text, None)
    ]
