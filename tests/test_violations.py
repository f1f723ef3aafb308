"""Constraint violations are tracked correctly regardless of event arrival order or batching."""

import pytest

from matinee.operators import activity, violations
from matinee.operators.constraints import count_constraint_violations
from matinee.schemas import LOG_ID_COLUMNS
from matinee.sources.keyed_table import KeyedTable
from matinee.streaming.violations import log_violations, get_violation_counts_table
from tests.streaming import POST_WRITE_CRASH_POINT, append_to_inbox, replay_with_crash
from tests.support import (
    assert_same_rows,
    at,
    auth,
    failing_once,
    records,
    select,
    collect_sorted_tuples,
    watch,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def assert_counts_match_report(tables, out):
    logs = dict(zip(LOG_ID_COLUMNS, tables.read_all(*LOG_ID_COLUMNS)))
    events = activity.union_activity_logs(*logs.values())
    parent_tables = {
        "users": activity.build_user_states(events),
        "sessions": activity.build_session_states(events),
    }
    report = count_constraint_violations(logs | parent_tables).filter(
        "table_name LIKE '%events'"
    )
    counts = (
        get_violation_counts_table(out).read().filter("rule_name != 'unique:event'")
    )
    assert collect_sorted_tuples(counts) == collect_sorted_tuples(report)


def test_violations_match_batch_after_out_of_order_events_and_crash(
    inbox, whole, odd_dir, out
):
    crash_point = (KeyedTable, "upsert")
    violations_df = replay_with_crash(
        inbox,
        tuple(LOG_ID_COLUMNS),
        lambda *logs: log_violations(*logs, out),
        crash_point,
    )
    assert_same_rows(
        records(violations_df), select(odd_dir, "FROM log_violations_stream")
    )
    assert collect_sorted_tuples(
        violations.log_violations(*whole.read_all(*LOG_ID_COLUMNS))
    ) == collect_sorted_tuples(violations_df)
    assert_counts_match_report(whole, out)


def test_later_batches_withdraw_and_update_violations(inbox, out):
    def process_batch(auth_events, watch_events, crash_point=None):
        append_to_inbox(inbox, "auth_events", auth_events)
        append_to_inbox(inbox, "user_events", watch_events)
        if crash_point:
            with failing_once(*crash_point):
                log_violations(*map(inbox.stream, LOG_ID_COLUMNS), out).catch_up()
        return collect_sorted_tuples(
            log_violations(*map(inbox.stream, LOG_ID_COLUMNS), out)
            .catch_up()
            .drop("log_name")
        )

    def create_duplicate_watch(event_id, arrival):
        return watch(event_id, session=None, seconds=float("nan"), arrival=arrival)

    assert process_batch(
        [auth(1, "logout", minute=5)], [create_duplicate_watch(13, 30)]
    ) == [(1, "known_session", "open", None, None)]
    assert process_batch(
        [auth(2, "login", minute=9)],
        [create_duplicate_watch(12, 20)],
        POST_WRITE_CRASH_POINT,
    ) == [
        (1, "known_session", "withdrawn", None, at(9)),
        (13, "unique_event", "open", 12, None),
    ]
    assert process_batch(
        [auth(2, "login", minute=1)],
        [create_duplicate_watch(11, 10), create_duplicate_watch(14, 40)],
    ) == [(event_id, "unique_event", "open", 11, None) for event_id in (12, 13, 14)]
    violation_counts = collect_sorted_tuples(
        get_violation_counts_table(out)
        .read()
        .filter("violations != 0")
        .drop("table_name")
    )
    assert violation_counts == [("unique:auth_event_id", 1), ("unique:event", 3)]
