"""Row-level constraint checks on the two event logs, used to record violating rows.

Most rules depend on a single event. The others concern a `subject` that events share, such as their
content or their session, and are resolved by the first event that establishes it. That event is
found by aggregation, so results are the same in batch and streaming, regardless of event order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    base64,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from matinee import schemas
from matinee.operators.activity import AUTH, FINISH, LOGIN, fallback_session_id
from matinee.operators.constraints import (
    ONLINE_TABLE_CONSTRAINTS,
    row_violation_conditions,
)
from matinee.operators.ingest import LOG_NAMES
from matinee.operators.skew import lookup_join

UNIQUE_EVENT = "unique:event"
KNOWN_SESSION = "foreign_key:session_id"
OPEN, WITHDRAWN = "open", "withdrawn"

# The rules whose violations are reported, mapped to their names in the report.
REPORTED_RULES = {
    "check:event_type": "event_type",
    "check:duration": "watch_duration_seconds",
    UNIQUE_EVENT: "unique_event",
    KNOWN_SESSION: "known_session",
}

_CHECK_SCHEMA = "struct<rule: string, subject: string, establishes: boolean>"


def get_rule_names(table: str) -> list[str]:
    constraints = ONLINE_TABLE_CONSTRAINTS[table]
    foreign_key_rules = (f"foreign_key:{column}" for column in constraints.foreign_keys)
    return [
        *row_violation_conditions(constraints),
        f"unique:{constraints.key}",
        UNIQUE_EVENT,
        *foreign_key_rules,
    ]


def checks(auth_events: DataFrame, watches: DataFrame) -> DataFrame:
    """Return one row per event and `rule` it violates or may violate, with the event's `arrival`.

    Potential violations have a `subject` and indicate whether the event `establishes` it. A login
    without a session id establishes its own session, in a row with a null rule.
    """
    return _build_checks(auth_events, "auth_events").unionByName(
        _build_checks(watches, "user_events")
    )


def first_arrival() -> Column:
    """Aggregate a subject's checks to the earliest arrival that establishes it."""
    return F.min(when(col("establishes"), col("arrival")))


def with_check_status(checks_df: DataFrame) -> DataFrame:
    """Add a `status`, null if the check passes. Requires the subject's `first` arrival."""
    arrival = col("arrival")
    first = col("first")
    is_session_rule = col("rule") == KNOWN_SESSION
    status = (
        when(first.isNull(), OPEN)
        .when(is_session_rule & (first > arrival), WITHDRAWN)
        .when(~is_session_rule & (first < arrival), OPEN)
    )
    return checks_df.filter(col("rule").isNotNull()).withColumns(
        {
            "status": status,
            "first_event_id": when(~is_session_rule, first["log_event_id"]),
            "withdrawn_at": when(status == WITHDRAWN, first["created_at"]),
        }
    )


def findings(check_results: DataFrame) -> DataFrame:
    """Return the failed checks, with one row per event and reported rule."""
    rule_names = create_map(
        *(lit(name) for pair in REPORTED_RULES.items() for name in pair)
    )
    return check_results.filter(
        col("status").isNotNull() & col("rule").isin(*REPORTED_RULES)
    ).select(
        "arrival.log_name",
        "arrival.log_event_id",
        rule_names[col("rule")].alias("rule_name"),
        "status",
        "first_event_id",
        "withdrawn_at",
    )


def log_violations(auth_events: DataFrame, watches: DataFrame) -> DataFrame:
    """Return the `findings` for the complete auth and watch logs."""
    checks_df = checks(auth_events, watches)
    first_arrivals = (
        checks_df.dropna(subset="subject")
        .groupBy("subject")
        .agg(first_arrival().alias("first"))
    )
    return findings(
        with_check_status(lookup_join(checks_df, first_arrivals, ["subject"], "left"))
    )


def _build_checks(events: DataFrame, table: str) -> DataFrame:
    constraints = ONLINE_TABLE_CONSTRAINTS[table]
    log_name = LOG_NAMES[table]
    event_id = col(constraints.key)
    session_id = col("session_id")

    def make_check(
        condition: Column, rule: str | None, subject: Column, establishes: Column
    ) -> Column:
        fields = struct(lit(rule), subject, establishes)
        return when(condition, fields.cast(_CHECK_SCHEMA))

    always = lit(True)
    violations = row_violation_conditions(constraints)
    opens_session = col("event_type") == (LOGIN if log_name == AUTH else FINISH)
    has_session_id = coalesce(session_id != "", lit(False))
    id_subject = concat(lit(f"{log_name}:"), event_id)
    check_exprs = [
        *(
            make_check(violations[name], name, lit(None), ~always)
            for name in violations
        ),
        make_check(
            event_id.isNotNull(), f"unique:{constraints.key}", id_subject, always
        ),
        make_check(always, UNIQUE_EVENT, _content_hash(table), always),
        make_check(
            session_id.isNotNull(),
            KNOWN_SESSION,
            _session_subject(session_id),
            opens_session & has_session_id,
        ),
    ]
    if log_name == AUTH:
        check_exprs.append(
            make_check(
                opens_session & ~has_session_id,
                None,
                _session_subject(fallback_session_id(event_id)),
                always,
            )
        )
    arrival = struct(
        "created_at", lit(log_name).alias("log_name"), event_id.alias("log_event_id")
    )
    return events.select(
        arrival.alias("arrival"), inline(array_compact(array(check_exprs)))
    )


def _session_subject(session_id: Column) -> Column:
    return concat(lit("session:"), session_id)


def _content_hash(table: str) -> Column:
    """Hash every column except the id and the arrival time."""

    def canonicalize(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        canonical_by_type = {"timestamp": unix_micros(name), "double": col(name) + 0.0}
        return canonical_by_type.get(dtype, col(name)).alias(name)

    excluded_columns = (schemas.LOG_ID_COLUMNS[table], "created_at")
    columns = schemas.TABLES[table].items()
    values = [
        canonicalize(name, dtype)
        for name, dtype in columns
        if name not in excluded_columns
    ]
    return base64(unhex(sha2(to_json(struct(values)), 256)))
