"""Parse and validate client requests, whose JSON bodies contain login, logout and watch events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from matinee import schemas
from matinee.functions.binding import let, evaluate_once
from matinee.functions.json import (
    extract_lossless_json,
    is_missing_or_null,
    parse_json,
    json_to_text,
)
from matinee.functions.numbers import parse_decimal, parse_integer
from matinee.functions.times import parse_event_time
from matinee.operators.activity import AUTH, FINISH, LOGIN, LOGOUT, WATCH
from matinee.operators.ordering import with_position
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.sources.scratch import materialize

# Required event fields for each log.
REQUIRED_FIELDS = {
    AUTH: ("user_id", "session_id", "event_time", "event_type"),
    WATCH: (
        "user_id",
        "session_id",
        "event_time",
        "movie_id",
        "watch_duration_seconds",
    ),
}

EVENT_COLUMNS = (
    "request_id",
    "event_position",
    "log_name",
    "user_id",
    "session_id",
    "event_type",
    "event_time",
    "movie_id",
    "watch_duration_seconds",
    "metadata_json",
)

LOG_NAMES = {"auth_events": AUTH, "user_events": WATCH}

_KNOWN_SESSION = "known_session"
_RAW_EVENT_SCHEMA = (
    f"struct<{', '.join(f'{name}: variant' for name in EVENT_COLUMNS[3:])}>"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's parsed `events` (auth events first), `status` and rejection `reason`.

    One invalid event rejects the whole request. Validation is row-local, so the input may be a
    stream. Micro-batches and small tables are first repartitioned across all cores.
    """
    body = parse_json(col("request_body"))
    event_arrays = col("_body").try_cast(
        "struct<auth_events: variant, user_events: variant>"
    )
    auth = col("_lists.auth_events")
    watches = col("_lists.user_events")
    parsed = (
        ensure_parallelism(requests)
        .withColumn("_body", evaluate_once(body))
        .withColumn("_lists", evaluate_once(event_arrays))
        .withColumn(
            "_exact",
            evaluate_once(
                extract_lossless_json(col("request_body"), _extract_raw_metadata)
            ),
        )
        .withColumn(
            "events",
            evaluate_once(
                concat(_parse_events(auth, AUTH), _parse_events(watches, WATCH))
            ),
        )
    )
    errors = array_compact(transform("events", _event_error))
    reason = (
        when(col("_body").isNull(), None)
        .when(col("_lists").isNull(), "the body is not an object")
        .when(
            ~_is_array_or_absent(auth) | ~_is_array_or_absent(watches),
            "auth_events and user_events must be arrays",
        )
        .otherwise(get(errors, 0))
    )
    status = (
        when(col("reason").isNotNull(), "rejected")
        .when(size("events") > 0, "accepted")
        .otherwise("empty")
    )
    validated = parsed.withColumn("reason", evaluate_once(reason)).withColumn(
        "status", status
    )
    return validated.drop("_body", "_lists", "_exact")


def build_request_audit(validated: DataFrame) -> DataFrame:
    """Return one row per request with its status, rejection reason and accepted event count per log."""
    return validated.select(
        "request_id",
        "status",
        accepted_event_count(AUTH).alias("auth_count"),
        accepted_event_count(WATCH).alias("watch_count"),
        "reason",
    )


def accepted_event_count(log_name: str) -> Column:
    """Count a validated request's events for one log, or return 0 if it was not accepted."""
    log_events = F.filter("events.log_name", lambda name: name == log_name)
    return when(col("status") == "accepted", size(log_events)).otherwise(0)


def build_ingest_rows(validated: DataFrame) -> DataFrame:
    """Build the rows that ingestion persists: one per accepted event and one per rejected request.

    Rejected rows have `log_name` 'rejected' and are the only ones with a `request_body` and `reason`.
    """
    is_rejected = col("status") == "rejected"
    exploded = validated.filter(col("status") != "empty").select(
        "request_id",
        "received_at",
        "reason",
        when(is_rejected, col("request_body")).alias("request_body"),
        posexplode_outer(when(~is_rejected, col("events"))).alias("index", "event"),
    )
    return (
        exploded.select("*", "event.*", (col("index") + 1).alias("event_position"))
        .fillna({"log_name": "rejected"})
        .select(*EVENT_COLUMNS, "received_at", "request_body", "reason")
    )


def extract_accepted_events(validated: DataFrame) -> DataFrame:
    """Return one row per event of each accepted request."""
    accepted = validated.filter(col("status") == "accepted")
    return build_ingest_rows(accepted).select(*EVENT_COLUMNS, "received_at")


def as_log(events: DataFrame, table: str, last_id: int) -> tuple[DataFrame, int]:
    """Convert accepted events to new 'auth_events' or 'user_events' rows; also return the last id.

    Ids are assigned consecutively after `last_id`, ordered by `request_id` and `event_position`.
    Both columns are kept in the output.
    """
    lineage_columns = ["request_id", "event_position"]
    log_events = events.filter(col("log_name") == LOG_NAMES[table])
    numbered, row_count = with_position(log_events, lineage_columns, "place")
    columns = {
        schemas.LOG_ID_COLUMNS[table]: col("place") + (last_id + 1),
        "created_at": col("received_at"),
    }
    return (
        numbered.withColumns(columns).select(*schemas.TABLES[table], *lineage_columns),
        last_id + row_count,
    )


def build_constraint_report(validated: DataFrame) -> DataFrame:
    """Count violations per log and rule over the events of all requests, including rejected ones."""
    events = materialize(
        validated.select("request_id", explode("events").alias("event"))
        .filter("event.is_object")
        .select(
            "request_id",
            "event.log_name",
            "event.event_type",
            "event.session_id",
            _invalid_fields(col("event")).alias("broken"),
        )
    )
    session_events = events.filter(col("session_id").isNotNull())
    opened_sessions = session_events.filter(
        col("event_type").isin(LOGIN, FINISH)
    ).select("session_id")
    logouts = session_events.filter(col("event_type") == LOGOUT)
    orphans = lookup_join(
        logouts, opened_sessions.distinct(), ["session_id"], "left_anti"
    )
    field_violations = events.select(
        "log_name", explode("broken").alias("rule_name"), "request_id"
    )
    violations = field_violations.union(
        orphans.select("log_name", lit(_KNOWN_SESSION), "request_id")
    )

    rules = [(log, rule) for log, fields in REQUIRED_FIELDS.items() for rule in fields]
    checks = [
        struct(
            lit(log).alias("log_name"),
            lit(rule).alias("rule_name"),
            count_if(col("log_name") == log).alias("checked_events"),
        )
        for log, rule in [*rules, (AUTH, _KNOWN_SESSION)]
    ]
    return (
        events.agg(array(checks).alias("checks"))
        .select(inline("checks"))
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("log_name", "rule_name")
        .agg(
            F.max("checked_events").alias("checked_events"),
            count("request_id").alias("violations"),
            count_distinct("request_id").alias("affected_requests"),
        )
    )


def _is_array_or_absent(value: Column) -> Column:
    return is_missing_or_null(value) | value.try_cast("array<boolean>").isNotNull()


def _parse_events(raw_events: Column, log_name: str) -> Column:
    """Parse a request's event array into typed structs. Missing or invalid fields become null."""

    def parse_event(raw_event: Column, index: Column) -> Column:
        fields = {
            "is_object": raw_event.isNotNull(),
            "log_name": lit(log_name),
            "user_id": _parse_id(raw_event["user_id"]),
            "session_id": json_to_text(raw_event["session_id"], "STRING"),
            "event_time": parse_event_time(json_to_text(raw_event["event_time"])),
            **(
                _parse_auth_fields(raw_event, index)
                if log_name == AUTH
                else _parse_watch_fields(raw_event)
            ),
        }
        return struct([value.alias(name) for name, value in fields.items()])

    items = coalesce(raw_events.try_cast(f"array<{_RAW_EVENT_SCHEMA}>"), array())
    return transform(items, parse_event)


def _extract_raw_metadata(body: Column) -> Column:
    events = try_variant_get(
        body, "$.auth_events", "array<struct<metadata_json: variant>>"
    )
    return events["metadata_json"]


def _parse_auth_fields(raw_event: Column, index: Column) -> dict[str, Column]:
    event_type = json_to_text(raw_event["event_type"])
    metadata = raw_event["metadata_json"]
    metadata_text = coalesce(get("_exact", index), to_json(metadata))
    return {
        "event_type": when(event_type.isin(LOGIN, LOGOUT), event_type),
        "movie_id": lit(None).cast("bigint"),
        "watch_duration_seconds": lit(None).cast("double"),
        "metadata_json": when(is_missing_or_null(metadata), "{}").otherwise(
            metadata_text
        ),
    }


def _parse_watch_fields(raw_event: Column) -> dict[str, Column]:
    seconds = parse_decimal(json_to_text(raw_event["watch_duration_seconds"]))
    return {
        "event_type": lit(FINISH),
        "movie_id": _parse_id(raw_event["movie_id"]),
        "watch_duration_seconds": let(
            seconds, lambda duration: when(duration >= 0, duration)
        ),
        "metadata_json": lit(None).cast("string"),
    }


def _parse_id(value: Column) -> Column:
    return parse_integer(json_to_text(value, "BIGINT", "STRING"))


def _invalid_fields(event: Column) -> Column:
    def find_missing_fields(log_name: str) -> Column:
        return array(
            [when(event[name].isNull(), name) for name in REQUIRED_FIELDS[log_name]]
        )

    is_auth = event["log_name"] == AUTH
    return array_compact(
        when(is_auth, find_missing_fields(AUTH)).otherwise(find_missing_fields(WATCH))
    )


def _event_error(event: Column, index: Column) -> Column:
    """Return the event's validation error message, or null if it is valid."""
    invalid_names = nullif(array_join(_invalid_fields(event), ", "), lit(""))
    message = when(
        event["is_object"], concat(lit("missing or invalid "), invalid_names)
    )
    position = (index + 1).cast("string")
    return concat(
        lit("event "), position, lit(": "), message.otherwise("not an object")
    )
