"""Streaming consumer that validates incoming events and maintains violation history and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, min_by, struct, when

from matinee.operators import violations
from matinee.operators.ingest import LOG_NAMES
from matinee.operators.skew import lookup_join, row_bytes
from matinee.operators.violations import OPEN, UNIQUE_EVENT
from matinee.plans.workspace import Workspace
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize, materialize_with_metrics
from matinee.streaming.runner import Consumer, batch_time, each_batch

_VIOLATIONS_FOLDER = "log_violations"
_CHECK_KEY_COLUMNS = ["subject", "rule", "arrival"]
_CHECK_HISTORY_SCHEMA = """
    subject string, rule string,
    arrival struct<created_at: timestamp, log_name: string, log_event_id: bigint>,
    status string, first_event_id bigint, withdrawn_at timestamp
"""


def log_violations(
    auth: DataFrame, watch_log: DataFrame, workspace: Workspace
) -> Consumer:
    """Upsert each batch's violations into the check history and correct any results it invalidates.

    Streaming state holds each subject's first event, so new events are validated without reading
    old ones. A subject's rows are reloaded from the check history and re-evaluated only when a
    batch changes the first event of an existing subject, e.g. when a missing session arrives late.
    """
    consumer_dir = workspace.consumers / _VIOLATIONS_FOLDER
    check_history = KeyedTable(
        consumer_dir / "ledger", _CHECK_KEY_COLUMNS, _CHECK_HISTORY_SCHEMA
    )
    counts = get_violation_counts_table(workspace)
    checks = violations.checks(auth, watch_log).withColumn("batch_ms", batch_time())

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        is_state = col("founder").isNotNull()
        state_bytes = F.sum(when(is_state, row_bytes(batch)))
        rows, metrics = materialize_with_metrics(
            batch, now=F.max("batch_ms"), size=state_bytes
        )
        is_existing = col("founder.batch_ms") != lit(metrics["now"])
        first_event_changed = is_existing & (
            col("first_batch_ms") == lit(metrics["now"])
        )
        subjects = rows.filter(is_state).select(
            "subject", "first", "founder", "first_batch_ms"
        )

        pending_checks = rows.filter(~is_state).select(
            *_CHECK_KEY_COLUMNS, lit(None).cast("string").alias("was")
        )
        if not (changed_subjects := subjects.filter(first_event_changed)).isEmpty():
            pending_checks = pending_checks.unionByName(
                _load_previous_checks(check_history, changed_subjects)
            )
        enriched_checks = lookup_join(
            pending_checks, subjects, ["subject"], "left", metrics["size"] or 0
        )
        # Record a passing event only if a later batch would have no other way to find it.
        should_record = col("status").isNotNull() | col("was").isNotNull()
        should_record |= first_event_changed & (col("rule") == UNIQUE_EVENT)
        check_results = materialize(
            violations.with_check_status(enriched_checks).filter(should_record)
        )

        # Write the counts first, because the deltas depend on the check history before the upsert.
        deltas = _compute_count_deltas(
            check_results, rows.filter(~is_state), subjects.filter(~is_existing)
        )
        if not counts.has_reached(batch_id):
            grouped_counts = deltas.unionByName(counts.read()).groupBy(counts.keys)
            counts.replace(
                grouped_counts.agg(F.sum("violations").alias("violations")), batch_id
            )
        updates = check_results.fillna({"subject": ""}).select(
            check_history.read().columns
        )
        check_history.upsert(
            updates.filter(col("rule").isin(*violations.REPORTED_RULES)), batch_id
        )

    stream = checks.unionByName(_aggregate_subjects(checks), allowMissingColumns=True)
    writer = each_batch(stream, validate_batch, "update")
    return Consumer(
        consumer_dir, writer, lambda: violations.findings(check_history.read())
    )


def get_violation_counts_table(workspace: Workspace) -> KeyedTable:
    """Return the current violation counts per log and rule, named as in `count_constraint_violations`."""
    schema = "table_name string, rule_name string, violations bigint"
    return KeyedTable(
        workspace.consumers / _VIOLATIONS_FOLDER / "counts",
        ["table_name", "rule_name"],
        schema,
    )


def _aggregate_subjects(checks: DataFrame) -> DataFrame:
    """Return each subject's `first` event, its batch, and `founder` (earliest check of its first batch)."""
    establishing_arrival = when(col("establishes"), col("arrival"))
    return (
        checks.dropna(subset="subject")
        .groupBy("subject")
        .agg(
            violations.first_arrival().alias("first"),
            min_by("batch_ms", establishing_arrival).alias("first_batch_ms"),
            F.min(struct("batch_ms", "arrival", "rule")).alias("founder"),
        )
    )


def _load_previous_checks(check_history: KeyedTable, subjects: DataFrame) -> DataFrame:
    """Load earlier checks of `subjects` whose result may change, with the previous status in `was`.

    An event that was unique on arrival has no row in the check history, so it is recovered from
    its subject's `founder` column.
    """
    stored_checks = check_history.read_for(subjects, ["subject"]).select(
        *_CHECK_KEY_COLUMNS, col("status").alias("was")
    )
    initial_checks = subjects.select("subject", "founder.rule", "founder.arrival")
    combined = stored_checks.unionByName(
        initial_checks.filter(col("rule") == UNIQUE_EVENT), True
    )
    return combined.groupBy(_CHECK_KEY_COLUMNS).agg(F.max("was").alias("was"))


def _compute_count_deltas(
    check_results: DataFrame, new_checks: DataFrame, new_subjects: DataFrame
) -> DataFrame:
    """Compute a batch's count deltas. For uniqueness rules, all but one event per subject count."""
    is_unique_rule = col("rule").startswith("unique:")
    is_open, was_open = (
        col(name).eqNullSafe(OPEN).cast("int") for name in ("status", "was")
    )
    initial_checks = new_subjects.select("founder.*")
    deltas = (
        check_results.filter(~is_unique_rule)
        .select("arrival.log_name", "rule", is_open - was_open)
        .union(
            new_checks.filter(is_unique_rule).select("arrival.log_name", "rule", lit(1))
        )
        .union(
            initial_checks.filter(is_unique_rule).select(
                "arrival.log_name", "rule", lit(-1)
            )
        )
    )
    zero_deltas = [
        struct(lit(log_name), lit(rule), lit(0))
        for table, log_name in LOG_NAMES.items()
        for rule in violations.get_rule_names(table)
    ]
    all_deltas = deltas.union(
        check_results.sparkSession.range(1).select(inline(array(zero_deltas)))
    )
    table_by_log_name = {log_name: table for table, log_name in LOG_NAMES.items()}
    return all_deltas.toDF("table_name", "rule_name", "violations").replace(
        table_by_log_name, subset="table_name"
    )
