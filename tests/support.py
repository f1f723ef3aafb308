"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pytest

from matinee import schemas
from matinee.operators.movie_vectors import load_movie_vectors
from matinee.queries import sql

START_TIME = datetime(2025, 4, 1, 10, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def table(spark, name, rows):
    embeddings_schema = "row_no bigint, movie_id bigint, embedding array<double>"
    return spark.createDataFrame(
        rows,
        schemas.get_table_ddl(name) if name in schemas.TABLES else embeddings_schema,
    )


def watch(
    event_id,
    user=1,
    movie=1,
    session="s",
    minute=0,
    seconds=60.0,
    arrival=None,
    kind="finish",
):
    created_at = at(minute if arrival is None else arrival)
    return (
        event_id,
        user,
        movie,
        session,
        kind,
        at(minute),
        float(seconds),
        created_at,
    )


def auth(event_id, kind, user=1, session="s", minute=0, arrival=None, metadata="{}"):
    created_at = at(minute if arrival is None else arrival)
    return (event_id, user, session, kind, at(minute), created_at, metadata)


def make_snapshot_row(snapshot_id, user, minute, vector="[1, 0]", upto=0):
    return (
        snapshot_id,
        user,
        at(minute).strftime("%Y-%m-%d-%H-%M"),
        upto,
        vector,
        at(minute),
    )


def sent(kind, user=1, session="s", **fields):
    """Build a raw client event; `kind` is 'login', 'logout' or 'watch'."""
    event = {
        "user_id": user,
        "session_id": session,
        "event_time": START_TIME.isoformat(),
    }
    if kind == "watch":
        return event | {"movie_id": 1, "watch_duration_seconds": 60.5} | fields
    return event | {"event_type": kind} | fields


def body(*events) -> str:
    watch_events = [event for event in events if "movie_id" in event]
    auth_events = [event for event in events if "movie_id" not in event]
    return json.dumps({"auth_events": auth_events, "user_events": watch_events})


def requests(spark, bodies):
    return table(
        spark, "ingest_requests", [(i, START_TIME, text) for i, text in bodies.items()]
    )


def export_runs(spark, *minutes):
    return table(
        spark, "export_runs", [(at(m).strftime("%Y%m%d%H%M%S"),) for m in minutes]
    )


def create_vector_df(spark, vectors, key="movie_id"):
    rows = [
        (i, None if v is None else [float(x) for x in v]) for i, v in vectors.items()
    ]
    return spark.createDataFrame(rows, f"{key} bigint, embedding array<double>")


def movie_vectors(spark, vectors):
    return load_movie_vectors(create_vector_df(spark, vectors))


@contextmanager
def configured(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_once(owner, method, call=1):
    """Simulate a crash on the given call (1-based) of a method and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(owner, method, fail_or_delegate)
        yield
    assert "stopped on purpose" in f"{exc_info.value} {exc_info.value.__cause__}"


@contextmanager
def traffic(spark):
    """Yield a Counter populated on exit with the rows and bytes the block shuffled and wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            written_rows=stage.outputRecords(),
            written_bytes=stage.outputBytes(),
        )


def collect_shuffle_and_sort_stats(df) -> list[tuple[set[str], int]]:
    """Execute `df` and return the columns and shuffled row count of each Exchange and Sort node."""
    execution, stats = df._jdf.queryExecution(), []
    execution.toRdd().count()

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        if node.nodeName() in ("Exchange", "Sort"):
            records_written = node.metrics().get("shuffleRecordsWritten")
            columns = set(node.schema().fieldNames())
            stats.append(
                (
                    columns,
                    records_written.get().value() if records_written.isDefined() else 0,
                )
            )
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(execution.executedPlan())
    return stats


def corrupt_files(files) -> int:
    """Overwrite files with invalid data so that any job that still reads one fails."""
    bytes_written = [file.write_bytes(b"x" * file.stat().st_size) for file in files]
    return len(bytes_written)


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def select(data_dir: Path, query: str) -> list[dict]:
    """Run SQL against the tables in `data_dir`; the query may reference the predefined CTEs."""
    return database(data_dir).sql(sql.prepend_ctes(query)).to_arrow_table().to_pylist()


def cosine_similarity(left, right) -> float:
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(np.dot(left, right) / norm_product) if norm_product else 0.0


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows (dicts or tuples) match in any order, with floats within `tolerance`."""
    assert len(actual) == len(expected)
    if actual and isinstance(actual[0], dict) and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    sorted_rows = (
        sorted(map(_row_to_tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"


@cache
def database(data_dir: Path):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _row_to_tuple(row):
    return tuple(row.values()) if isinstance(row, dict) else tuple(row)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (int(value is not None),)
    return (2, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual, expected, tolerance) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
