"""Tests for event exports, snapshot lookback and the incremental online jobs."""

import pytest
from matinee.operators import schedule, snapshots, watches
from matinee.plans import events as jobs
from matinee.settings import OnlineSettings
from matinee.sources.datasets import Dataset
from matinee.sources.exports import ExportStore
from matinee.sources.files import Location
from matinee.sources.keyed_table import KeyedTable
from tests.support import (
    at,
    auth,
    export_runs,
    failing_once,
    movie_vectors,
    corrupt_files,
    make_snapshot_row,
    table,
    collect_sorted_tuples,
    watch,
)


def create_watch_log(spark, *minutes):
    return table(
        spark,
        "user_events",
        [watch(i, minute=m) for i, m in enumerate(minutes, start=1)],
    )


def collect_exported_events(out):
    return collect_sorted_tuples(
        out.exports.read("user_events"), "event_id", "export_time"
    )


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_assigns_rows_to_first_export_at_or_after_arrival(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(schedule, "MAX_INLINE_EXPORTS", inline_limit)
    watches_df = create_watch_log(spark, -99, 10, 10 + 1 / 60e6, 30, 39, 41)
    schedule_df = schedule.build_export_schedule(export_runs(spark, 10, 20, 30, 40))
    assigned_df = schedule.assign_exports(watches_df, schedule_df)
    assert collect_sorted_tuples(assigned_df, "export_time") == [
        (at(minute),) for minute in (10, 10, 20, 30, 40)
    ]
    assert schedule.assign_exports(watches_df, schedule_df.limit(0)).count() == 0


def test_exports_are_incremental_and_skip_empty_runs(spark, out):
    runs_df = export_runs(spark, 10, 20, 30, 40)
    logins_df = table(
        spark, "auth_events", [auth(1, "login", metadata='{"b": 1, "a": 2}')]
    )
    for watches_df in (
        create_watch_log(spark, 1, 25),
        create_watch_log(spark, 1, 25),
        create_watch_log(spark, 1, 25, 26, 99),
    ):
        jobs.export_events(
            {"auth_events": logins_df, "user_events": watches_df}, runs_df, out
        )
    assert collect_exported_events(out) == [(1, at(10)), (2, at(30)), (3, at(40))]
    assert collect_sorted_tuples(out.exports.read("auth_events"), "metadata_json") == [
        ('{"a":2,"b":1}',)
    ]
    dataset = Dataset(out.exports.root)
    assert [version.manifest["row_count"] for version in dataset.versions()] == [
        2,
        1,
        1,
    ]
    latest_manifest = (out.exports.root / "latest" / "manifest.json").read_json()
    assert latest_manifest == dataset.version().manifest


@pytest.mark.parametrize(
    "stop",
    [(ExportStore, "_manifests"), (Location, "move_to", 5), (ExportStore, "register")],
)
def test_interrupted_export_recovers_without_data_loss_or_duplicates(spark, out, stop):
    export_args = (
        {"user_events": create_watch_log(spark, 1, 15, 25)},
        export_runs(spark, 10, 20, 30),
        out,
    )
    with failing_once(*stop):
        jobs.export_events(*export_args)
    jobs.export_events(*export_args)
    assert collect_exported_events(out) == [(1, at(10)), (2, at(20)), (3, at(30))]
    assert len(Dataset(out.exports.root).versions()) == 3


def test_reader_opens_only_newer_versions_and_advances_cursor_on_success(
    spark, out, tmp_path
):
    versions_dir = out.exports.versions
    cursor_path = Location(spark, tmp_path / "cursor.json")
    for corrupt_version in ("250301000000", "latest", "20250499000000"):
        (versions_dir / corrupt_version / "user_events" / "part.parquet").write_json(
            "not Parquet"
        )
    extra_column_df = create_watch_log(spark, 1).selectExpr("0 AS extra", "*")
    extra_column_df.write.parquet(str(versions_dir / "250401101000" / "user_event"))
    create_watch_log(spark, 1, 2).write.parquet(
        str(versions_dir / "20250401102000" / "user_events")
    )
    cursor_path.write_json({"version": "20250301000000"})
    with pytest.raises(ZeroDivisionError), out.exports.unread_watches(cursor_path):
        raise ZeroDivisionError
    for expected in ([(at(10),), (at(20),), (at(20),)], []):
        with out.exports.unread_watches(cursor_path) as unread_df:
            assert collect_sorted_tuples(unread_df, "export_time") == expected


@pytest.mark.parametrize(
    "share, matched, versions", [(8, [3, None], 2), (7, [3, 1], 4)]
)
def test_snapshot_lookback_stops_at_coverage_threshold(spark, share, matched, versions):
    rows = [
        make_snapshot_row(1, 2, 1),
        make_snapshot_row(2, 9, 2, "cut"),
        make_snapshot_row(3, 1, 3),
        make_snapshot_row(4, 9, 10),
    ]
    snapshots_df = table(
        spark,
        "user_snapshots",
        [make_snapshot_row(0, 9, -5000), *rows, make_snapshot_row(5, 2, 11)],
    )
    watches_df = table(
        spark, "user_events", [watch(i, user=1 if i < share else 2) for i in range(10)]
    )
    assigned_df = schedule.assign_exports(
        watches_df, schedule.build_export_schedule(export_runs(spark, 10))
    )
    matches_df = snapshots.match_snapshots(
        assigned_df, snapshots.load_snapshots(snapshots_df)
    )
    assert [row[-1] for row in collect_sorted_tuples(matches_df)] == matched
    coverage_df = snapshots.snapshot_coverage(
        matches_df, snapshots.get_version_times(snapshots_df)
    )
    assert collect_sorted_tuples(coverage_df, "versions_consulted") == [(versions,)]


@pytest.mark.parametrize("column", snapshots.VECTOR_COLUMNS)
def test_malformed_latest_snapshot_does_not_fall_back_to_older_snapshot(spark, column):
    snapshots_df = table(
        spark,
        "user_snapshots",
        [make_snapshot_row(1, 1, 0, "[2]"), make_snapshot_row(2, 1, 0, "[2")],
    )
    snapshots_df = snapshots_df.withColumnRenamed("embedding", column)
    assert collect_sorted_tuples(
        snapshots.get_current_vectors(snapshots_df), "snapshot_id", "embedding"
    ) == [(2, None)]
    assert collect_sorted_tuples(snapshots.load_snapshots(snapshots_df)) == [
        (1, at(0), 1, [2.0])
    ]


def test_refresh_publishes_only_affected_users_and_is_idempotent(spark, out):
    store = out.user_vectors
    movies = movie_vectors(spark, {1: [1, 0], 2: [0, 1]})
    snapshot_rows = [
        make_snapshot_row(user_id, user_id, 0, "[9, 9]", upto=2)
        for user_id in (1, 2, 3)
    ]
    jobs.bootstrap_vector_store(table(spark, "user_snapshots", snapshot_rows), out)
    watch_rows = [
        watch(1, 1, 1, seconds=5),
        watch(2, 2),
        watch(3, 1, 2, seconds=90),
        watch(4, 3, movie=99),
    ]
    watches_df = table(spark, "user_events", watch_rows)
    with failing_once(KeyedTable, "upsert"):
        jobs.refresh_user_vectors(watches_df, movies, out, at(60))
    for _ in range(2):
        jobs.refresh_user_vectors(watches_df, movies, out, at(60))
    assert [version.name for version in store.snapshots.versions()] == [
        "adopted",
        "2025-04-01-11-00",
    ]
    assert store.snapshots.registry()["previous"] == "2025-04-01-10-00"
    expected_vectors = [(1, [0.25, 0.75]), (2, [9.0, 9.0]), (3, [9.0, 9.0])]
    assert (
        collect_sorted_tuples(store.current(), "user_id", "embedding")
        == expected_vectors
    )
    new_lineage_df = store.lineage().filter("snapshot_id = 4")
    assert collect_sorted_tuples(
        new_lineage_df, "user_id", "source_event_count", "source_event_max_id"
    ) == [(1, 2, 3)]

    jobs.refresh_user_vectors(
        table(spark, "user_events", [watch(5, 4, 99)]), movies, out, at(61)
    )
    assert len(store.snapshots.versions()) == 2 and store.cursor() == 5


def test_backfill_supersedes_earlier_snapshots_and_refresh_resumes_from_it(
    spark, out, tmp_path
):
    store = out.user_vectors
    movies = movie_vectors(spark, {1: [0, 1]})
    jobs.bootstrap_vector_store(
        table(spark, "user_snapshots", [make_snapshot_row(1, 7, 0)]), out
    )
    jobs.backfill_user_vectors(create_watch_log(spark, 0, 5), movies, out)
    snapshots_df = snapshots.load_snapshots(store.all_snapshots())
    assert collect_sorted_tuples(snapshots_df, "user_id", "version_time") == [
        (1, at(1)),
        (1, at(6)),
    ]
    assert collect_sorted_tuples(store.current(), "user_id", "source_event_count") == [
        (1, 2)
    ]

    jobs.refresh_user_vectors(create_watch_log(spark, 0, 5, 9), movies, out, at(10))
    assert corrupt_files(tmp_path.glob("**/backfill_*/**/*.parquet"))
    current_df = store.current()
    assert collect_sorted_tuples(
        current_df, "previous_version", "source_event_count"
    ) == [("2025-04-01-10-06", 3)]


def test_reads_events_after_cursor_and_recent_history(spark):
    watches_df = create_watch_log(spark, -61, -60, 5, 5)
    assert collect_sorted_tuples(
        watches.get_events_after_cursor(watches_df, 1, limit=2), "event_id"
    ) == [(2,), (3,)]
    for hours, expected in ((1, [4, 3, 2]), (None, [4, 3, 2, 1])):
        history_df = watches.get_recent_history(
            watches_df, at(0), OnlineSettings(history_hours=hours)
        )
        assert [row[2] for row in collect_sorted_tuples(history_df)] == expected
