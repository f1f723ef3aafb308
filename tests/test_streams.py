"""Streaming consumers match batch results regardless of micro-batch boundaries or crash points."""

import pytest

from matinee.operators import activity, samples, snapshots, watches
from matinee.operators.movie_vectors import load_movie_vectors
from matinee.operators.search import search_exact
from matinee.plans.events import export_events
from matinee.schemas import LOG_ID_COLUMNS
from matinee.settings import OnlineSettings
from matinee.sources.datasets import Dataset
from matinee.sources.exports import ExportStore
from matinee.sources.keyed_table import KeyedTable
from matinee.streaming.candidates import candidate_lists
from matinee.streaming.conflicts import session_conflicts
from matinee.streaming.exports import exported_events, labelled_samples
from matinee.streaming.user_vectors import user_vectors
from tests.streaming import POST_WRITE_CRASH_POINT, append_to_inbox, replay_with_crash
from tests.support import (
    assert_same_rows,
    at,
    auth,
    failing_once,
    movie_vectors,
    requests,
    table,
    collect_sorted_tuples,
    watch,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

BOTH = tuple(LOG_ID_COLUMNS)
AUTH = ("auth_events",)
WATCH = ("user_events",)


@pytest.mark.parametrize(
    "stop", [(KeyedTable, "upsert"), (Dataset, "register"), POST_WRITE_CRASH_POINT]
)
def test_late_arriving_events_update_session_conflicts(inbox, whole, out, stop):
    result = replay_with_crash(
        inbox, BOTH, lambda *logs: session_conflicts(*logs, out), stop
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        activity.session_conflicts(activity.union_activity_logs(*whole.read_all(*BOTH)))
    )


@pytest.mark.parametrize("stop", [(KeyedTable, "upsert"), POST_WRITE_CRASH_POINT])
def test_streaming_user_vectors_match_batch(inbox, whole, out, stop):
    movies = load_movie_vectors(whole.read("movie_embeddings"))
    settings = OnlineSettings(history_watches=20)
    result = replay_with_crash(
        inbox,
        WATCH,
        lambda log: user_vectors(log, movies, out, settings, lambda: at(0)),
        stop,
    )
    history = watches.get_recent_history(whole.read("user_events"), at(0), settings)
    expected = watches.compute_online_user_vectors(history, movies)
    assert_same_rows(
        collect_sorted_tuples(result, *expected.columns),
        collect_sorted_tuples(expected),
    )
    assert len(out.streamed_user_vectors.snapshots.versions()) == 3


def test_snapshot_contains_only_users_with_updated_vectors(spark, inbox, out):
    movies = movie_vectors(spark, {1: [1, 0]})
    store = out.streamed_user_vectors
    batches = [
        [watch(1, user=1), watch(2, user=2)],
        [watch(3, user=3, movie=9)],
        [watch(4, user=2)],
    ]
    for minute, rows in enumerate(batches):
        append_to_inbox(inbox, "user_events", rows)
        user_vectors(
            inbox.stream("user_events"), movies, out, clock=lambda: at(minute)
        ).catch_up()
    published = [
        collect_sorted_tuples(v.read(), "user_id", "previous_version")
        for v in store.snapshots.versions()
    ]
    assert published == [[(1, None), (2, None)], [(2, "2025-04-01-10-00")]]


def test_streaming_candidate_lists_match_batch(inbox, whole, out):
    movies = load_movie_vectors(whole.read("movie_embeddings"))
    result = replay_with_crash(
        inbox, ["user_snapshots"], lambda stream: candidate_lists(stream, movies, out)
    )
    expected = search_exact(
        snapshots.get_current_vectors(whole.read("user_snapshots")), movies
    )
    assert (
        collect_sorted_tuples(result.drop("snapshot_id"))
        == collect_sorted_tuples(expected)
        != []
    )


@pytest.mark.parametrize(
    "stop", [(ExportStore, "_manifests"), (ExportStore, "register")]
)
def test_events_are_exported_exactly_once(inbox, whole, out, stop):
    replay_with_crash(
        inbox, BOTH, lambda *logs: exported_events(*logs, out, lambda: at(0)), stop
    )
    assert out.exports.contents().count() == len(out.exports.names()) == 3
    for log_name in LOG_ID_COLUMNS:
        assert_same_rows(
            collect_sorted_tuples(out.exports.read(log_name).drop("export_time")),
            collect_sorted_tuples(whole.read(log_name)),
        )


def test_samples_are_built_incrementally_from_exports(whole, out):
    events_df, runs_df, snapshots_df = whole.read_all(
        "user_events", "export_runs", "user_snapshots"
    )
    movies = load_movie_vectors(whole.read("movie_embeddings"))
    assert labelled_samples(lambda: snapshots_df, movies, out).catch_up().count() == 0
    export_events(
        {"user_events": events_df},
        runs_df.filter("export_version LIKE '%250331%'"),
        out,
    )
    with failing_once(*POST_WRITE_CRASH_POINT):
        labelled_samples(lambda: snapshots_df, movies, out).catch_up()
    export_events({"user_events": events_df}, runs_df, out)
    result = labelled_samples(lambda: snapshots_df, movies, out).catch_up()
    unlabelled_df = samples.online_samples(
        out.exports.watches_after(None), snapshots.load_snapshots(snapshots_df), movies
    )
    assert (
        collect_sorted_tuples(result)
        == collect_sorted_tuples(
            samples.with_watch_labels(unlabelled_df), *result.columns
        )
        != []
    )
    assert len(out.streamed_samples.versions()) == 2


def test_login_reopens_session_but_watch_event_does_not(spark):
    auth_events = [
        auth(1, "logout", minute=-1),
        auth(2, "login"),
        auth(3, "logout", user=9, minute=10),
    ]
    watches_df = table(spark, "user_events", [watch(1, minute=11)])

    def collect_session_states(rows):
        return collect_sorted_tuples(
            activity.build_session_states(
                activity.union_activity_logs(
                    table(spark, "auth_events", rows), watches_df
                )
            )
        )

    assert collect_session_states(auth_events) == [
        ("s", 1, "closed", at(0), at(10), at(11), 1, 60.0)
    ]
    reopened = collect_session_states(
        [*auth_events, auth(4, "login", user=2, minute=20)]
    )
    assert reopened == [("s", 2, "active", at(0), None, at(11), 1, 60.0)]


def test_watch_stats_windows_realign_every_hour(spark):
    rows = [watch(1, minute=58, seconds=9.9), watch(2, minute=60, seconds=10)]
    stats = activity.compute_watch_window_stats(
        table(spark, "user_events", rows), OnlineSettings(window_minutes=7)
    )
    assert collect_sorted_tuples(stats) == [
        (at(56), at(63), 1, 1),
        (at(60), at(67), 1, 0),
    ]
