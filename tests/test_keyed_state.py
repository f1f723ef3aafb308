"""Tests that micro-batch cost scales with batch size, regardless of accumulated state."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from matinee.operators import activity, skew
from matinee.settings import OnlineSettings
from matinee.sources.datasets import PAGE_ENTRIES, Dataset
from matinee.sources.files import Location
from matinee.sources.keyed_table import PAGE_ROWS, KeyedTable
from matinee.streaming import keyed_state
from matinee.streaming.conflicts import session_conflicts
from matinee.streaming.user_vectors import user_vectors
from tests.streaming import collect_batch_progress, append_to_inbox
from tests.support import (
    at,
    auth,
    movie_vectors,
    corrupt_files,
    table,
    collect_sorted_tuples,
    watch,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def make_single_watch_users(spark, start_id, count):
    """Create one watch event for each of `count` users, each with a distinct session."""
    ids = explode(sequence(lit(start_id), lit(start_id + count - 1))).alias("id")
    exploded_df = table(spark, "user_events", [watch(0)]).select("*", ids)
    id_types = {"event_id": "bigint", "user_id": "bigint", "session_id": "string"}
    return exploded_df.withColumns(
        {name: col("id").cast(id_types[name]) for name in id_types}
    ).drop("id")


def get_state_read_metrics(progress):
    (operator,) = progress.stateOperators
    metric_names = (
        "rocksdbGetCount",
        "rocksdbTotalBytesRead",
        "rocksdbTotalBytesReadThroughIterator",
    )
    return [operator.customMetrics[name] for name in metric_names]


def get_scanned_row_count(executed_df):
    plan = executed_df._jdf.queryExecution().executedPlan()
    while plan.nodeName() == "AdaptiveSparkPlan" or "QueryStage" in plan.nodeName():
        inner_plan = (
            plan.plan() if "QueryStage" in plan.nodeName() else plan.executedPlan()
        )
        plan = inner_plan.collectLeaves().head()
    return plan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("kind", ["session_conflicts", "user_vectors"])
def test_state_reads_per_batch_are_independent_of_state_size(
    spark, inbox, out, tmp_path, kind
):
    def process_batch(batch_df):
        append_to_inbox(inbox, "user_events", batch_df)
        auth_stream = inbox.stream("auth_events")
        watch_stream = inbox.stream("user_events")
        if kind == "user_vectors":
            return collect_batch_progress(
                user_vectors(watch_stream, movies, out, clock=lambda: at(0))
            )[-1]
        corrupt_files(tmp_path.glob("out/**/claims/**/*.parquet"))
        return collect_batch_progress(
            session_conflicts(auth_stream, watch_stream, out)
        )[-1]

    movies = movie_vectors(spark, {1: [1, 0]})
    process_batch(make_single_watch_users(spark, 0, 20))
    small_state_progress = process_batch(make_single_watch_users(spark, 0, 10))
    process_batch(make_single_watch_users(spark, 20, 1980))
    large_state_progress = process_batch(make_single_watch_users(spark, 10, 10))
    assert [
        progress.stateOperators[0].numRowsTotal
        for progress in (small_state_progress, large_state_progress)
    ] == [20, 2000]
    assert (
        get_state_read_metrics(large_state_progress)
        == get_state_read_metrics(small_state_progress)
        and get_state_read_metrics(small_state_progress)[0] >= 10
    )


def test_hot_key_is_preaggregated_before_stateful_operator(spark, monkeypatch):
    monkeypatch.setattr(keyed_state, "_stateful", lambda reduced_df, *_: reduced_df)
    monkeypatch.setattr(keyed_state, "COMBINE_ROWS", 15_000)
    skewed_df = (
        make_single_watch_users(spark, 0, 50_000)
        .withColumn("session_id", lit("hot"))
        .coalesce(1)
    )
    claims_df = activity.extract_session_claims(
        activity.union_activity_logs(table(spark, "auth_events", []), skewed_df)
    )
    assert collect_sorted_tuples(
        keyed_state.track_session_conflicts(claims_df), "user_id", "greatest"
    ) == [(0, 49_999)]
    latest_watches_df = keyed_state.track_watch_histories(
        skewed_df.withColumn("user_id", lit(2**40)), 2
    )
    assert collect_sorted_tuples(latest_watches_df, "event_id") == [
        (49_998,),
        (49_999,),
    ]


def test_late_claim_reads_only_batches_containing_its_session(inbox, out, tmp_path):
    def process_batch(table_name, *rows):
        append_to_inbox(inbox, table_name, list(rows))
        streams = inbox.stream("auth_events"), inbox.stream("user_events")
        return collect_sorted_tuples(
            session_conflicts(*streams, out).catch_up(), "log_event_id", "owner_user_id"
        )

    process_batch("user_events", watch(1, session="other"))
    assert process_batch("user_events", watch(2, user=1), watch(3, user=2)) == [(3, 1)]
    assert corrupt_files(
        tmp_path.glob("out/**/claims/versions/batch-00000000/**/*.parquet")
    )
    assert process_batch("auth_events", auth(9, "login", user=2, minute=-1)) == [(2, 2)]


def test_removes_streamed_vector_when_history_has_no_known_movies(spark, inbox, out):
    movies = movie_vectors(spark, {1: [1, 0]})
    settings = OnlineSettings(history_watches=1)
    bootstrap_df = spark.sql(
        "SELECT 2L AS user_id, 'old' AS embedding_version, array(9D) AS embedding"
    )
    out.streamed_user_vectors.adopt(bootstrap_df, -1)
    first_batch = [watch(user_id, user_id) for user_id in (1, 2, 3)]
    for rows in (first_batch, [watch(4, user=1, movie=9), watch(5, user=2, movie=9)]):
        append_to_inbox(inbox, "user_events", rows)
        watch_stream = inbox.stream("user_events")
        current_df = user_vectors(
            watch_stream, movies, out, settings, lambda: at(0)
        ).catch_up()
    assert collect_sorted_tuples(current_df, "user_id", "embedding") == [
        (2, [9.0]),
        (3, [1.0, 0.0]),
    ]


def test_contiguous_key_lookup_scans_at_most_two_pages(spark, tmp_path):
    keyed_table = KeyedTable(Location(spark, tmp_path), ["id"])
    keyed_table.replace(
        spark.range(0, 600_000, 1, 1).selectExpr("id * 7919 % 600000 AS id")
    )
    result_df = keyed_table.read_for(spark.range(300_000, 300_010))
    assert len(result_df.collect()) == 10
    assert 10 <= get_scanned_row_count(result_df) <= 2 * PAGE_ROWS


@pytest.mark.parametrize("key", ["id", "md5(string(id))"])
def test_sparse_key_lookup_scans_at_most_one_page_per_key(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(skew, "BYTES_PER_FETCHED_KEY", 64)
    keyed_table = KeyedTable(Location(spark, tmp_path), ["key"])
    source_df = spark.range(0, 900_000, 1, 1).selectExpr(f"{key} AS key", "id")
    keyed_table.replace(source_df)
    for count in (30, 300):
        step = 900_000 // count
        result_df = keyed_table.read_for(source_df.filter(f"id % {step} = 0"))
        assert sorted(row.id for row in result_df.collect()) == list(
            range(0, 900_000, step)
        )
        assert get_scanned_row_count(result_df) <= count * PAGE_ROWS


@pytest.mark.parametrize("count", [0, 150, 250])
def test_in_list_and_join_lookups_return_same_rows(spark, count):
    source_df = spark.range(600).selectExpr(
        "nullif(id div 2, 299) AS key", "id % 2 AS part"
    )
    keys_df = source_df.filter(f"part = 1 AND (key < {count} OR key IS NULL)")
    assert collect_sorted_tuples(
        skew.fetch_by_keys(source_df, keys_df.union(keys_df), ["key", "part"])
    ) == [(key, 1) for key in range(count)]
    assert skew.fetch_by_keys(source_df, keys_df, ["key"]).count() == 2 * count


def test_version_range_lookup_avoids_full_registry_scan(spark, tmp_path, monkeypatch):
    dataset = Dataset(Location(spark, tmp_path / "claims"))
    version_names = [f"{number:05d}" for number in range(0, 2 * 33 * PAGE_ENTRIES, 2)]
    assert dataset.versions_between("0", "9") == []
    dataset.register([{"version": name} for name in version_names], {})
    opened_paths, read_json = [], Location.read_json
    monkeypatch.setattr(
        Location, "read_json", lambda path: opened_paths.append(path) or read_json(path)
    )
    for first, last in [
        ("00000", "00000"),
        ("00197", "00202"),
        ("06398", "06400"),
        ("06597", "7"),
    ]:
        opened_paths.clear()
        actual = [version.name for version in dataset.versions_between(first, last)]
        assert actual == [name for name in version_names if first <= name <= last]
        assert len(opened_paths) <= 9
