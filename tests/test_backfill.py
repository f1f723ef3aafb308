"""Test backfilled user vectors against an incremental replay, and check their partitioning."""

import math
import random

import numpy as np
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    timestamp_millis,
)

from matinee.operators import histories
from matinee.operators.histories import build_histories_by_minute
from matinee.operators.watches import compute_historical_user_vectors
from matinee.plans.events import backfill_user_vectors
from matinee.settings import OnlineSettings
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    movie_vectors,
    corrupt_files,
    collect_shuffle_and_sort_stats,
    table,
    collect_sorted_tuples,
    watch,
)

VECTORS = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [-2.0, 5.0]}


def simulate_incremental_refresh(rows):
    """Yield the user vectors an online service would produce by refreshing every minute."""
    refreshes = [
        (row[1], math.floor((row[7] - START_TIME).total_seconds() / 60) + 1)
        for row in rows
    ]
    last_refresh = {}
    for user, minute in sorted(set(refreshes)):
        arrived = [
            row
            for row, (row_user, due_minute) in zip(rows, refreshes)
            if row_user == user and due_minute <= minute
        ]
        recent = [row for row in arrived if row[5] >= at(minute - 720 * 60)]
        history = sorted(recent, key=lambda row: (row[5], row[0]))[-200:]
        if weighted_vectors := [
            (VECTORS[row[2]], max(row[6], 30)) for row in history if row[2] in VECTORS
        ]:
            mean = np.average(
                [vector for vector, _ in weighted_vectors],
                0,
                [weight for _, weight in weighted_vectors],
            )
            max_event_id = max(row[0] for row in history)
            yield user, at(minute), mean.tolist(), len(
                history
            ), max_event_id, last_refresh.get(user)
            last_refresh[user] = at(minute)


def test_historical_vectors_match_replay_with_late_events_and_history_limits(spark):
    rng, rows = random.Random(3), []
    for event_id in range(900):
        arrival = rng.choice([59.5, 60, 1439, 5000]) + rng.choice(
            [0, 0, rng.uniform(0, 200)]
        )
        minute = arrival - rng.choice([0, 0, 7, -300, 7200, 50_000])
        user = rng.choice([7, 7, 7, 1, 2])
        movie = rng.randint(1, 4)
        seconds = rng.randint(0, 99)
        rows.append(watch(event_id, user, movie, "s", minute, seconds, arrival))
    # The first event is exactly 720 hours old at its refresh, and outside the lookback at the next.
    rows += [
        watch(1000, 9, 1, minute=1 - 720 * 60, arrival=0),
        watch(1001, 9, 2, minute=1),
    ]
    actual_df = compute_historical_user_vectors(
        table(spark, "user_events", rows), movie_vectors(spark, VECTORS)
    )
    expected = list(simulate_incremental_refresh(rows))
    assert_same_rows(collect_sorted_tuples(actual_df.drop("later_refreshes")), expected)
    assert [row[2] for row in expected[-2:]] == [VECTORS[1], VECTORS[2]]
    assert max(row[3] for row in expected) == 200


def test_historical_vectors_match_replay_with_short_spans_and_shuffle_join(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(histories, "SPAN_WATCHES", 70)
    rng, rows = random.Random(4), []
    for event_id in range(700):
        arrival = rng.choice([600, rng.uniform(0, 1500)])
        minute = arrival - rng.choice([0, 7, -300, 42_900])
        user, movie = event_id % 9 // 8, rng.randint(1, 4)
        rows.append(watch(event_id, user, movie, "s", minute, 50, arrival))
    actual_df = compute_historical_user_vectors(
        table(spark, "user_events", rows), movie_vectors(spark, VECTORS)
    )
    assert_same_rows(
        collect_sorted_tuples(actual_df.drop("later_refreshes")),
        list(simulate_incremental_refresh(rows)),
    )


def test_watch_event_is_shuffled_once_across_overlapping_histories(spark, no_broadcast):
    events_df = table(
        spark, "user_events", [watch(i, 1, 1 + i % 3, minute=i) for i in range(400)]
    )
    histories_df = build_histories_by_minute(
        events_df, 200, [movie_vectors(spark, VECTORS).by_id()]
    )
    assert (
        histories_df.filter("movie_embedding IS NOT NULL").count()
        == 200 * 201 // 2 + 200 * 200
    )
    assert max(n for _, n in collect_shuffle_and_sort_stats(histories_df)) == 400


def test_hot_user_day_is_spread_across_partitions_without_row_explosion(spark):
    event_time = timestamp_millis(col("event_id") * 300)
    event_ids = explode(sequence(lit(0).cast("bigint"), lit(200 * 1440 - 1)))
    events_df = table(spark, "user_events", [watch(0)]).withColumn(
        "event_id", event_ids
    )
    histories_df = build_histories_by_minute(
        events_df.withColumns({"event_time": event_time, "created_at": event_time}), 200
    )
    partition_sizes = [
        n
        for _, n in collect_sorted_tuples(
            histories_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 200 * 1440
        and max(partition_sizes) <= sum(partition_sizes) / 3
    )


def test_current_vectors_read_only_partitions_referenced_by_pointers(
    spark, out, tmp_path
):
    rows = [
        watch(1, 1, 1, minute=0),
        watch(2, 2, 1, minute=1),
        watch(3, 1, 2, minute=2),
    ]
    movies = movie_vectors(spark, VECTORS)
    settings = OnlineSettings(partition_watches=1)
    backfill_user_vectors(table(spark, "user_events", rows), movies, out, settings)
    store = out.user_vectors
    assert corrupt_files(tmp_path.glob("**/stored_in=2025-04-01-10-01/*.parquet"))
    assert collect_sorted_tuples(store.current(), "user_id", "embedding") == [
        (1, [0.5, 0.5]),
        (2, [1.0, 0.0]),
    ]
    assert corrupt_files(tmp_path.glob("**/stored_in=2025-04-01-10-03/*.parquet"))
    single_user_df = store.current(spark.sql("SELECT 2L AS user_id"))
    assert collect_sorted_tuples(single_user_df, "embedding_version") == [
        ("2025-04-01-10-02",)
    ]
