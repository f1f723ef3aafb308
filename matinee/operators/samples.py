"""Build training samples, each with an interaction, user and movie vectors, and a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from matinee.functions.labels import jittered_rating, rating_label, watch_label
from matinee.functions.times import from_epoch_seconds
from matinee.operators.blocks import lookup_in_blocks
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.ordering import as_of_join
from matinee.operators.skew import LookupTable, lookup_join, lookup_join_all
from matinee.operators.snapshots import match_snapshots, filter_readable_snapshots
from matinee.settings import LabelSettings, OnlineSettings
from matinee.sources.scratch import materialize

# Key columns for each sample type, which also define the sort order for dataset splits.
OFFLINE_ORDER = ("user_id", "future_event_order")
ONLINE_ORDER = ("export_time", "event_id")

FUTURE_COLUMNS = ("user_id", "event_order", "movie_id", "rating", "rating_ts")
VECTOR_COLUMNS = ("user_embedding", "movie_embedding")


def offline_samples(
    future_df: DataFrame,
    users: DataFrame,
    movies: MovieVectors,
    users_stored: bool = False,
) -> DataFrame:
    """Inner join future ratings to their user and movie vectors; `label` is the raw rating.

    `users` is materialized first, unless `users_stored` indicates it is already read from files.
    """
    user_lookup = LookupTable(users.select("user_id", "user_embedding"), ["user_id"])
    lookups = [user_lookup.measured() if users_stored else user_lookup, movies.by_id()]
    return lookup_in_blocks(
        future_df, lookups, ["user_id"], ["user_id", "event_order"]
    ).select(
        "user_id",
        col("event_order").alias("future_event_order"),
        "movie_id",
        "rating_ts",
        from_epoch_seconds(col("rating_ts")).alias("event_time"),
        col("rating").alias("label"),
        *VECTOR_COLUMNS,
    )


def build_offline_sample_index(
    future_df: DataFrame, users: DataFrame, movies: MovieVectors
) -> DataFrame:
    """Return the rows of `offline_samples` without computing or attaching their vectors."""
    known_user_ratings = lookup_join(
        future_df, users.select("user_id"), ["user_id"], "left_semi"
    )
    return movies.attach(known_user_ratings, "left_semi").withColumnsRenamed(
        {"event_order": "future_event_order", "rating": "label"}
    )


def online_samples(
    exported_watches: DataFrame,
    snapshots: DataFrame,
    movies: MovieVectors,
    coverage: float = OnlineSettings.snapshot_coverage,
) -> DataFrame:
    """Join exported watches to the user vector as of export time; `label` is raw watch seconds.

    `snapshots` is the output of `load_snapshots`. Matching uses only the key columns, and vectors
    are then joined for the matched snapshots only.
    """
    matched = match_snapshots(exported_watches, snapshots, coverage).select(
        "export_time", "user_id", "snapshot_id"
    )
    vectors = snapshots.select(
        "user_id", "snapshot_id", col("embedding").alias("user_embedding")
    )
    user_vectors = matched.join(vectors, ["user_id", "snapshot_id"]).drop("snapshot_id")
    join_keys = ["export_time", "user_id"]
    events = exported_watches.select(
        *join_keys, "event_id", "movie_id", "watch_duration_seconds"
    )
    lookups = [LookupTable(user_vectors, join_keys), movies.by_id()]
    return lookup_in_blocks(
        events, lookups, join_keys, [*join_keys, "event_id"]
    ).select(
        "event_id",
        "export_time",
        "user_id",
        "movie_id",
        *VECTOR_COLUMNS,
        col("watch_duration_seconds").alias("label"),
    )


def build_point_in_time_samples(
    watches: DataFrame, stored_snapshots: DataFrame, movies: MovieVectors
) -> DataFrame:
    """Join each watch to the latest user vector written before both its event and ingestion time.

    This prevents label leakage: a vector taken at export time may already include the watch it is
    meant to predict. Snapshots are matched using only key columns, and both vectors are joined
    last.
    """
    join_keys = ["user_id", "snapshot_id"]
    readable = materialize(filter_readable_snapshots(stored_snapshots))
    snapshots = readable.select(*join_keys, col("created_at").alias("written_at"))
    vectors = readable.select(*join_keys, col("embedding").alias("user_embedding"))
    events = watches.select(
        "event_id",
        "user_id",
        "movie_id",
        col("watch_duration_seconds").alias("label"),
        least("event_time", "created_at").alias("known_at"),
    )
    matched = as_of_join(
        events,
        snapshots,
        ["user_id"],
        col("known_at"),
        col("written_at"),
        col("snapshot_id"),
    ).filter(col("snapshot_id").isNotNull())
    return lookup_join_all(
        matched, [LookupTable(vectors, join_keys), movies.by_id()]
    ).select("event_id", "user_id", "movie_id", "snapshot_id", *VECTOR_COLUMNS, "label")


def with_rating_labels(
    samples: DataFrame,
    settings: LabelSettings = LabelSettings(),
    digest: str = "blake2b",
) -> DataFrame:
    """Convert the rating in `label` to a soft label.

    Also adds `rating_raw` and `rating_jittered` if `settings.keep_source_label` is set.
    """
    rating = col("label")
    labelled = samples.withColumns(
        {
            "rating_raw": rating,
            "rating_jittered": jittered_rating(rating, settings, digest),
        }
    ).withColumn("label", rating_label(col("rating_jittered"), settings))
    if settings.keep_source_label:
        return labelled
    return labelled.drop("rating_raw", "rating_jittered")


def with_watch_labels(
    samples: DataFrame, settings: LabelSettings = LabelSettings()
) -> DataFrame:
    """Convert the watch seconds in `label` to a label in [0, 1].

    Also adds `watch_seconds_raw` if `settings.keep_source_label` is set.
    """
    seconds = col("label")
    source_columns = (
        {"watch_seconds_raw": seconds} if settings.keep_source_label else {}
    )
    return samples.withColumns(
        {**source_columns, "label": watch_label(seconds, settings)}
    )
