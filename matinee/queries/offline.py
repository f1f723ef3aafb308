"""Queries that build, split and train on the offline training set."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from matinee.encoders import Encoder, HashingEncoder
from matinee.functions.labels import jittered_rating, rating_label
from matinee.operators import profiles, ratings, samples, splits
from matinee.operators.movie_vectors import MovieVectors
from matinee.plans import profiles as profile_jobs
from matinee.plans import splits as split_jobs
from matinee.plans.models import train_ranker
from matinee.plans.runs import run_offline
from matinee.plans.samples import SAMPLES_PER_FILE, build_offline_samples
from matinee.plans.workspace import Workspace
from matinee.queries.common import (
    movie_vectors,
    create_workspace,
    union_all,
    vectors_path,
)
from matinee.session import run_concurrently
from matinee.settings import RatingSettings
from matinee.sources.scratch import materialize, create_scratch_folder
from matinee.sources.tables import Tables
from matinee.sources.warehouse import append_to_table

# Samples before this timestamp go into a table's first load; the rest go into the second.
SECOND_LOAD_START = datetime(2020, 1, 1, tzinfo=timezone.utc)

_SAMPLE_KEY_COLUMNS = ("user_id", "future_event_order", "movie_id")


@dataclass(frozen=True)
class OfflineSampleInputs:
    """Inputs for building offline samples, for queries that do not need persisted profiles.

    `history` holds the `HISTORY_COLUMNS` of only those ratings that contribute to a user vector.
    """

    history: DataFrame
    future: DataFrame
    movies: MovieVectors

    @classmethod
    def of(
        cls, tables: Tables, settings: RatingSettings = RatingSettings()
    ) -> OfflineSampleInputs:
        def materialize_timeline() -> DataFrame:
            timeline = ratings.build_rating_timeline(tables.read("ratings"), settings)
            is_future = col("phase") == ratings.FUTURE
            filtered_df = timeline.filter(
                is_future | profiles.rating_weight().isNotNull()
            )
            # Null out these columns in history rows: profiles don't use them and they take the most space.
            future_only_columns = {
                name: when(is_future, col(name))
                for name in ("event_order", "rating_ts")
            }
            columns = (*samples.FUTURE_COLUMNS, "time_weight", "is_recent")
            return materialize(
                filtered_df.withColumns(future_only_columns).select(*columns),
                compact=True,
            )

        timeline_df, movies = run_concurrently(
            tables.spark, [materialize_timeline, lambda: movie_vectors(tables)]
        )
        is_history = col("time_weight").isNotNull()
        future = timeline_df.filter(~is_history).select(*samples.FUTURE_COLUMNS)
        return cls(
            timeline_df.filter(is_history).select(*profiles.HISTORY_COLUMNS),
            future,
            movies,
        )

    def users(self) -> DataFrame:
        return profiles.fuse_profiles(profiles.user_profiles(self.history, self.movies))

    def samples(self) -> DataFrame:
        return samples.offline_samples(self.future, self.users(), self.movies)

    def index(self) -> DataFrame:
        """Return the samples without their vector columns."""
        users = profiles.get_profile_eligible_users(self.history, self.movies)
        return samples.build_offline_sample_index(self.future, users, self.movies)


def publish_samples(tables: Tables, *configs: RatingSettings) -> Workspace:
    """Publish one offline sample version per config to a new workspace and return the workspace.

    Uses the default settings if no config is given.
    """

    def build_samples(settings: RatingSettings) -> DataFrame:
        return OfflineSampleInputs.of(tables, settings).samples()

    workspace, configs = create_workspace(tables.spark), configs or (RatingSettings(),)
    sample_dfs = run_concurrently(
        tables.spark, [partial(build_samples, settings) for settings in configs]
    )
    for settings, samples_df in zip(configs, sample_dfs):
        workspace.offline_samples.publish(
            samples_df,
            rows_per_file=SAMPLES_PER_FILE,
            inputs=tables.paths("ratings", "movie_embeddings"),
            parameters={"ratings": settings},
        )
    return workspace


def offline_samples_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profiles, then publish every future rating with its user and movie vectors."""
    tables = Tables(spark, data_dir)
    workspace = create_workspace(spark)
    profile_jobs.bootstrap_profiles(tables, vectors_path(tables), workspace)
    return build_offline_samples(vectors_path(tables), workspace).read()


def sample_versions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples with and without deduplicating ratings; summarize each registered version."""
    configs = RatingSettings(), RatingSettings(keep_latest_only=True)
    workspace = publish_samples(Tables(spark, data_dir), *configs)
    latest_name = workspace.offline_samples.latest_name()
    return union_all(
        version.read().agg(
            lit(version.name).alias("version_name"),
            lit(version.entry["row_count"]).cast("bigint").alias("row_count"),
            lit(version.name == latest_name).alias("is_latest"),
            count("*").alias("rows_read"),
            count_distinct("user_id").alias("distinct_users"),
            avg("label").alias("avg_label"),
        )
        for version in workspace.offline_samples.versions()
    )


def samples_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the samples to a new catalog table in two loads and return table statistics after each."""
    inputs = OfflineSampleInputs.of(Tables(spark, data_dir))
    users = materialize(inputs.users())
    table_name = f"matinee_{uuid.uuid4().hex}.offline_samples"
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    is_first_load = col("rating_ts") < int(SECOND_LOAD_START.timestamp())
    summaries, previous_row_count = [], 0
    for load_no, load_filter in enumerate((is_first_load, ~is_first_load), start=1):
        future = inputs.future.filter(load_filter)
        samples_df = samples.offline_samples(
            future, users, inputs.movies, users_stored=True
        )
        append_to_table(samples_df, table_name, warehouse_dir, SAMPLES_PER_FILE)
        summary = materialize(
            spark.table(table_name).agg(
                lit(load_no).alias("load_no"),
                (count("*") - previous_row_count).alias("rows_appended"),
                count("*").alias("table_rows"),
                count_distinct("user_id").alias("table_users"),
                avg("label").alias("table_avg_label"),
            )
        )
        summaries.append(summary)
        previous_row_count = summary.first().table_rows
    return union_all(summaries)


def rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid rating with its deterministically jittered value and soft label."""
    valid_df = ratings.clean_ratings(Tables(spark, data_dir).read("ratings"))
    jittered_df = valid_df.withColumn("rating_jittered", jittered_rating(col("rating")))
    return jittered_df.withColumn("label", rating_label(col("rating_jittered")))


def offline_dataset_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples, then a labelled 70/10/20 train/val/test split ordered by user."""
    version = split_jobs.split_offline(publish_samples(Tables(spark, data_dir)))
    columns = (*_SAMPLE_KEY_COLUMNS, *samples.VECTOR_COLUMNS, "label", "dataset_split")
    return split_jobs.read_splits(version).select(*columns)


def offline_dataset_split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples, then a split that holds out each user's later ratings."""
    version = split_jobs.split_offline_per_user(
        publish_samples(Tables(spark, data_dir))
    )
    return split_jobs.read_splits(version).select(
        "user_id",
        col("seq_order").cast("int"),
        "movie_id",
        *samples.VECTOR_COLUMNS,
        "rating_raw",
        "rating_jittered",
        "label",
        "dataset_split",
    )


def split_features_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all future ratings per user and join the sample vectors, keeping unmatched rows."""
    inputs = OfflineSampleInputs.of(Tables(spark, data_dir))
    workspace = create_workspace(spark)
    workspace.offline_samples.publish(inputs.samples(), rows_per_file=SAMPLES_PER_FILE)
    version = split_jobs.split_offline_per_user(workspace, ratings=inputs.future)
    matched_df = split_jobs.read_splits(version).withColumn("is_attached", lit(True))
    unmatched_df = version.read(split_jobs.LOST).withColumn("is_attached", lit(False))
    index_columns = (
        "user_id",
        "seq_order",
        "movie_id",
        "rating_ts",
        "label",
        "dataset_split",
    )
    combined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return combined_df.select(*index_columns, "is_attached", *samples.VECTOR_COLUMNS)


def offline_split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a global chronological split of the samples and return each sample's position."""
    source = _build_unpublished_source(Tables(spark, data_dir))
    index_df = split_jobs.split_offline_by_time(
        create_workspace(spark), source=source
    ).read("index")
    return index_df.select(
        *_SAMPLE_KEY_COLUMNS, "rating_ts", "sample_position", "label", "dataset_split"
    )


def split_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three offline split strategies, using the sample index without vector columns."""
    index_df = materialize(OfflineSampleInputs.of(Tables(spark, data_dir)).index())

    def split_by_order(sort_columns: tuple[str, ...]) -> DataFrame:
        boundaries = splits.GlobalCuts.of(
            index_df, sort_columns, carry=("movie_id", "label")
        )
        return samples.with_rating_labels(boundaries.index())

    strategies = {
        "stored_order": lambda: split_by_order(samples.OFFLINE_ORDER),
        "per_user": lambda: samples.with_rating_labels(
            splits.split_per_user(index_df), digest="md5"
        ),
        "by_time": lambda: split_by_order(split_jobs.TIME_ORDER),
    }
    labelled_df = union_all(
        split_df.select(
            lit(name).alias("split_strategy"),
            "dataset_split",
            "user_id",
            "movie_id",
            "label",
        )
        for name, split_df in zip(
            strategies, run_concurrently(spark, strategies.values())
        )
    )
    return splits.split_counts(labelled_df, list(strategies))


def rating_ranker_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preference model on the offline train split and return its held-out predictions."""
    source = _build_unpublished_source(Tables(spark, data_dir))
    workspace = create_workspace(spark)
    predictions = train_ranker(
        split_jobs.split_offline(workspace, source=source), workspace
    ).read()
    return predictions.select(
        *_SAMPLE_KEY_COLUMNS, "dataset_split", "label", "prediction"
    )


def offline_run_all(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Run every offline stage from the raw tables and return the row count of each dataset."""
    workspace = create_workspace(spark)
    training_set = run_offline(Tables(spark, data_dir), workspace, encoder)
    profiles_version = workspace.profiles.version()
    datasets = {
        "catalog": workspace.catalog.version().read(),
        "movie_vectors": workspace.movie_vectors.version().read(),
        "search_table": workspace.search_table.version().read(),
        "history_events": profiles_version.read(profile_jobs.HISTORY_EVENTS),
        "future_events": profiles_version.read(profile_jobs.FUTURE_EVENTS),
        "user_profiles": profiles_version.read(profile_jobs.USER_PROFILES),
        "preferred_profiles": workspace.preferred_profiles.version().read(),
        "samples": workspace.offline_samples.version().read(),
        **{name: training_set.read(name) for name in splits.SPLITS},
    }
    return union_all(
        df.agg(lit(name).alias("dataset_name"), count("*").alias("row_count"))
        for name, df in datasets.items()
    )


def _build_unpublished_source(tables: Tables) -> split_jobs.Source:
    return split_jobs.Source(
        OfflineSampleInputs.of(tables).samples(), str(tables.folder)
    )
