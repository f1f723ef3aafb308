"""Data profiling queries for the offline and online samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from matinee.operators import profiling
from matinee.plans.reports import profile_samples
from matinee.queries import online
from matinee.queries.common import movie_vectors, union_all
from matinee.queries.offline import OfflineSampleInputs, publish_samples
from matinee.session import run_concurrently
from matinee.sources.tables import Tables

_OVERVIEW_SCHEMA = """
    overview array<struct<total_rows: bigint, min_time: bigint, max_time: bigint,
                          approx_distinct_users: bigint, approx_distinct_movies: bigint>>
"""


def offline_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the offline samples, write a JSON profiling report and return its overview."""
    report_path = profile_samples(publish_samples(Tables(spark, data_dir)))
    return spark.read.json(str(report_path), _OVERVIEW_SCHEMA, multiLine=True).select(
        inline("overview")
    )


def sample_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, standard deviation and quantiles of the offline sample ratings."""
    return profiling.label_stats(_build_offline_index(spark, data_dir))


def sample_label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offline samples for each rating value."""
    return profiling.compute_label_histogram(_build_offline_index(spark, data_dir))


def sample_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and maximum number of offline samples per user and per movie."""
    return profiling.activity_stats(_build_offline_index(spark, data_dir))


def sample_similarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the similarity between user and movie vectors in the offline samples."""
    inputs = OfflineSampleInputs.of(Tables(spark, data_dir))
    return profiling.similarity_stats(inputs.samples(), inputs.movies.dimension)


def sample_similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per cosine similarity bucket.

    If the mean does not increase with similarity, the vectors have no predictive signal.
    """
    inputs = OfflineSampleInputs.of(Tables(spark, data_dir))
    return profiling.similarity_histogram(inputs.samples(), inputs.movies.dimension)


def sample_time_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest rating timestamps in the offline samples."""
    return profiling.time_extremes(_build_offline_index(spark, data_dir))


def sample_vector_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vector dimensions in both sample datasets; training requires them to be uniform."""
    tables = Tables(spark, data_dir)
    builders = {
        "offline": lambda: OfflineSampleInputs.of(tables).samples(),
        "online": lambda: online.build_all_samples(tables, movie_vectors(tables)),
    }
    return union_all(
        profiling.vector_shapes(df).select(lit(name).alias("dataset_name"), "*")
        for name, df in zip(builders, run_concurrently(spark, builders.values()))
    )


def online_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics of the online samples for drift monitoring."""
    tables = Tables(spark, data_dir)
    movies = movie_vectors(tables)
    return profiling.compute_daily_profile(
        online.build_all_samples(tables, movies), movies.dimension
    )


def _build_offline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return OfflineSampleInputs.of(Tables(spark, data_dir)).index()
