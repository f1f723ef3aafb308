"""Summary statistics for profiling training samples.

Cosine similarity statistics are faster when the `dimension` of the movie vectors is provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    avg,
    col,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    lit,
    percentile_approx,
    rint,
    stddev_samp,
    struct,
    when,
)

from matinee.functions.binding import evaluate_once
from matinee.functions.times import utc_day
from matinee.functions.vectors import cosine
from matinee.operators.ordering import top_n_overall
from matinee.operators.samples import VECTOR_COLUMNS

# 2^14 HyperLogLog buckets give a 0.8% standard error and are nearly exact at low cardinality.
_SKETCH_BITS = 14


def overview(samples: DataFrame, time_column: str = "rating_ts") -> DataFrame:
    """Return one row with the row count, time range and approximate user and movie counts."""
    return samples.agg(
        F.count("*").alias("total_rows"),
        F.min(time_column).alias("min_time"),
        F.max(time_column).alias("max_time"),
        *_approx_distinct_aggs(),
    )


def label_stats(samples: DataFrame) -> DataFrame:
    """Return one row with the exact moments and approximate quantiles of the label."""
    return samples.agg(
        F.count("*").alias("row_count"), *_distribution_aggs("label", "label")
    )


def compute_label_histogram(samples: DataFrame) -> DataFrame:
    return samples.groupBy(col("label").alias("label_value")).agg(
        F.count("*").alias("row_count")
    )


def activity_stats(samples: DataFrame) -> DataFrame:
    """Summarize sample counts per user and per movie, with one row for each entity type."""

    def compute_entity_stats(entity: str) -> DataFrame:
        return (
            samples.groupBy(f"{entity}_id")
            .count()
            .agg(
                lit(entity).alias("entity"),
                F.count("*").alias("num_entities"),
                F.min("count").alias("min_events"),
                F.max("count").alias("max_events"),
                avg("count").alias("avg_events"),
                stddev_samp("count").alias("std_events"),
                *_percentile_aggs("count", (50, 90, 99)),
            )
        )

    return compute_entity_stats("user").unionByName(compute_entity_stats("movie"))


def vector_shapes(
    samples: DataFrame, columns: Sequence[str] = VECTOR_COLUMNS
) -> DataFrame:
    """Return the min, max and exact median dimension of each vector column.

    `odd_rows` counts the rows whose dimension differs from the median.
    """
    sizes = samples.select([array_size(name).alias(name) for name in columns])
    unpivoted = sizes.unpivot([], None, "vector_column", "size")
    size_counts = unpivoted.groupBy("vector_column", "size").count()
    zero_counts = samples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("vector_column"), lit(0).alias("count")
    )
    window = Window.partitionBy("vector_column")
    reaches_median = 2 * F.sum("count").over(window.orderBy("size")) >= F.sum(
        "count"
    ).over(window)
    median = F.min(when(col("past_middle"), struct("size", "count")))
    return (
        size_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("past_middle", reaches_median)
        .groupBy("vector_column")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("size").alias("dim_min"),
            F.max("size").alias("dim_max"),
            median["size"].alias("dim_median"),
            (F.sum("count") - median["count"]).alias("odd_rows"),
        )
    )


def similarity_stats(samples: DataFrame, dimension: int | None = None) -> DataFrame:
    """Return one row summarizing the cosine similarity between user and movie vectors."""
    return _with_similarity(samples, dimension).agg(
        F.count("*").alias("row_count"),
        F.count("similarity").alias("scored_rows"),
        *_distribution_aggs("similarity", "sim"),
    )


def similarity_histogram(
    samples: DataFrame, dimension: int | None = None, num_bins: int = 20
) -> DataFrame:
    """Return label statistics per cosine similarity bin, with `num_bins` bins from 0 to 1.

    Similarities are rounded first so that floating-point error cannot change their bin.
    """
    return (
        _with_similarity(samples, dimension)
        .filter(col("similarity").isNotNull() & ~isnan("similarity"))
        .withColumn("similarity", rint(col("similarity") * 1e9) / 1e9)
        .groupBy(floor(col("similarity") * num_bins).cast("int").alias("bin_index"))
        .agg(
            F.count("*").alias("sample_count"),
            avg("label").alias("avg_label"),
            F.min("label").alias("min_label"),
            F.max("label").alias("max_label"),
            avg("similarity").alias("avg_cosine_sim"),
        )
        .selectExpr(
            "bin_index", f"bin_index / {num_bins} AS sim_bin", "* EXCEPT (bin_index)"
        )
    )


def time_extremes(
    samples: DataFrame, count: int = 5, time_column: str = "rating_ts"
) -> DataFrame:
    """Return the `count` earliest and latest timestamps, to help detect clock errors."""

    def top_times(name: str, order: Column) -> DataFrame:
        ranked = top_n_overall(
            samples.select(time_column).dropna(), [order], count, "rank_position"
        )
        return ranked.select(lit(name).alias("time_end"), "rank_position", time_column)

    return top_times("earliest", asc(time_column)).unionByName(
        top_times("latest", desc(time_column))
    )


def compute_daily_profile(
    samples: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Summarize volume, watch time and cosine similarity of online samples per UTC export day."""
    return (
        _with_similarity(samples, dimension)
        .groupBy(utc_day(col("export_time")).alias("export_day"))
        .agg(
            F.count("*").alias("total_rows"),
            avg("label").alias("avg_label"),
            avg("similarity").alias("avg_cosine_sim"),
            *_approx_distinct_aggs(),
            *_percentile_aggs("label", (50, 90), prefix="label_"),
        )
    )


def _with_similarity(samples: DataFrame, dimension: int | None) -> DataFrame:
    return samples.withColumn(
        "similarity", evaluate_once(cosine(*VECTOR_COLUMNS, dimension))
    )


def _approx_distinct_aggs() -> list[Column]:
    return [
        hll_sketch_estimate(hll_sketch_agg(f"{entity}_id", _SKETCH_BITS)).alias(
            f"approx_distinct_{entity}s"
        )
        for entity in ("user", "movie")
    ]


def _distribution_aggs(column: str, prefix: str) -> list[Column]:
    return [
        F.min(column).alias(f"{prefix}_min"),
        F.max(column).alias(f"{prefix}_max"),
        avg(column).alias(f"{prefix}_avg"),
        stddev_samp(column).alias(f"{prefix}_std"),
        *_percentile_aggs(column, (1, 10, 50, 90, 99)),
    ]


def _percentile_aggs(
    column: str, percentiles: Sequence[int], prefix: str = ""
) -> list[Column]:
    values = percentile_approx(column, [pct / 100 for pct in percentiles], 2000)
    return [values[i].alias(f"{prefix}p{pct:02d}") for i, pct in enumerate(percentiles)]
