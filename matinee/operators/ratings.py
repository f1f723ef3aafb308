"""Clean ratings and split each user's timeline into history and future phases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_samp,
    struct,
    when,
)

from matinee.functions.times import SECONDS_PER_DAY, from_epoch_seconds
from matinee.operators.ordering import OrderedGroups
from matinee.operators.skew import HotKeys
from matinee.settings import ProfileSettings, RatingSettings
from matinee.sources.tables import conform_to_schema

HISTORY = "history"
FUTURE = "future"

TIMELINE_COLUMNS = (
    "user_id",
    "phase",
    "event_order",
    "movie_id",
    "rating",
    "rating_ts",
    "event_time",
)
FEATURE_COLUMNS = ("is_positive", "rating_centered", "time_weight", "is_recent")


def rating_validation_status(settings: RatingSettings = RatingSettings()) -> Column:
    """Classify a row as 'null_value' (incomplete), 'invalid' (bad rating or time) or 'kept'."""
    status_if_complete = when(_is_valid(settings), "kept").otherwise("invalid")
    return when(_is_complete(), status_if_complete).otherwise("null_value")


def validation_count_aggs(
    settings: RatingSettings = RatingSettings(),
) -> dict[str, Column]:
    """Return aggregates that count raw ratings in total and by validation status."""
    status = rating_validation_status(settings)
    return {
        "rows_in": count("*"),
        "rows_dropped_null": count_if(status == "null_value"),
        "rows_dropped_invalid": count_if(status == "invalid"),
        "rows_out": count_if(status == "kept"),
    }


def count_ratings_per_user(
    raw_df: DataFrame, settings: RatingSettings = RatingSettings()
) -> DataFrame:
    """Return each user's `validation_count_aggs` and timeline length before the split (`events`)."""
    count_fn = count_distinct if settings.keep_latest_only else count
    event_count = count_fn(
        when(rating_validation_status(settings) == "kept", col("movie_id"))
    )
    aggs = validation_count_aggs(settings) | {"events": event_count}
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    return conform_to_schema(raw_df, "ratings").groupBy("user_id").agg(*aliased_aggs)


def clean_ratings(
    raw_df: DataFrame, settings: RatingSettings = RatingSettings()
) -> DataFrame:
    """Return the complete, valid ratings. Raises if any of the four required columns is missing."""
    return conform_to_schema(raw_df, "ratings").filter(
        _is_complete() & _is_valid(settings)
    )


def keep_latest(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, and add a `times_rated` count.

    Timestamp ties are broken by the higher rating.
    """
    latest = F.max(struct("rating_ts", "rating"))
    return ratings.groupBy("user_id", "movie_id").agg(
        latest["rating"].alias("rating"),
        latest["rating_ts"].alias("rating_ts"),
        count("*").alias("times_rated"),
    )


def build_rating_timeline(
    raw_df: DataFrame,
    settings: RatingSettings = RatingSettings(),
    profile_settings: ProfileSettings = ProfileSettings(),
    user_counts: DataFrame | None = None,
) -> DataFrame:
    """Clean ratings and split each user's ratings chronologically into history and future.

    Profiles are built from the history and training samples from the future, which prevents label
    leakage. Users with too few ratings are dropped. History rows also get the features used to
    weight them in a profile; these are null for future rows. Pass stored `user_counts` from
    `count_ratings_per_user` to skip the scan for hot keys.
    """
    ratings = clean_ratings(raw_df, settings)
    deduplicate = keep_latest if settings.keep_latest_only else None

    group_keys = ["user_id"]
    if user_counts is None:
        hot_keys = HotKeys.of(ratings, group_keys)
    else:
        hot_keys = HotKeys.of_counts(user_counts, group_keys, "rows_out")
    in_history = col("place") <= col("history_size")
    ranked = (
        OrderedGroups.around(
            hot_keys,
            ratings,
            group_keys,
            ["rating_ts", "movie_id", "rating"],
            deduplicate,
        )
        .with_row_number("place", "total")
        .transform(lambda df: _with_history_size(df, settings))
        .with_totals(
            history_mean=avg(when(in_history, col("rating"))),
            history_end=F.max(when(in_history, col("rating_ts"))),
        )
        .rows()
    )
    phase_offset = when(in_history, 0).otherwise(col("history_size"))
    age_days = (col("history_end") - col("rating_ts")) / SECONDS_PER_DAY
    features = {
        "is_positive": col("rating") >= profile_settings.positive_rating,
        "rating_centered": col("rating") - col("history_mean"),
        "time_weight": F.pow(0.5, age_days / max(profile_settings.half_life_days, 1.0)),
        "is_recent": col("place")
        > col("history_size") - profile_settings.recent_ratings,
    }
    return ranked.withColumns(
        {
            "phase": when(in_history, HISTORY).otherwise(FUTURE),
            "event_order": (col("place") - phase_offset).cast("int"),
            "event_time": from_epoch_seconds(col("rating_ts")),
            **{name: when(in_history, value) for name, value in features.items()},
        }
    ).select(*TIMELINE_COLUMNS, *FEATURE_COLUMNS)


def history_events(timeline: DataFrame) -> DataFrame:
    return timeline.filter(col("phase") == HISTORY).drop("phase")


def future_events(timeline: DataFrame) -> DataFrame:
    return timeline.filter(col("phase") == FUTURE).drop("phase", *FEATURE_COLUMNS)


def compute_user_stats(timeline: DataFrame) -> DataFrame:
    """Return one row per user with rating counts, history rating statistics and activity span."""
    in_history = col("phase") == HISTORY
    history_rating = when(in_history, col("rating"))
    first_ts = F.min("rating_ts")
    last_ts = F.max("rating_ts")
    return timeline.groupBy("user_id").agg(
        count("*").alias("num_total"),
        count_if(in_history).alias("num_history"),
        count_if(~in_history).alias("num_future"),
        first_ts.alias("first_ts"),
        F.max(when(in_history, col("rating_ts"))).alias("last_history_ts"),
        last_ts.alias("last_ts"),
        avg(history_rating).alias("avg_history_rating"),
        coalesce(stddev_samp(history_rating), lit(0.0)).alias("std_history_rating"),
        ((last_ts - first_ts) / SECONDS_PER_DAY).alias("activity_span_days"),
        log1p(count_if(in_history)).alias("profile_confidence"),
    )


def _is_complete() -> Column:
    not_null_sql = (
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL"
    )
    return expr(f"{not_null_sql} AND rating IS NOT NULL AND NOT isnan(rating)")


def _is_valid(settings: RatingSettings) -> Column:
    if not settings.drop_invalid:
        return lit(True)
    in_range = col("rating").between(settings.min_rating, settings.max_rating)
    return in_range & (col("rating_ts") > 0)


def _with_history_size(df: DataFrame, settings: RatingSettings) -> DataFrame:
    total = col("total")
    size = col("history_size")
    target_size = greatest(
        floor(total * settings.history_ratio), lit(settings.min_history)
    )
    return df.withColumn(
        "history_size", least(target_size, total - settings.min_future)
    ).filter(
        (total >= settings.min_total)
        & (size >= max(settings.min_history, 1))
        & (size < total)
    )
