"""The validated movie vector table shared by profiles, samples and search."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
)

from matinee.errors import InputError, find_first_column
from matinee.functions.vectors import is_zero, unit_length, parse_vector_column
from matinee.operators.skew import LookupTable, lookup_join, lookup_join_all

# Accepted source column names for the id and the vector, in order of preference.
ID_COLUMNS = ("movie_id", "movieId", "movieID")
VECTOR_COLUMNS = ("movie_embedding", "embedding", "vector")


@dataclass(frozen=True)
class MovieVectors:
    """One `embedding` of length `dimension` per `movie_id`; `max_rows` is an upper bound on the row count."""

    rows: DataFrame
    dimension: int
    max_rows: int

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `movie_embedding` onto `facts` by `movie_id`."""
        return lookup_join_all(facts, [self.by_id()], how)

    def by_id(self) -> LookupTable:
        embeddings = self.rows.select(
            "movie_id", col("embedding").alias("movie_embedding")
        )
        row_bytes = 64 + 9 * self.dimension
        return LookupTable(
            embeddings, ["movie_id"], self.max_rows * row_bytes, row_bytes
        )

    def without_zeros(self) -> MovieVectors:
        """Filter out zero vectors, which have no direction."""
        return replace(self, rows=self.rows.filter(~is_zero(col("embedding"))))


def load_movie_vectors(raw_vectors: DataFrame, keep: str = "last") -> MovieVectors:
    """Deduplicate to one valid vector per movie; raise `InputError` if no vector is valid.

    The dimension is inferred from the first parseable row. Among a movie's rows with that
    dimension, `keep` selects the 'last' or 'first' by `row_no`, or by storage order if that column
    is absent.
    """
    id_column = find_first_column(raw_vectors, ID_COLUMNS, "the movie vector table")
    vector_column = find_first_column(
        raw_vectors, VECTOR_COLUMNS, "the movie vector table"
    )
    row_no = (
        col("row_no")
        if "row_no" in raw_vectors.columns
        else monotonically_increasing_id()
    )
    standardized = raw_vectors.select(
        col(id_column).try_cast("bigint").alias("movie_id"),
        row_no.alias("row_no"),
        col(vector_column).alias("embedding"),
    )
    parsed = parse_vector_column(standardized, "embedding").dropna(
        subset=["movie_id", "embedding"]
    )

    (stats,) = parsed.agg(min_by(size("embedding"), "row_no"), count("*")).collect()
    dimension, parsed_count = stats
    if not parsed_count:
        raise InputError("the movie vector table has no usable vector")

    agg_fn = {"last": max_by, "first": min_by}[keep]
    deduplicated = (
        parsed.filter(size("embedding") == dimension)
        .groupBy("movie_id")
        .agg(
            agg_fn("row_no", "row_no").alias("row_no"),
            agg_fn("embedding", "row_no").alias("embedding"),
            count("*").alias("valid_rows"),
        )
    )
    return MovieVectors(deduplicated, dimension, parsed_count)


def search_table(movies: MovieVectors, normalize: bool = True) -> DataFrame:
    """Return the vectors as float32. When normalized, their inner product equals cosine similarity."""
    embedding = unit_length(col("embedding")) if normalize else col("embedding")
    return movies.rows.select(
        "movie_id",
        embedding.cast("array<float>").alias("embedding"),
        lit(movies.dimension).alias("embedding_dim"),
    )


def find_missing_vectors(
    ratings: DataFrame, watches: DataFrame, raw_vectors: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report rated or watched movies with no valid vector, with the cause and affected row and user counts."""
    raw_movie_id = col(
        find_first_column(raw_vectors, ID_COLUMNS, "the movie vector table")
    )
    stages = [
        catalog.select("movie_id", lit(1).alias("stage")),
        raw_vectors.select(raw_movie_id.try_cast("bigint"), lit(2)),
        load_movie_vectors(raw_vectors).rows.select("movie_id", lit(3)),
    ]
    max_stages = (
        stages[0].union(stages[1]).union(stages[2]).groupBy("movie_id").max("stage")
    )
    causes = lit(["unknown_movie", "not_encoded", "unusable_vector"])

    interactions = ratings.select(
        "movie_id", "user_id", lit(True).alias("is_rating")
    ).union(watches.select("movie_id", "user_id", lit(False)))
    return (
        lookup_join(
            interactions, max_stages.toDF("movie_id", "stage"), ["movie_id"], "left"
        )
        .withColumn("cause", get(causes, coalesce("stage", lit(0))))
        .filter(col("cause").isNotNull())
        .groupBy("movie_id", "cause")
        .agg(
            count_if("is_rating").alias("rating_rows"),
            count_if(~col("is_rating")).alias("watch_rows"),
            count_distinct("user_id").alias("affected_users"),
        )
    )
