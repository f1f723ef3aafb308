"""Batch generation of recommendation candidates, with one row per user and `rank_position`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from matinee.functions.numbers import uniform
from matinee.functions.vectors import cosine
from matinee.operators.blocks import lookup_in_blocks
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.ordering import top_n_per_key
from matinee.operators.skew import LookupTable, lookup_join_all
from matinee.settings import CandidateSettings, ProfileSettings
from matinee.sources.scratch import materialize

CANDIDATE_COLUMNS = ("user_id", "rank_position", "category", "movie_id", "score")


def get_known_users(auth: DataFrame, watches: DataFrame) -> DataFrame:
    return auth.select("user_id").union(watches.select("user_id")).distinct()


def build_popular_candidates(
    users: DataFrame, popular: DataFrame, count: int = CandidateSettings.popular
) -> DataFrame:
    """Return the top `count` popular movies for every user, scored by watch time."""
    top_movies = popular.filter(col("rank_position") <= count).withColumn(
        "category", lit("popular")
    )
    entries = top_movies.agg(collect_list(struct(*CANDIDATE_COLUMNS[1:]))).scalar()
    return users.select("user_id", entries.alias("entries")).select(
        "user_id", inline("entries")
    )


def build_embedding_candidates(neighbors: DataFrame) -> DataFrame:
    """Convert vector search results to the candidate schema."""
    return neighbors.withColumn("category", lit("embedding")).select(*CANDIDATE_COLUMNS)


def recommend(
    users: DataFrame,
    neighbors: DataFrame,
    popular: DataFrame,
    count: int = CandidateSettings.popular,
) -> DataFrame:
    """Recommend nearest-neighbor movies, falling back to popular movies for users with none."""
    matched_users = neighbors.filter(col("rank_position") == 1)
    fallback_users = users.join(matched_users, "user_id", "left_anti")
    return build_embedding_candidates(neighbors).unionByName(
        build_popular_candidates(fallback_users, popular, count)
    )


def with_embeddings(
    candidates: DataFrame, users: DataFrame, movies: MovieVectors
) -> DataFrame:
    """Add `user_embedding` and `movie_embedding` to embedding candidates; popular ones get nulls.

    `users` must have one `embedding` per `user_id`.
    """
    rows = candidates.select(*CANDIDATE_COLUMNS)
    is_embedding = col("category") == "embedding"
    user_embeddings = users.select("user_id", col("embedding").alias("user_embedding"))
    lookup_tables = [LookupTable(user_embeddings, ["user_id"]), movies.by_id()]
    enriched = lookup_join_all(rows.filter(is_embedding), lookup_tables, "left")
    combined = enriched.unionByName(
        rows.filter(~is_embedding), allowMissingColumns=True
    )
    return combined.select(*CANDIDATE_COLUMNS, "user_embedding", "movie_embedding")


def rank_by_prediction(scored: DataFrame) -> DataFrame:
    """Rank each user's candidates by `prediction`, using `retrieval_rank` for ties and nulls."""
    rank_window = Window.partitionBy("user_id").orderBy(
        desc("prediction"), "retrieval_rank"
    )
    retrieval_rank = col("rank_position").alias("retrieval_rank")
    projected = scored.select(
        "user_id", "movie_id", "category", retrieval_rank, "prediction"
    )
    return projected.withColumn("rank_position", row_number().over(rank_window))


def merge_candidates(primary: DataFrame, secondary: DataFrame, count: int) -> DataFrame:
    """Fill each user's primary list up to `count` from the secondary list, deduplicating by movie.

    Scores are not comparable across lists, so only ranks are used.
    """
    combined = primary.withColumn("list_no", lit(1)).unionByName(
        secondary.withColumn("list_no", lit(2))
    )
    sort_columns = ["list_no", "rank_position"]
    deduplicated = top_n_per_key(
        combined.repartition("user_id"),
        ["user_id", "movie_id"],
        sort_columns,
        1,
        "copy_no",
    )
    merged = top_n_per_key(
        deduplicated, ["user_id"], sort_columns, count, "rank_position"
    )
    return merged.select("user_id", "rank_position", "movie_id", "category", "score")


def rerank(
    candidates: DataFrame,
    profiles: DataFrame,
    movies: MovieVectors,
    noise: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Rerank by cosine similarity to the user's profile `embedding`, plus noise for exploration.

    If the user or movie has no embedding, the candidate's original score is used as `base_score`.
    """
    has_embeddings = col("embedding").isNotNull() & col("movie_embedding").isNotNull()
    similarity = coalesce(
        cosine("embedding", "movie_embedding", movies.dimension), lit(0.0)
    )
    base_score = when(has_embeddings, similarity).otherwise(col("score"))
    jitter = (2 * uniform(seed, "user_id", "movie_id") - 1) * noise
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "movie_id")
    deduplicated = (
        candidates.repartition("user_id").groupBy("user_id", "movie_id").max("score")
    )
    pairs = materialize(deduplicated.toDF("user_id", "movie_id", "score"))
    lookup_tables = [
        LookupTable(profiles.select("user_id", "embedding"), ["user_id"]),
        movies.by_id(),
    ]
    return (
        lookup_in_blocks(pairs, lookup_tables, ["user_id"], how="left")
        .select("user_id", "movie_id", base_score.alias("base_score"))
        .withColumn("score", col("base_score") + jitter)
        .withColumn("rank_position", row_number().over(rank_window))
    )


def get_liked_movies(
    holdout_ratings: DataFrame, min_rating: float = ProfileSettings.positive_rating
) -> DataFrame:
    """Return the distinct (user, movie) pairs with a rating of at least `min_rating`."""
    return (
        holdout_ratings.filter(col("rating") >= min_rating)
        .select("user_id", "movie_id")
        .distinct()
    )


def compute_hit_rates(neighbors: DataFrame, liked: DataFrame) -> DataFrame:
    """Compute hits, recall and first hit rank for each user with both candidates and liked movies."""
    relevant_counts = liked.groupBy("user_id").agg(
        F.count("*").alias("relevant_movies")
    )
    hit_rank = when(col("is_liked"), col("rank_position"))
    hits = (
        neighbors.join(
            liked.withColumn("is_liked", lit(True)), ["user_id", "movie_id"], "left"
        )
        .groupBy("user_id")
        .agg(
            F.count(hit_rank).cast("int").alias("hits"),
            F.min(hit_rank).alias("first_hit_rank"),
        )
    )
    recall = (col("hits") / col("relevant_movies")).alias("recall")
    return hits.join(relevant_counts, "user_id").select(
        "user_id", "relevant_movies", "hits", recall, "first_hit_rank"
    )
