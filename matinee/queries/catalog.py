"""Queries on the movie catalog and movie vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from matinee.encoders import Encoder, HashingEncoder
from matinee.operators import catalog, encoding
from matinee.operators.movie_vectors import find_missing_vectors
from matinee.operators.ratings import clean_ratings
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.plans import catalog as jobs
from matinee.queries.common import movie_vectors, create_workspace, vectors_path
from matinee.sources.tables import Tables


def catalog_entries(tables: Tables) -> DataFrame:
    """Return the catalog rows without persisting them."""
    return catalog.keep_described(
        catalog.with_documents(jobs.read_enriched_movies(tables))
    )


def metadata_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and extra whitespace from the metadata's free-text columns."""
    text_df = (
        Tables(spark, data_dir)
        .read("movie_metadata")
        .select("tmdb_id", *catalog.TEXT_CELLS)
    )
    return catalog.clean_text_columns(ensure_parallelism(text_df))


def movie_genres_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's cleaned title and deduplicated list of genres."""
    return catalog.parse_movies(Tables(spark, data_dir).read("movies"))


def metadata_lists_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata's list columns, whichever text format each value uses."""
    raw_lists_df = (
        Tables(spark, data_dir)
        .read("movie_metadata")
        .select("tmdb_id", *catalog.LIST_CELLS)
    )
    return catalog.parse_list_columns(ensure_parallelism(raw_lists_df))


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent user tags for each movie."""
    return catalog.top_tags(Tables(spark, data_dir).read("movie_tags"))


def linked_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata rows referenced by the links table."""
    metadata, links = Tables(spark, data_dir).read_all("movie_metadata", "movie_links")
    return catalog.linked_metadata(metadata, links)


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie joined with its link, metadata and top tags."""
    return jobs.read_enriched_movies(Tables(spark, data_dir))


def movie_year_and_adult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's normalized release year and adult label."""
    attributes_df = catalog.derive_attributes(catalog_enrich(spark, data_dir))
    return attributes_df.select("movie_id", "title", "release_year", "adult_label")


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one text document per movie that combines all of its catalog fields."""
    documents = catalog.with_documents(catalog_enrich(spark, data_dir))
    return documents.select("movie_id", "embedding_text")


def movie_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the catalog of movies that have enough content to encode."""
    return jobs.build_catalog(Tables(spark, data_dir), create_workspace(spark)).read()


def movie_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoder input: one labeled snippet per catalog entry and non-empty field."""
    return encoding.field_texts(catalog_entries(Tables(spark, data_dir)))


def field_texts_encode(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Encode each distinct snippet and count its occurrences in the catalog."""
    snippets = movie_field_texts(spark, data_dir)
    snippet_counts = snippets.groupBy("snippet").agg(count("*").alias("use_count"))
    return encoding.encode_texts(ensure_parallelism(snippet_counts), encoder)


def movie_embeddings_build(
    spark: SparkSession, data_dir: str, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Build the catalog, then publish one blended, L2-normalized vector per entry."""
    workspace = create_workspace(spark)
    jobs.build_catalog(Tables(spark, data_dir), workspace)
    return jobs.build_movie_vectors(workspace, encoder).read()


def movie_vectors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid input vector for each movie."""
    return movie_vectors(Tables(spark, data_dir)).rows


def search_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie vectors L2-normalized and in single precision."""
    input_path = vectors_path(Tables(spark, data_dir))
    return jobs.build_search_table(input_path, create_workspace(spark)).read()


def movie_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the approximate search index and return each movie with its cell's centroid."""
    version = jobs.build_cell_index(
        vectors_path(Tables(spark, data_dir)), create_workspace(spark)
    )
    cell_assignments = lookup_join(version.read(), version.read("cells"), ["cell_id"])
    return cell_assignments.select(
        "movie_id", "cell_id", "centroid", "squared_distance"
    )


def missing_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose ratings and watches yield no samples because the vector is missing."""
    table_names = ("ratings", "user_events", "movie_embeddings", "movies")
    ratings, *other_dfs = Tables(spark, data_dir).read_all(*table_names)
    return find_missing_vectors(clean_ratings(ratings), *other_dfs)
