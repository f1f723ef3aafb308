"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

METADATA_COLUMNS = (
    "title",
    "original_title",
    "overview",
    "tagline",
    "genres",
    "keywords",
    "original_language",
    "spoken_languages",
    "production_countries",
    "production_companies",
    "adult",
    "release_date",
)

TABLES: dict[str, dict[str, str]] = {
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rating_ts": "bigint",
    },
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "movie_links": {"movie_id": "bigint", "imdb_id": "string", "tmdb_id": "bigint"},
    "movie_metadata": {
        "tmdb_id": "bigint",
        **dict.fromkeys(METADATA_COLUMNS, "string"),
    },
    "movie_tags": {"movie_id": "bigint", "tag": "string"},
    "delivered_files": {
        "file_name": "string",
        "file_kind": "string",
        "expected_md5": "string",
        "file_text": "string",
    },
    "user_events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "session_id": "string",
        "event_type": "string",
        "event_time": "timestamp",
        "watch_duration_seconds": "double",
        "created_at": "timestamp",
    },
    "auth_events": {
        "auth_event_id": "bigint",
        "user_id": "bigint",
        "session_id": "string",
        "event_type": "string",
        "event_time": "timestamp",
        "created_at": "timestamp",
        "metadata_json": "string",
    },
    "ingest_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "request_body": "string",
    },
    "user_snapshots": {
        "snapshot_id": "bigint",
        "user_id": "bigint",
        "embedding_version": "string",
        "upto_event_id": "bigint",
        "embedding": "string",
        "created_at": "timestamp",
    },
    "user_pointers": {"user_id": "bigint", "uri": "string"},
    "export_runs": {"export_version": "string"},
}

# Schemas of the raw provider files. The tags file has extra columns that no job reads.
RAW_FILE_SCHEMAS = {
    name: TABLES[name]
    for name in ("ratings", "movies", "movie_links", "movie_metadata")
}
RAW_FILE_SCHEMAS["movie_tags"] = {
    "user_id": "bigint",
    **TABLES["movie_tags"],
    "tag_ts": "bigint",
}

# Provider CSV headers that differ from the column name by more than case and underscores.
HEADER_ALIASES: dict[str, dict[str, str]] = {
    "ratings": {"rating_ts": "timestamp"},
    "movie_tags": {"tag_ts": "timestamp"},
    "movie_metadata": {"tmdb_id": "id"},
    "user_pointers": {"uri": "embeddinguri"},
}

# Columns that may be missing from a delivered file; they default to null.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {"movie_metadata": METADATA_COLUMNS}

# The sequential ID column that orders each event log.
LOG_ID_COLUMNS = {"auth_events": "auth_event_id", "user_events": "event_id"}


def get_table_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )


def get_dataframe_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
