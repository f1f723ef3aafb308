"""JDBC reader for event logs stored in a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee import schemas
from matinee.sources.tables import conform_to_schema


def read_log_after(
    spark: SparkSession,
    url: str,
    log_name: str,
    cursor: int = 0,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read 'auth_events' or 'user_events' rows after `cursor` over JDBC, partitioned by ID range.

    The upper bound is captured first, so the result is stable while new rows are appended.
    """
    id_col = schemas.LOG_ID_COLUMNS[log_name]
    options = dict(properties or {})
    max_id_query = f"(SELECT MAX({id_col}) AS last_id FROM {log_name}) bounds"
    last_id = max(
        spark.read.jdbc(url, max_id_query, properties=options).first()[0] or cursor,
        cursor,
    )
    df = spark.read.jdbc(
        url, log_name, id_col, cursor, last_id + 1, connections, properties=options
    )
    return conform_to_schema(
        df.filter(col(id_col).between(cursor + 1, last_id)), log_name
    )
