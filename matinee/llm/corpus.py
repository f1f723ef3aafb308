"""Corpus table access and shared handling of null, malformed and duplicate rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by

from matinee.errors import InputError
from matinee.llm.columns import pack_rows, unpack_rows
from matinee.operators.skew import lookup_join
from matinee.session import configure

TOKENIZER_DIR = "TOKENIZER_DIR"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply `configure` with a default Arrow batch size that stays small after tokenization."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise InputError(f"set {TOKENIZER_DIR} to the folder that holds {filename}")
    return Path(directory, filename)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose results are keyed by it.

    Rows with a null ID cannot be referenced and are dropped. Among rows that share an ID, the one
    whose text sorts last is kept. If IDs are already unique, the check reads only that column.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.count() == 0:
        return docs_with_id
    duplicate_rows = lookup_join(
        pack_rows(docs_with_id, doc_id=col("doc_id")),
        duplicate_ids,
        ["doc_id"],
        "left_semi",
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", sanitize_text("row.text")).alias("row")
    )
    return exclude_ids(docs_with_id, duplicate_ids).union(unpack_rows(deduplicated))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`, a DataFrame of distinct IDs."""
    return unpack_rows(
        lookup_join(pack_rows(docs, doc_id=col("doc_id")), ids, ["doc_id"], "left_anti")
    )
