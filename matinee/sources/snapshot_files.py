"""Read user vectors from the JSON and Parquet files referenced by a pointer table.

Spark's readers need the paths on the driver and a single type per column. Here the paths stay in a
DataFrame: tasks open the distinct files, large Parquet files are split by row group, and each file
may have its own schema and store its vectors as arrays or as JSON strings.

Most rows in an old file are no longer referenced. Each task therefore gets a bounded-size filter of
the users who still point to its file. It uses the filter to skip the vectors of row groups with no
matches and to drop unreferenced rows before the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.functions.numbers import parse_whole_part
from matinee.functions.vectors import parse_vector_column
from matinee.operators.skew import lookup_join
from matinee.operators.snapshots import VECTOR_COLUMNS
from matinee.session import get_task_count
from matinee.sources.scratch import materialize
from matinee.sources.task_files import open_file

_VECTOR_TYPE = pa.list_(pa.float64())
_RAW_ROW_SCHEMA = pa.schema(
    {"uri": pa.string(), "piece": pa.int32(), "row": pa.int64(), "problem": pa.string()}
    | {"user_id": pa.string(), "is_anyones": pa.bool_()}
    | {f"{name}_text": pa.string() for name in VECTOR_COLUMNS}
    | {f"{name}_numbers": _VECTOR_TYPE for name in VECTOR_COLUMNS}
)
_BATCH_ROWS = 4096

# User IDs are hashed into buckets modulo this prime to bound the size of each file's filter.
_USER_ID_MODULUS = 32_749

# Arrow raises ArrowNotImplementedError for a column that cannot be cast to strings or numbers.
_MALFORMED_FILE_ERRORS = (ValueError, pa.ArrowNotImplementedError)


def read_referenced_vectors(pointers_df: DataFrame) -> DataFrame:
    """Return the vector for each `user_id` from that user's first row in the file at `uri`.

    The vector comes from the first non-null vector column, recorded in `source_column`. There is no
    fallback if it cannot be parsed. A file without user IDs applies to every user who points to it.
    `file_format` is inferred from the file extension, and `problem` says why `embedding` is null.
    """
    candidates_df = read_candidate_rows(pointers_df)
    user_id = when(~col("is_anyones"), parse_whole_part(col("user_id"))).alias(
        "user_id"
    )
    payload = struct(
        "problem",
        coalesce(*map(_build_raw_vector_struct, VECTOR_COLUMNS)).alias("vector"),
    )
    first_payload = min_by(payload, struct("piece", "row")).alias("cell")
    first_rows_df = materialize(
        candidates_df.groupBy("uri", "is_anyones", user_id).agg(first_payload)
    )

    shared_df = first_rows_df.where("is_anyones").selectExpr("uri", "cell AS shared")
    per_user_df = pointers_df.select("user_id", "uri").join(
        first_rows_df, ["uri", "user_id"], "left"
    )
    resolved_df = lookup_join(per_user_df, shared_df, ["uri"], "left").withColumn(
        "cell", coalesce("cell", "shared")
    )
    parsed_df = resolved_df.select("user_id", "uri", "cell", "cell.vector.*")
    for column_name in ("text", "numbers"):
        parsed_df = parse_vector_column(parsed_df, column_name)
    embedding = coalesce("text", "numbers")
    error_reason = (
        when(col("uri").isNull(), "no_pointer")
        .when(col("cell").isNull(), "no_row")
        .when(col("source_column").isNull(), coalesce("cell.problem", lit("no_vector")))
        .when(embedding.isNull(), "unreadable_vector")
    )
    is_json = col("uri").endswith(".json")
    return parsed_df.select(
        "user_id",
        "uri",
        when(is_json, "json").when(~is_json, "parquet").alias("file_format"),
        "source_column",
        embedding.alias("embedding"),
        error_reason.alias("problem"),
    )


def read_candidate_rows(pointers_df: DataFrame) -> DataFrame:
    """Read the raw rows that may match a pointer, with false positives from bucket collisions."""
    num_tasks = get_task_count(pointers_df.sparkSession)
    buckets = collect_set(
        pmod("user_id", lit(_USER_ID_MODULUS)).cast("smallint")
    ).alias("wanted")
    files_df = (
        pointers_df.dropna(subset="uri")
        .groupBy("uri")
        .agg(buckets)
        .repartition(num_tasks, "uri")
    )
    chunk_counts_df = files_df.mapInArrow(
        _add_chunk_count, "uri string, wanted array<smallint>, pieces int"
    )
    chunk_ids = when(col("pieces") > 0, sequence(lit(0), col("pieces") - 1))
    chunks_df = chunk_counts_df.select(
        "uri", explode(chunk_ids).alias("piece"), "wanted"
    )
    return chunks_df.repartition(num_tasks, "uri", "piece").mapInArrow(
        _rows, from_arrow_schema(_RAW_ROW_SCHEMA)
    )


def _build_raw_vector_struct(name: str) -> Column:
    text_col = col(f"{name}_text")
    array_col = col(f"{name}_numbers")
    fields = (
        lit(name).alias("source_column"),
        text_col.alias("text"),
        array_col.alias("numbers"),
    )
    return when(text_col.isNotNull() | array_col.isNotNull(), struct(*fields))


def _add_chunk_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunks(uri: str) -> int:
        if uri.endswith(".json"):
            return 1
        try:
            with open_file(uri) as file:
                return pq.read_metadata(file).num_row_groups
        except (FileNotFoundError, *_MALFORMED_FILE_ERRORS):
            # Count it as one chunk, so the error is reported when that chunk is read.
            return 1

    for batch in batches:
        counts = pa.array(map(count_chunks, batch["uri"].to_pylist()), pa.int32())
        yield batch.append_column("pieces", counts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each chunk. Missing or malformed files yield an error row; other errors fail the task."""
    for *chunk_key, bucket_list in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        uri, chunk_id = (value.as_py() for value in chunk_key)
        buckets = bucket_list.values.to_numpy()
        row_offset = 0
        raw_batches = (
            _read_json_rows(uri)
            if uri.endswith(".json")
            else _read_parquet_rows(uri, chunk_id, buckets)
        )
        try:
            for raw_batch in filter(len, raw_batches):
                yield _normalize_batch(raw_batch, uri, chunk_id, row_offset)
                row_offset += len(raw_batch)
        except (FileNotFoundError, *_MALFORMED_FILE_ERRORS) as error:
            reason = (
                "unreadable_file"
                if isinstance(error, _MALFORMED_FILE_ERRORS)
                else "missing_file"
            )
            error_row = {
                "uri": uri,
                "piece": chunk_id,
                "row": 0,
                "problem": reason,
                "is_anyones": True,
            }
            yield pa.RecordBatch.from_pylist([error_row], _RAW_ROW_SCHEMA)


def _read_parquet_rows(
    uri: str, row_group: int, buckets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield rows whose user ID falls in `buckets`, or all rows if there is no integer ID column."""
    bucket_mask = np.bincount(buckets, minlength=_USER_ID_MODULUS) > 0

    def get_row_mask(batch: pa.RecordBatch) -> np.ndarray:
        return bucket_mask[
            batch["user_id"].fill_null(0).to_numpy().astype(np.int64) % _USER_ID_MODULUS
        ]

    with open_file(uri) as file:
        parquet_file = pq.ParquetFile(file)
        dtypes = {field.name: field.type for field in parquet_file.schema_arrow}
        columns = [name for name in dtypes if name in ("user_id", *VECTOR_COLUMNS)]
        read_batches = partial(
            parquet_file.iter_batches, _BATCH_ROWS, [row_group], use_threads=False
        )
        if not pa.types.is_integer(dtypes.get("user_id", pa.null())):
            yield from read_batches(columns)
        elif any(
            get_row_mask(id_batch).any() for id_batch in read_batches(["user_id"])
        ):
            yield from (
                batch.filter(get_row_mask(batch)) for batch in read_batches(columns)
            )


def _read_json_rows(uri: str) -> Iterator[pa.RecordBatch]:
    """Read a JSON file containing a single object as one row of string columns."""
    with open_file(uri) as file:
        payload = json.loads(file.read())
    if not isinstance(payload, dict):
        raise ValueError("a snapshot in JSON is one object")

    def to_string_array(value: object) -> pa.Array:
        is_string_or_null = value is None or isinstance(value, str)
        return pa.array(
            [value if is_string_or_null else json.dumps(value)], pa.string()
        )

    columns = [
        name
        for name in ("user_id", *VECTOR_COLUMNS)
        if name != "user_id" or name in payload
    ]
    yield pa.record_batch(
        {name: to_string_array(payload.get(name)) for name in columns}
    )


def _normalize_batch(
    batch: pa.RecordBatch, uri: str, chunk_id: int, row_offset: int
) -> pa.RecordBatch:
    num_rows = len(batch)
    columns = {
        "uri": pa.repeat(uri, num_rows),
        "piece": np.full(num_rows, chunk_id, np.int32),
        "row": np.arange(row_offset, row_offset + num_rows),
        "is_anyones": pa.repeat("user_id" not in batch.column_names, num_rows),
    }
    for name, values in zip(batch.column_names, batch.columns):
        if name == "user_id":
            columns[name] = values.cast(pa.string())
        elif values.type.num_fields == 1:
            columns[f"{name}_numbers"] = values.cast(_VECTOR_TYPE)
        else:
            columns[f"{name}_text"] = values.cast(pa.string())
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _RAW_ROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_RAW_ROW_SCHEMA)
