"""Write WARC archives, make whole-file gzip streams seekable, and read records by index.

Tasks access files through PyArrow, so folders must be on storage shared by all executors. Writes
are atomic and idempotent: each file is written to a hidden temporary path and then renamed, and a
retried task writes the same records to the same path. Executor loss therefore cannot leave partial
archives or duplicate records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    left,
    nullif,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.errors import InputError
from matinee.llm import warc_records
from matinee.llm.corpus import sanitize_text
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.session import get_task_count
from matinee.sources.files import Location, utc_now
from matinee.sources.scratch import materialize
from matinee.sources.task_files import resolve_file_system, open_file

INDEX_SUFFIX = ".idx.jsonl"

_RECORD_METADATA_FIELDS = dict.fromkeys(
    ["record_type", "record_id", "url", "date"], pa.string()
)
_INDEX_SCHEMA = pa.schema(
    {"offset": pa.int64(), "length": pa.int64()} | _RECORD_METADATA_FIELDS
)
_RECORD_SCHEMA = pa.schema(
    _RECORD_METADATA_FIELDS
    | {
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)

_BUFFER_BYTES = 2**20
# Archives are split into byte ranges of this size; one task reads all records in a range.
_READ_RANGE_BYTES = 2**22


def write_pages(
    pages: DataFrame,
    folder: str | Location,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per page and one gzip stream per task; return `path` and `records` per file.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest `page_id` is written as a response
    and the others as revisit records. Duplicate rows produce duplicate records, a page with a null
    id is never referenced, and a null `url` is written as about:blank. Empty input writes no
    archives. Only digests are shuffled.
    """
    output_dir = _create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or utc_now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    df = ensure_parallelism(pages.select("page_id", "url", payload.alias("payload")))
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates_df = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    df = lookup_join(df, duplicates_df.drop("count"), ["digest"], "left")
    df = df.select("page_id", "url", "payload", nullif("original", "page_id"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=warc_records.GZIP_WBITS)
        n_records = 0
        with _open_atomic_write(path) as file:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for page in zip(*batch.to_pydict().values()):
                    file.write(
                        compressor.compress(warc_records.build_page_record(*page, date))
                    )
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path], "records": [n_records]})

    return materialize(df.mapInArrow(write_partition, "path string, records bigint"))


def list_archives(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Recursively list the `path` of every .warc and .warc.gz file under `folder`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(str(folder))
    return files_df.select(col("_metadata.file_path").alias("path"))


def normalize_archives(
    archives: DataFrame, folder: str | Location, level: int = 3
) -> DataFrame:
    """Rewrite archives with one gzip member per record and a sidecar index of record offsets.

    A whole-file gzip stream is not splittable, so each `path` is handled by one task, which
    decompresses it once and holds one record in memory at a time. Uncompressed and multi-member
    archives are also supported. Null and duplicate paths are skipped.

    Returns each `source` with its new `path` and `records` count. For a truncated or corrupt
    archive, the records before the error are kept and `damage` holds the error message.
    """
    output_dir = _create_output_folder(archives.sparkSession, folder)
    sources_df = materialize(archives.select("path").dropna().distinct())

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    partitioned_df = sources_df.repartitionByRange(max(sources_df.count(), 1), "path")
    return materialize(
        partitioned_df.mapInArrow(
            normalize_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def validate_record_counts(written: DataFrame, normalized: DataFrame) -> None:
    """Raise unless `normalize_archives` found every record written by `write_pages`."""
    expected_df = written.selectExpr("path AS source", "records AS expected")
    joined_df = expected_df.join(normalized, "source", "left")
    if mismatch := joined_df.where(
        "damage IS NOT NULL OR NOT records <=> expected"
    ).first():
        counts = f"{mismatch['records']} of {mismatch['expected']} records"
        raise warc_records.CorruptArchiveError(
            f"{mismatch['source']} has {counts}: {mismatch['damage']}"
        )


def read_index(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Read all index entries in a folder of normalised archives, adding each archive's `path`."""
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).option(
        "mode", "FAILFAST"
    )
    entries_df = reader.json(str(folder), pathGlobFilter=f"*{INDEX_SUFFIX}")
    index_path = col("_metadata.file_path")
    return entries_df.withColumn(
        "path", left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records, including `payload`, for any subset of the entries from `read_index`.

    Only the indexed byte ranges are fetched, and multiple tasks can read the same archive.
    `payload_bytes` and `payload_digest` (base32 SHA-1) are computed from the payload, except for
    revisit records, which use the declared values.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for path, archive_entries in groupby(entries, itemgetter(0)):
            with _open_buffered(path) as file:
                for _, offset, length in archive_entries:
                    file.seek(offset)
                    records.append(warc_records.parse_member(file.read(length)))
                    batch_bytes += length + len(records[-1]["payload"])
                    if batch_bytes >= _READ_RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    range_id = floor(col("offset") / _READ_RANGE_BYTES)
    entries_df = index.select("path", "offset", "length")
    partitioned_df = entries_df.repartition(
        get_task_count(index.sparkSession), "path", range_id
    )
    sorted_df = partitioned_df.sortWithinPartitions("path", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_pages`, or null for other ids."""
    digits = regexp_extract(record_id, f"^{warc_records.PAGE_ID_PREFIX}(-?[0-9]+)$", 1)
    return digits.try_cast("bigint")


def _normalize_archive(source: str, folder: str, level: int) -> dict:
    # Append a hash of the source path, since archives in different folders may share a name.
    name = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    path = f"{folder}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "path": path, "records": 0, "damage": None}
    # The index is committed last, so it never references a missing archive.
    with _open_buffered(source) as raw, _open_atomic_write(
        path + INDEX_SUFFIX
    ) as index, _open_atomic_write(path) as archive:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2)[:2] == b"\x1f\x8b"
            else raw
        )
        try:
            for fields, member in warc_records.members(stream, level):
                entry = {"offset": archive.tell(), "length": len(member)}
                index.write(
                    json.dumps(
                        entry | warc_records.extract_record_metadata(fields)
                    ).encode()
                    + b"\n"
                )
                archive.write(member)
                report["records"] += 1
        except (
            warc_records.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            report["damage"] = str(error)
    return report


def _create_output_folder(spark: SparkSession, folder: str | Location) -> str:
    location = Location(spark, folder)
    if location.child_names():
        raise InputError(f"{location} is not empty")
    location.make_folder()
    return location.uri


def _open_buffered(uri: str) -> io.BufferedReader:
    return io.BufferedReader(open_file(uri), _BUFFER_BYTES)


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[BinaryIO]:
    fs, path = resolve_file_system(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=_BUFFER_BYTES)
    try:
        with file:
            yield file
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
