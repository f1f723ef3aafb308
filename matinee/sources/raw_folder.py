"""Read the publishers' five raw CSV files and verify their `md5sum`-format checksums.

A checksum may also cover a byte range, in `md5deep -p` format: `<md5>  <name> offset 0-1023`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from matinee import schemas
from matinee.errors import InputError
from matinee.sources.csv_files import CsvFiles
from matinee.sources.files import Location
from matinee.sources.tables import NUMBER_PARSERS, get_csv_names, normalize_header
from matinee.sources.task_files import open_file, read_range

CHECKSUM_FILE = "checksums.txt"

_CHECKSUM_LINE_PATTERN = r"\A([0-9a-fA-F]{32})\s+\*?(.*?)(?: offset (\d+)-(\d+))?\s*\z"


class _FileRange(NamedTuple):
    """The byte range covered by one checksum, or the whole file if `stop` is None."""

    name: str
    start: int = 0
    stop: int | None = None


def find_raw_files(folder: Location) -> dict[str, Location]:
    """Find each table's `<name>.csv` file or folder. Raise `InputError` listing any missing."""
    paths = {
        table: next(
            (
                folder / name
                for name in get_csv_names(table)
                if (folder / name).exists()
            ),
            None,
        )
        for table in schemas.RAW_FILE_SCHEMAS
    }
    if missing := [
        get_csv_names(table)[0] for table, path in paths.items() if path is None
    ]:
        raise InputError(f"{folder} lacks the files: {', '.join(missing)}")
    return paths


def verify_published_checksums(folder: Location) -> list[str]:
    """Verify the files in the checksum list and return their names.

    Raises `InputError` listing every file that is missing or does not match. Each checksum runs in
    its own task, so a file listed as byte ranges is verified in parallel. The ranges must cover the
    entire file. A whole-file MD5 cannot be split, so it is computed sequentially.
    """
    if not (folder / CHECKSUM_FILE).exists():
        return []
    expected_md5s = _read_checksums(folder)
    file_ranges = list(expected_md5s)
    uris = {
        name: (folder / name).uri for name in dict.fromkeys(r.name for r in file_ranges)
    }

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            name, start, stop = file_ranges[range_id]
            md5, size = _compute_md5_and_size(uris[name], start, stop)
            yield pa.record_batch({"id": [range_id], "md5": [md5], "size": [size]})

    range_ids_df = folder.spark.range(0, len(file_ranges), 1, max(len(file_ranges), 1))
    results = range_ids_df.mapInArrow(
        compute_checksums, "id bigint, md5 string, size bigint"
    ).collect()
    mismatched = set()
    covered_bytes = dict.fromkeys(uris, 0)
    sizes = {}
    for range_id, md5, size in sorted(
        results, key=lambda row: file_ranges[row.id].start
    ):
        name, start, stop = file_range = file_ranges[range_id]
        if md5 != expected_md5s[file_range] or start > covered_bytes[name]:
            mismatched.add(name)
        covered_bytes[name], sizes[name] = max(covered_bytes[name], stop or size), size
    if invalid := [
        name for name in uris if name in mismatched or covered_bytes[name] < sizes[name]
    ]:
        raise InputError(
            f"missing or not matching their checksums in {folder}: {', '.join(invalid)}"
        )
    return list(uris)


def read_raw_table(files: Location, table: str) -> DataFrame:
    """Read each `record` of a table with its `uri`, `record_no`, `is_closed` and typed columns.

    Columns are resolved from each file's own header, matching names as in `conform_to_schema`.
    Empty values and unparseable numbers become null. If a file lacks columns, raises `InputError`
    naming the file and all of its missing columns.
    """
    columns = schemas.RAW_FILE_SCHEMAS[table]
    aliases = schemas.HEADER_ALIASES.get(table, {})
    csv_files = CsvFiles(files.spark, str(files))
    column_indices = {}
    for uri, header in (csv_files.headers or {str(files): []}).items():
        indices = {
            normalize_header(field): i for i, field in reversed(list(enumerate(header)))
        }
        column_indices[uri] = [
            indices.get(normalize_header(c), indices.get(aliases.get(c)))
            for c in columns
        ]
        if missing := [
            name for name, i in zip(columns, column_indices[uri]) if i is None
        ]:
            raise InputError(f"{uri} lacks the columns: {', '.join(missing)}")

    def parse_column(name: str, dtype: str) -> Column:
        value = col(name)
        return (
            NUMBER_PARSERS[dtype](value)
            if dtype in NUMBER_PARSERS
            else when(value != "", value)
        )

    records_df = csv_files.records(list(columns), column_indices)
    return records_df.withColumns(
        {name: parse_column(name, dtype) for name, dtype in columns.items()}
    )


def _read_checksums(folder: Location) -> dict[_FileRange, str]:
    fields = (
        regexp_extract("value", _CHECKSUM_LINE_PATTERN, group) for group in range(1, 5)
    )
    lines = (
        folder.spark.read.text(str(folder / CHECKSUM_FILE)).select(*fields).collect()
    )
    return {
        (
            _FileRange(name, int(first_byte), int(last_byte) + 1)
            if last_byte
            else _FileRange(name)
        ): md5.lower()
        for md5, name, first_byte, last_byte in lines
        if name
    }


def _compute_md5_and_size(uri: str, start: int, stop: int | None) -> tuple[str, int]:
    """Return the MD5 of a byte range and the total file size, or `("", 0)` for a missing file."""
    digest = hashlib.md5()
    try:
        with open_file(uri) as file:
            for chunk in read_range(file, start, stop or file.size()):
                digest.update(chunk)
            return digest.hexdigest(), file.size()
    except FileNotFoundError:
        return "", 0
