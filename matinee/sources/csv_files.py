"""Parallel reader for large CSV files, with support for multiline fields and record numbering.

Spark reads a multiline CSV file in a single task, because an input split cannot tell whether it
starts inside a quoted field. There are only two possible start states, so this reader uses two
passes. The first computes each split's record count and end state for both start states. Chaining
these summaries in file order resolves the actual start state of each split. The second pass
delimits and numbers the records. Only records that cross a boundary are shuffled.

The summaries also reveal whether a quote is unclosed at the end of the file. Such a quote would
consume the rest of the file, so from that record onward each line is read as a separate record.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    get,
    left,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.errors import InputError
from matinee.functions.csv import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    split_raw_fields,
    unquote,
)
from matinee.session import get_core_count
from matinee.sources.scratch import materialize_with_metrics

# Each record becomes a single row, which must fit in a task's memory.
MAX_RECORD_BYTES = 2**28

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

_SCAN_RESULT_TYPE = pa.struct(
    {
        "records": pa.int64(),
        "is_inside": pa.bool_(),
        "further_lines": pa.int64(),
        "has_breaks": pa.bool_(),
    }
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "path": pa.string(),
        "header": pa.string(),
        "outcomes": pa.list_(_SCAN_RESULT_TYPE),
    }
)
_FRAGMENT_SCHEMA = "file_no int, record_no bigint, start bigint, piece int, text string, is_whole boolean"


class _SplitStartState(NamedTuple):
    """Scanner state at the start of a split, carried over from the preceding splits."""

    file_no: int
    records: int
    is_inside: bool
    further_lines: int


class CsvFiles:
    """Reader for the CSV files at `path`. `headers` maps each file URI to its header fields.

    Supports LF and CRLF line endings, and skips a byte order mark and blank lines between records.
    A quote opens a quoted section only at the start of a field. Files with no records are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Both passes must use the same splits, even if executors are added or removed in between.
        if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
            spark.conf.set(_MIN_PARTITIONS_CONF, get_core_count(spark))
        self._lines = _lines(spark, path)
        self._starts: dict[tuple[int, int], _SplitStartState] = {}
        self._unclosed: list[int] = []
        self._has_breaks = False
        self.headers: dict[str, list[str]] = {}
        for _, summaries in groupby(_summarize_splits(self._lines), itemgetter("file")):
            self._chain(list(summaries))

    @property
    def split_count(self) -> int:
        return len(self._starts)

    def records(
        self, columns: Sequence[str], places: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        """Return each raw `record` with its `uri`, 1-based `record_no` and parsed `columns`.

        `places` maps each file to be read to the indices of those columns in its header. Missing
        fields are null. A record with an unclosed quote is truncated to its first line and has
        `is_closed` set to false. Each subsequent line becomes a record. Since it may be a fragment
        of the unclosed field, its `is_closed` is true only if its quotes are closed and its field
        count matches the header.

        Raises `InputError` identifying a record larger than `MAX_RECORD_BYTES`, which can result
        from two stray quotes that are far apart.
        """
        fragments_df = _pieces(self._lines, self._starts, self._unclosed)
        if self._has_breaks:
            fragments_df = self._joined(fragments_df)

        file_metadata = pa.table(
            {
                "file_no": pa.array(range(len(self.headers)), pa.int32()),
                "uri": pa.array(self.headers, pa.string()),
                "places": pa.array(map(places.get, self.headers), pa.list_(pa.int32())),
                "width": pa.array(map(len, self.headers.values()), pa.int32()),
                "unclosed": pa.array(self._unclosed, pa.int64()),
            }
        )
        # Safe to broadcast: one row per file, like the file listing in the scan's own plan.
        files_df = broadcast(
            fragments_df.sparkSession.createDataFrame(file_metadata).dropna()
        )
        text = col("text")
        record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
        records_df = fragments_df.where("record_no > 0").join(files_df, "file_no")
        in_unclosed_quote = col("unclosed").between(0, col("record_no"))
        is_complete = (F.size("cells") == col("width")) & ~ends_inside_quotes(text)
        selected_df = records_df.withColumn("cells", split_raw_fields(record)).select(
            "uri",
            "record_no",
            record.alias("record"),
            (~in_unclosed_quote | is_complete).alias("is_closed"),
            *(
                get("cells", col("places")[i]).alias(name)
                for i, name in enumerate(columns)
            ),
        )
        return selected_df.withColumns({name: unquote(col(name)) for name in columns})

    def _joined(self, fragments_df: DataFrame) -> DataFrame:
        """Merge fragments into one row per record, checking the size limit before merging."""
        partial_bytes = F.sum(when(~col("is_whole"), octet_length("text")))
        fragments_df, metrics = materialize_with_metrics(
            fragments_df, size=partial_bytes
        )
        by_record = fragments_df.where("NOT is_whole").groupBy("file_no", "record_no")
        if (metrics["size"] or 0) > MAX_RECORD_BYTES:
            file_no, record_no, size = (
                by_record.agg(partial_bytes.alias("size")).orderBy(desc("size")).first()
            )
            if size > MAX_RECORD_BYTES:
                uri = list(self.headers)[file_no]
                raise InputError(
                    f"record {record_no} of {uri} has {size} bytes; check its quotes"
                )
        sorted_texts = sort_array(collect_list(struct("start", "piece", "text")))[
            "text"
        ]
        merged_df = by_record.agg(array_join(sorted_texts, "\n").alias("text"))
        return fragments_df.where("is_whole").select(merged_df.columns).union(merged_df)

    def _chain(self, summaries: list[dict]) -> None:
        header = summaries[0]["header"].lstrip(BYTE_ORDER_MARK)
        if not header:
            return
        records, is_inside, further_lines = 0, False, 0
        for summary in summaries:
            start_state = _SplitStartState(
                len(self.headers), records, is_inside, further_lines
            )
            self._starts[summary["file"], summary["start"]] = start_state
            result = summary["outcomes"][is_inside]
            records = records + result["records"]
            is_inside = result["is_inside"]
            further_lines = result["further_lines"] + (
                0 if result["records"] else further_lines
            )
            self._has_breaks |= result["has_breaks"]
        self._unclosed.append(records - 1 if is_inside else -1)
        if self._unclosed[-1] == 0:
            header = header.partition("\n")[0].removesuffix("\r")
        self.headers[summaries[0]["path"]] = next(
            csv.reader(io.StringIO(header, newline=""))
        )


class _RecordBoundaryScanner:
    """Finds record boundaries by tracking quote state across the lines of a split.

    `further_lines` counts the non-blank continuation lines of the most recent record.
    """

    def __init__(self, records: int, is_inside: bool, further_lines: int = 0) -> None:
        self.records = records
        self.is_inside = is_inside
        self.has_breaks = False
        self.further_lines = further_lines

    def read(self, lines: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return per-line arrays: the record number (or -1), whether the line starts a record,
        whether it ends one, and the running `further_lines` count.

        Each line either resets the quote state to a fixed value, preserves it, or toggles it.
        """
        opens, stays, is_blank = (
            np.asarray(lines[n]) for n in ("opens", "stays", "is_blank")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays, np.arange(len(lines)), -1)
        )
        ends_quoted = toggle_parity ^ np.where(
            last_reset >= 0, (opens ^ toggle_parity)[last_reset], self.is_inside
        )
        starts_quoted = np.append(self.is_inside, ends_quoted[:-1])
        is_start = ~starts_quoted & ~is_blank
        record_nos = np.where(
            is_start | starts_quoted, self.records + np.cumsum(is_start) - 1, -1
        )
        non_blank_counts = self.further_lines + np.cumsum(~is_blank)
        continuation_counts = non_blank_counts - np.maximum.accumulate(
            np.where(is_start, non_blank_counts, 0)
        )
        self.records += int(is_start.sum())
        self.is_inside, self.further_lines = bool(ends_quoted[-1]), int(
            continuation_counts[-1]
        )
        self.has_breaks |= bool(ends_quoted.any())
        return record_nos, is_start, ~ends_quoted, continuation_counts


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = col("value")
    has_quote = text.contains('"')
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        make_valid_utf8(text).alias("text"),
        (has_quote & ends_inside_quotes(text)).alias("opens"),
        (~has_quote | ends_inside_quotes(concat(lit('"'), text))).alias("stays"),
        ltrim(text, lit(" \t")).isin("", "\r").alias("is_blank"),
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        files = batch["file"].to_numpy()
        starts = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        )
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
        )

    chunks = (
        chunk for batch in filter(len, batches) for chunk in slice_by_split(batch)
    )
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )


def _summarize_splits(lines: DataFrame) -> list[dict]:
    """Return one summary per split, in file order, with scan results for both start states."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_split(batches):
            unquoted_scanner = _RecordBoundaryScanner(0, False)
            quoted_scanner = _RecordBoundaryScanner(0, True)
            header = []
            for chunk in chunks:
                quoted_scanner.read(chunk)
                record_nos, *_ = unquoted_scanner.read(chunk)
                header += chunk["text"].filter(record_nos == 0).drop_null().to_pylist()
            summary = {"file": file, "start": start, "path": chunk["path"][0].as_py()}
            summary |= {
                "header": "\n".join(header),
                "outcomes": [vars(unquoted_scanner), vars(quoted_scanner)],
            }
            yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)

    first_split_cols = {
        name: when(col("start") == 0, col(name)) for name in ("path", "text")
    }
    summaries_df = lines.withColumns(first_split_cols).mapInArrow(
        summarize, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    return (
        summaries_df.toArrow()
        .sort_by([("file", "ascending"), ("start", "ascending")])
        .to_pylist()
    )


def _pieces(
    lines: DataFrame,
    start_states: Mapping[tuple, _SplitStartState],
    unclosed: list[int],
) -> DataFrame:
    """Concatenate each record's lines into fragments, one per Arrow batch and split it spans."""

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_split(batches):
            if (file, 0) not in start_states:
                continue
            file_no, *state = start_states[file, start]
            scanner = _RecordBoundaryScanner(*state)
            for chunk_no, chunk in enumerate(chunks):
                record_nos, is_start, is_end, continuation_counts = scanner.read(chunk)
                is_unclosed = (record_nos >= 0) & (record_nos == unclosed[file_no])
                record_nos = np.where(
                    is_unclosed, record_nos + continuation_counts, record_nos
                )
                is_start = is_start | is_unclosed
                is_end = is_end | is_unclosed
                line_indices = np.flatnonzero(
                    (record_nos >= 0) & ~(is_unclosed & np.asarray(chunk["is_blank"]))
                )
                fragment_starts = np.flatnonzero(
                    np.diff(record_nos[line_indices], prepend=-1)
                )
                offsets = np.append(fragment_starts, len(line_indices)).astype(np.int32)
                grouped_lines = pa.ListArray.from_arrays(
                    offsets, chunk["text"].take(line_indices)
                )
                yield pa.record_batch(
                    {
                        "file_no": np.full(len(fragment_starts), file_no, np.int32),
                        "record_no": record_nos[line_indices[fragment_starts]],
                        "start": np.full(len(fragment_starts), start, np.int64),
                        "piece": np.full(len(fragment_starts), chunk_no, np.int32),
                        "text": pc.binary_join(grouped_lines, "\n"),
                        "is_whole": is_start[line_indices[fragment_starts]]
                        & is_end[line_indices[offsets[1:] - 1]],
                    }
                )

    return lines.drop("path").mapInArrow(build_fragments, _FRAGMENT_SCHEMA)
