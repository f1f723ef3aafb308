"""Deduplicate line sequences across a corpus, keeping the first occurrence, using only built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from matinee.functions.binding import let, evaluate_once
from matinee.llm.columns import named_struct, pack_rows, unpack_rows
from matinee.llm.corpus import sanitize_text
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.sources.scratch import materialize

_DOCUMENT_KEY = ["order", "version"]
_WINDOW_KEY = ["high", "low"]
_POSITION_KEY = [*_DOCUMENT_KEY, "first"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from `text` every line in a window that already occurred earlier in the corpus.

    A window is `window_lines` consecutive lines, compared after trimming whitespace. Blank lines do
    not count toward the window size, but are removed with any duplicate window that spans them.
    Windows are ordered by `doc_id`, then by position, so duplicates within a document are removed
    too. Adds `n_lines`, `n_removed_lines` and `removed_spans`, the merged zero-based ranges of
    removed lines.

    All rows are returned. Text shorter than one window is unchanged, and null text becomes an empty
    string. Rows with a null id are ordered last. Rows with the same id are ordered by a hash of their
    text; if the text is also identical, they count as one document and are not deduplicated against
    each other. Empty input returns an empty DataFrame.

    Duplicate detection shuffles only hashes and line numbers. Each window's first occurrence is found
    with partial aggregation, and hot window keys are salted in the lookup join.
    """
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    rows = pack_rows(ensure_parallelism(docs), order=sort_key, version=xxhash64("text"))
    aggs = (
        sort_array(collect_set(name)).alias(f"{name}s") for name in ("first", "last")
    )
    ranges = (
        _find_duplicate_windows(_hash_windows(rows, window_lines))
        .groupBy(_DOCUMENT_KEY)
        .agg(*aggs)
    )
    with_spans = lookup_join(rows, ranges, _DOCUMENT_KEY, "left").select(
        "row",
        _lines().alias("lines"),
        evaluate_once(coalesce(_merged(col("firsts"), col("lasts")), array())).alias(
            "spans"
        ),
    )
    lines = col("lines")
    removed_indices = flatten(
        transform("spans", lambda span: sequence(span["first"], span["last"]))
    )
    retained_indices = array_except(
        sequence(lit(0), F.size(lines) - 1), removed_indices
    )
    return unpack_rows(
        with_spans,
        text=array_join(transform(retained_indices, lambda i: lines[i]), "\n"),
        n_lines=F.size(lines).cast("bigint"),
        n_removed_lines=F.size(removed_indices).cast("bigint"),
        removed_spans=col("spans"),
    )


def _hash_windows(rows: DataFrame, size: int) -> DataFrame:
    """Return one row per window, with its document key, 128-bit hash and first and last line number."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return named_struct(
            number=line_number, hash=xxhash64(btrim(line, lit(" \t\r\f\v")))
        )

    hashed_lines = transform(_lines(), hash_line)
    nonblank = F.filter(hashed_lines, lambda line: line["hash"] != xxhash64(lit("")))

    def sliding_windows(lines: Column) -> Column:
        n_windows = greatest(F.size(lines) - size + 1, lit(0))
        return transform(
            F.slice(lines, 1, n_windows), lambda _, i: F.slice(lines, i + 1, size)
        )

    window = col("window")
    return rows.select(
        *_DOCUMENT_KEY, explode(let(nonblank, sliding_windows)).alias("window")
    ).select(
        *_DOCUMENT_KEY,
        xxhash64(window["hash"]).alias("high"),
        xxhash64(lit(1), window["hash"]).alias("low"),
        window[0]["number"].alias("first"),
        window[size - 1]["number"].alias("last"),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    windows = materialize(windows)
    origin_cols = [f"origin_{name}" for name in _POSITION_KEY]
    origins = (
        windows.groupBy(_WINDOW_KEY)
        .agg(F.min(struct(*_POSITION_KEY)).alias("origin"), count("*").alias("count"))
        .filter(col("count") > 1)
        .select(*_WINDOW_KEY, "origin.*")
        .toDF(*_WINDOW_KEY, *origin_cols)
    )
    return lookup_join(windows, origins, _WINDOW_KEY).filter(
        array(*_POSITION_KEY) != array(*origin_cols)
    )


def _merged(first_lines: Column, last_lines: Column) -> Column:
    """Merge sorted line ranges that overlap or are adjacent."""
    starts = F.filter(
        first_lines, lambda first, i: (i == 0) | (first > get(last_lines, i - 1) + 1)
    )
    ends = F.filter(
        last_lines,
        lambda last, i: (i == F.size(last_lines) - 1)
        | (get(first_lines, i + 1) > last + 1),
    )
    return zip_with(
        starts, ends, lambda start, end: named_struct(first=start, last=end)
    )


def _lines() -> Column:
    return split(sanitize_text("row.text"), "\n")
