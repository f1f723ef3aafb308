"""Benchmark decontamination using a prefix-filtered set join (Xiao et al., "PPJoin", 2008).

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
span that contains enough of them must contain one of the rarest few, the window's prefix. Only
prefix shingles are therefore joined with the corpus. Length and positional filters discard spans
that cannot fit, and the remaining candidates are verified word by word. Texts are scanned twice,
to count and to probe, and only a few context words around each probe are stored or joined.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from matinee.functions.binding import evaluate_once
from matinee.llm.columns import named_struct
from matinee.llm.corpus import sanitize_text, exclude_ids
from matinee.llm.hash_filter import HashFilter
from matinee.llm.words import hash_words, iter_text_batches
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.sources.scratch import materialize, materialize_with_metrics

# A word is a run of digits, ASCII letters and non-ASCII characters; only A-Z are lowercased.
_SEPARATOR_BYTES = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATOR_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATOR_BYTES),
)

_PROBE_TYPE = pa.struct(
    {
        "shingle": pa.int64(),
        "position": pa.int32(),
        "lead": pa.int32(),
        "context": pa.string(),
    }
)
_PROBE_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "wording": pa.binary(), "probes": pa.list_(_PROBE_TYPE)}
)


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a window of `window_words` consecutive words from a benchmark item.

    A match is a span of equal length with at least the fraction `containment` of the window's
    shingles at the same offsets. 1 requires an exact match; lower values let some words differ.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit a window, and containment lie above 0, up to 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """For each row of `docs`, report the `benchmark` item windows found anywhere in its `text`.

    Returns `doc_id`, `n_words`, `n_hit` (the number of words inside any match), `spans` (those words
    as merged ranges, with a 0-based `start` and an exclusive `stop`) and the sorted `item_ids`. An
    item shorter than a window is treated as a single window.

    A null or empty text, in either input, has no words. Rows with a null or duplicate `doc_id` are
    evaluated independently. Items that share an `item_id` are listed once, and items with a null ID
    produce hits but are not listed. Empty `docs` yields no rows, and an empty `benchmark` yields no
    hits. Shingles of equal frequency are ordered by hash, which never affects the result. Other
    columns are ignored.
    """
    texts = ensure_parallelism(docs.select("doc_id", sanitize_text().alias("text")))
    item_windows = materialize(_build_item_windows(benchmark, settings))
    shingles, stats = _materialize_with_stats(
        _explode_shingles(item_windows.select("window").distinct(), settings)
    )
    counts = _count_corpus_shingles(
        texts, _build_shingle_filter(shingles, stats), stats["sizes"]
    )
    prefixes, stats = _materialize_with_stats(
        _select_prefix_shingles(shingles, counts, settings)
    )
    doc_probes = materialize(
        _extract_probes(
            texts, _build_shingle_filter(prefixes, stats), stats["sizes"], settings
        )
    )

    hits = _aggregate_hits(
        materialize(_find_occurrences(doc_probes, prefixes, settings)), item_windows
    )
    spans = zip_with(
        "starts", "stops", lambda start, stop: named_struct(start=start, stop=stop)
    )
    return lookup_join(doc_probes.drop("probes"), hits, ["wording"], "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce(spans, array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_ratio: float = 0,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop every `doc_id` that has a text whose fraction of matched words exceeds `max_hit_ratio`.

    Rows with a null ID cannot be verified as clean and are dropped too. All columns are preserved.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    report = find_contamination(docs_with_id, benchmark, settings)
    contaminated = report.where(col("n_hit") > max_hit_ratio * col("n_words"))
    return exclude_ids(docs_with_id, contaminated.select("doc_id").distinct())


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return each distinct `window` per `item_id` as a string of space-separated words."""

    @arrow_udf("array<string>")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        normalized = (
            text.translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array([text.split() for text in normalized], pa.list_(pa.string()))

    items = benchmark.select(
        "item_id", evaluate_once(tokenize_udf(sanitize_text())).alias("words")
    )
    last_start = greatest(F.size("words") - settings.window_words + 1, lit(1))
    window_starts = items.where(F.size("words") > 0).withColumn(
        "start", explode(sequence(lit(1), last_start))
    )
    window = array_join(F.slice("words", "start", settings.window_words), " ")
    return window_starts.select("item_id", window.alias("window")).distinct()


def _explode_shingles(windows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per `window` and `offset`, with `shingle` hashing the `size` words there."""

    def generate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_text_batches(batch["window"])
        ):
            words = hash_words(chunk)
            row_offsets = np.cumsum(words.counts) - words.counts
            sizes = np.minimum(words.counts, settings.shingle_words).astype(np.int32)
            for size in np.unique(sizes).tolist():
                ngrams = words.grams(size)
                hashes, row_indices, starts = (
                    values[sizes[ngrams.owners] == size] for values in ngrams
                )
                yield pa.record_batch(
                    {
                        "window": pa.array(chunk, pa.string()).take(row_indices),
                        "offset": (starts - row_offsets[row_indices]).astype(np.int32),
                        "size": sizes[row_indices],
                        "shingle": hashes.view(np.int64),
                    }
                )

    return windows.mapInArrow(
        generate_shingles, "window string, offset int, size int, shingle bigint"
    )


def _materialize_with_stats(shingles: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        shingles, rows=F.count("*"), sizes=collect_set("size")
    )


def _build_shingle_filter(shingles: DataFrame, stats: dict) -> HashFilter:
    return HashFilter.of(shingles.select("shingle"), stats["rows"])


def _count_corpus_shingles(
    texts: DataFrame, bloom_filter: HashFilter, sizes: Sequence[int]
) -> DataFrame:
    """Return the corpus-wide `count` of each `shingle` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matched_hashes = [np.empty(0, np.uint64)]
            for chunk in iter_text_batches(batch["text"]):
                words = hash_words(
                    [text.translate(_NORMALIZATION_TABLE) for text in chunk]
                )
                ngram_hashes = (words.grams(size).hashes for size in sizes)
                matched_hashes += [
                    hashes[bloom_filter.admitted(hashes)] for hashes in ngram_hashes
                ]
            hashes, counts = np.unique(
                np.concatenate(matched_hashes).view(np.int64), return_counts=True
            )
            yield pa.record_batch({"shingle": hashes, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Select each window's rarest shingles: one more than the number a match is allowed to miss.

    `needs` is the number of shingles a match requires. Shingles absent from the corpus rank as the
    rarest and cannot join, so a window with too few of its shingles in the corpus yields no rows.
    """
    shingle_counts = lookup_join(shingles, counts, ["shingle"], "left").fillna(
        0, ["count"]
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle", "offset")))
    min_overlap = ceil(F.round(settings.containment * F.count("*"), 9)).cast("int")
    prefix = F.slice(rarest_first, 1, F.count("*").cast("int") - min_overlap + 1)
    windows = shingle_counts.groupBy("window", "size").agg(
        min_overlap.alias("needs"), prefix.alias("prefix")
    )
    return windows.select("window", "size", "needs", inline("prefix")).where(
        "count > 0"
    )


def _extract_probes(
    texts: DataFrame,
    bloom_filter: HashFilter,
    sizes: Sequence[int],
    settings: MatchSettings,
) -> DataFrame:
    """Return each row's `n_words`, its `probes` and, if it has any, the content hash `wording`.

    A probe is a shingle that passes the Bloom filter, plus all the context words that a window
    containing it could cover.
    """

    def probe_chunk(chunk: list[bytes]) -> list[dict]:
        normalized = [text.translate(_NORMALIZATION_TABLE) for text in chunk]
        words, tokens_by_row = hash_words(normalized), {}
        row_offsets = np.cumsum(words.counts) - words.counts
        rows = [{"n_words": count, "probes": []} for count in words.counts.tolist()]
        for size in sizes:
            ngrams = words.grams(size)
            match_indices = bloom_filter.admitted(ngrams.hashes)
            hashes, row_indices, starts = (
                values[match_indices].view(np.int64) for values in ngrams
            )
            # A shorter shingle is an entire benchmark item, so it needs no context.
            context_radius = (
                settings.window_words - size if size == settings.shingle_words else 0
            )
            positions = starts - row_offsets[row_indices]
            for shingle, row_index, position in zip(
                hashes.tolist(), row_indices.tolist(), positions.tolist()
            ):
                if row_index not in tokens_by_row:
                    tokens_by_row[row_index] = normalized[row_index].split()
                    rows[row_index]["wording"] = hashlib.sha256(
                        normalized[row_index]
                    ).digest()
                words_before = min(context_radius, position)
                context = b" ".join(
                    tokens_by_row[row_index][
                        position - words_before : position + size + context_radius
                    ]
                )
                rows[row_index]["probes"].append(
                    (shingle, position, words_before, context)
                )
        return rows

    @arrow_udf(from_arrow_type(_PROBE_RESULT_TYPE))
    def probe_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [row for chunk in iter_text_batches(batch) for row in probe_chunk(chunk)],
            _PROBE_RESULT_TYPE,
        )

    return texts.select(
        "doc_id", evaluate_once(probe_udf("text")).alias("found")
    ).select("doc_id", "found.*")


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the `covered` word positions for each content hash (`wording`) and matching `window`."""
    probes = doc_probes.select("wording", "n_words", inline("probes"))
    window_tokens = split("window", " ")
    length = F.size(window_tokens)
    start = col("position") - col("offset")
    is_long_enough = col("n_words") >= length
    is_in_bounds = start.between(0, col("n_words") - length)
    doc_tokens = F.slice(split("context", " "), col("lead") - col("offset") + 1, length)
    candidates = lookup_join(probes, prefixes, ["shingle"]).where(
        is_long_enough & is_in_bounds
    )
    compared = candidates.withColumn(
        "agrees",
        evaluate_once(zip_with(window_tokens, doc_tokens, lambda a, b: a == b)),
    )

    offsets = sequence(lit(1), F.size("agrees") - col("size") + 1)
    matching_offsets = F.filter(
        offsets, lambda offset: array_min(F.slice("agrees", offset, "size"))
    )
    return (
        compared.where(F.size(matching_offsets) >= col("needs"))
        .groupBy("wording", "window")
        .agg(collect_set(start).alias("starts"))
        .withColumn("covered", _covered_positions(col("starts"), length))
        .drop("starts")
    )


def _covered_positions(starts: Column, length: Column) -> Column:
    ranges = transform(starts, lambda start: sequence(start, start + length - 1))
    return array_distinct(flatten(ranges))


def _aggregate_hits(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate matches per `wording` into `n_hit`, span `starts` and `stops`, and `item_ids`."""
    positions = occurrences.select("wording", explode("covered").alias("position"))
    hit_positions = positions.groupBy("wording").agg(
        sort_array(collect_set("position")).alias("hit")
    )

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda position, i: ~get("hit", i + step).eqNullSafe(position + step)
        )

    matched_items = lookup_join(
        occurrences.select("wording", "window"), item_windows, ["window"]
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    return hit_positions.join(
        matched_items.groupBy("wording").agg(item_ids), "wording"
    ).select(
        "wording",
        F.size("hit").alias("n_hit"),
        find_span_boundaries(-1).alias("starts"),
        transform(find_span_boundaries(1), lambda last: last + 1).alias("stops"),
        "item_ids",
    )
