"""Quality filtering based on word and repetition counts and an n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), with a threshold in place of resampling so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    every,
    floor,
    lit,
    pmod,
    xxhash64,
)

from matinee.llm.columns import with_fields
from matinee.llm.corpus import sanitize_text
from matinee.llm.words import GOLDEN_RATIO, WordHashes, hash_words, iter_text_batches
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.sources.scratch import materialize_with_metrics

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Scores are bounded by the logarithm of the corpus size, so the histogram size is bounded too.
_BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualitySettings:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    gram_sizes: tuple[int, ...] = (1, 2)
    buckets: int = 2**18
    # Additive smoothing for each bucket's trusted count and the count expected from the raw corpus.
    pseudo_count: float = 4.0
    # One in this many trusted documents is held out of the target set to tune the threshold.
    holdout_every: int = 4
    # Cost of rejecting a trusted document, relative to keeping an untrusted one.
    rejection_cost: float = 4.0
    # Fallback for when the labels do not include both classes.
    default_threshold: float = -0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log(p_trusted / p_raw), and the minimum mean log ratio needed to keep a text."""

    log_ratios: np.ndarray
    threshold: float
    settings: QualitySettings


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit n-gram log ratios of the trusted documents against all `docs`, and tune the threshold.

    `labels` has `doc_id` and a boolean `trusted` for any subset of the corpus. Null labels are
    ignored, and a document with conflicting labels is untrusted. The threshold minimizes the cost
    on labelled documents outside the target set. Without trusted words every score is 0 and passes.
    Each task pre-aggregates its counts by bucket, so frequent words and duplicates cause no skew.
    """
    labels, metrics = materialize_with_metrics(
        labels.dropna(subset=["doc_id", "trusted"])
        .groupBy("doc_id")
        .agg(every("trusted").alias("trusted")),
        rows=count("*"),
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(settings.holdout_every)) == 0
    labels = labels.withColumn("in_target", col("trusted") & ~is_holdout)
    texts = ensure_parallelism(docs.select("doc_id", sanitize_text().alias("text")))
    label_bytes = 64 * metrics["rows"]

    texts_with_labels = lookup_join(texts, labels, ["doc_id"], "left", label_bytes)
    raw_counts, target_counts = _count_ngram_buckets(
        texts_with_labels.select("text", "in_target").fillna(False), settings
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + settings.pseudo_count)
        / (expected_counts + settings.pseudo_count)
    )
    model = QualityModel(log_ratios, settings.default_threshold, settings)

    validation_docs = lookup_join(
        texts, labels.filter(~col("in_target")), ["doc_id"], "inner", label_bytes
    )
    return replace(
        model,
        threshold=_find_min_cost_threshold(
            score_quality(validation_docs, model), settings
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `COUNT_COLUMNS`, `score`, `base_failed` and `kept` for each `text`, without a shuffle.

    Words are split on ASCII whitespace, and a null text has none. `word_chars` counts their code
    points, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words in any window that repeats in the
    text. `base_failed` flags too few words or too many repeated ones. `score` is the mean
    log-likelihood ratio per n-gram, or 0 without words; the threshold is inclusive. Rows are scored
    independently, regardless of id. Empty input returns an empty result.
    """
    settings = model.settings
    docs_with_metrics = with_fields(docs, _compute_metrics(docs, model))
    base_failed = (col("n_words") < settings.min_words) | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * col("n_words")
    )
    return docs_with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("score") >= model.threshold),
        }
    )


def _count_ngram_buckets(texts: DataFrame, settings: QualitySettings) -> np.ndarray:
    """Return two rows of per-bucket n-gram counts: for all texts, and for those `in_target`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * settings.buckets, np.int64)
        for batch in batches:
            in_target = batch["in_target"].to_numpy(zero_copy_only=False)
            for text_batch in iter_text_batches(batch["text"]):
                target_flags, in_target = np.split(in_target, [len(text_batch)])
                buckets, text_indices = _hash_ngrams_to_buckets(
                    hash_words(text_batch), settings
                )
                np.add.at(counts, 2 * buckets + target_flags[text_indices], 1)
        raw_counts = counts[0::2] + counts[1::2]
        target_counts = counts[1::2]
        nonempty = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonempty,
                "raw": raw_counts[nonempty],
                "target": target_counts[nonempty],
            }
        )

    partial_counts = texts.mapInArrow(
        count_partition, "bucket bigint, raw bigint, target bigint"
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns
    )
    counts = np.zeros((2, settings.buckets))
    counts[:, buckets.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _find_min_cost_threshold(
    scored_docs: DataFrame, settings: QualitySettings
) -> float:
    """Return the midpoint of the lowest gap between scores that minimizes misclassification cost."""
    trusted = col("trusted")
    histogram = (
        scored_docs.filter(~col("base_failed"))
        .groupBy(floor(col("score") * _BINS_PER_NAT))
        .agg(count_if(trusted), count_if(~trusted))
    )
    bins, n_trusted, n_untrusted = (
        np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    if not n_trusted.any():
        return settings.default_threshold
    false_negatives = np.cumsum(n_trusted) - n_trusted
    true_negatives = np.cumsum(n_untrusted) - n_untrusted
    cutoff_index = np.argmin(settings.rejection_cost * false_negatives - true_negatives)
    if cutoff_index == 0:
        return min(settings.default_threshold, float(bins[0]) / _BINS_PER_NAT)
    return float(bins[cutoff_index - 1] + 1 + bins[cutoff_index]) / 2 / _BINS_PER_NAT


def _compute_metrics(docs: DataFrame, model: QualityModel) -> Column:
    settings = model.settings
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def compute_batch_metrics(texts: list[bytes]) -> pa.StructArray:
        words = hash_words(texts)
        buckets, text_indices = _hash_ngrams_to_buckets(words, settings)
        log_ratio_sums = np.bincount(
            text_indices, log_ratios.value[buckets], len(texts)
        )
        columns = [
            words.counts,
            [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words, settings.repeat_window),
            log_ratio_sums
            / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1),
        ]
        return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "score"])

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in COUNT_COLUMNS), "score double"])
    )
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_batch_metrics(text_batch)
                for text_batch in iter_text_batches(texts)
            ]
        )

    return metrics_udf(sanitize_text())


def _hash_ngrams_to_buckets(
    words: WordHashes, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and the source text index of every n-gram."""
    ngrams = [words.grams(size) for size in settings.gram_sizes]
    high_bits = (
        np.concatenate([ngram.hashes for ngram in ngrams]) >> np.uint64(33)
    ).view(np.int64)
    return high_bits * settings.buckets >> 31, np.concatenate(
        [ngram.owners for ngram in ngrams]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes, window_size: int) -> np.ndarray:
    windows = words.grams(window_size)
    keys = windows.hashes + windows.owners.astype(np.uint64) * GOLDEN_RATIO
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = windows.starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[starts[:, None] + np.arange(window_size)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
