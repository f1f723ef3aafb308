"""Tokenize a corpus once, then compute exact counts of candidate phrases in repeated passes.

The corpus is stored as dictionary-encoded, single-language chunks: a vocabulary plus the text as
integer codes. Each pass starts at the first words of the candidates and extends them word by word,
pruning with a Bloom filter of their prefixes. Counts are exact because the filter treats all
occurrences of a phrase alike and phrases are grouped by their words, never by a hash.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    split,
    transform,
)

from matinee.llm.corpus import sanitize_text
from matinee.llm.hash_filter import HashFilter
from matinee.llm.words import GOLDEN_RATIO, hash_words, mix64
from matinee.operators.skew import ensure_parallelism
from matinee.sources.scratch import materialize_with_metrics, create_scratch_folder
from matinee.sources.tables import create_parquet_writer

UNKNOWN_LANGUAGE = "und"

# Count kinds: the phrase itself, the phrase with each next word, and the phrase with its previous
# word. The last is only a lower bound, and is exact if the previous word is always the same.
ITSELF, WITH_NEXT, WITH_PREVIOUS = range(3)
_INTERMEDIATE_KIND = 3

# Text is buffered up to this size, then flushed as one chunk per language.
CHUNK_BYTES = 2**23

# Phrases never span these delimiters. In a chunk they are all normalized to the token `.`, code 0.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"." * len(_SEGMENT_DELIMITERS),
)
_SEGMENT_END_CODE = 0

_CHUNK_SCHEMA = "lang string, vocabulary binary, codes binary, n_words bigint"
# Readers load a whole row group at a time, and by default Parquet only checks the row group size
# every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_COUNTS_SCHEMA = "lang string, kind int, phrase string, count bigint"


@dataclass(frozen=True)
class PhraseCorpus:
    """A tokenized corpus with per-language word counts.

    `words` holds each single-word `phrase` with a `count` of at least `min_count` in its `lang`.
    `totals` holds the total word count `n` per language.
    """

    chunks: DataFrame
    words: DataFrame
    totals: DataFrame
    frequent: HashFilter
    min_count: int

    @classmethod
    def of(cls, docs: DataFrame, min_count: int) -> PhraseCorpus:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                counts = np.bincount(chunk.codes)[1:]
                yield chunk.rows(ITSELF, [np.arange(1, len(counts) + 1)], counts)

        chunks = _materialize_chunks(docs)
        word_counts = _sum_partial_counts(
            chunks.mapInArrow(count_words, _COUNTS_SCHEMA), min_count
        )
        words, metrics = materialize_with_metrics(word_counts, rows=F.count("*"))
        totals = chunks.groupBy("lang").agg(F.sum("n_words").alias("n"))
        return cls(
            chunks,
            words,
            totals,
            _build_phrase_filter(words, metrics["rows"]),
            min_count,
        )

    def count(self, candidates: DataFrame, expected_rows: int) -> DataFrame:
        """Count the candidate phrases in a single pass over the corpus.

        `candidates` has about `expected_rows` rows of `lang`, `phrase` and the `kind` of count.
        Returns those columns and `count` where it is at least `min_count`; `phrase` is the phrase
        actually counted, including any added word. Bloom filter false positives may add a few
        phrases that were not requested.
        """
        frequent_filter = self.frequent
        prefix_sizes = sequence(lit(1), word_count(col("phrase")))
        prefixes = transform(prefix_sizes, lambda size: take_words(col("phrase"), size))
        prefix_rows = candidates.select(
            "lang", lit(_INTERMEDIATE_KIND), explode(prefixes)
        )
        phrase_filter = _build_phrase_filter(
            candidates.select("lang", "kind", "phrase").union(prefix_rows),
            2 * expected_rows,
        )

        def count_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                yield from chunk.count(phrase_filter, frequent_filter)

        return _sum_partial_counts(
            self.chunks.mapInArrow(count_phrases, _COUNTS_SCHEMA), self.min_count
        )


def word_count(phrase: Column) -> Column:
    return F.size(split(phrase, " "))


def take_words(phrase: Column, size: Column) -> Column:
    """Return the first `size` words, or the last `-size` words if `size` is negative."""
    return call_function("substring_index", phrase, lit(" "), size)


class _Chunk:
    """A chunk deserialized in a task. Its `codes` start and end with `_SEGMENT_END_CODE`."""

    def __init__(self, lang: str, vocabulary: bytes, codes: bytes) -> None:
        self.lang = lang
        self.vocabulary = vocabulary
        self.words = pc.split_pattern(
            pa.array([vocabulary], pa.string()), " "
        ).flatten()
        self.codes = np.frombuffer(codes, np.int32)

    def count(
        self, phrase_filter: HashFilter, frequent_filter: HashFilter
    ) -> Iterator[pa.RecordBatch]:
        def probe_filter(hashes: np.ndarray, kind: int) -> np.ndarray:
            return phrase_filter.admitted(_tag_hashes(hashes, kind))

        word_hashes = hash_words([self.vocabulary]).hashes
        unigram_hashes = _extend_hashes(
            np.full_like(word_hashes, _language_seed(self.lang)), word_hashes
        )
        is_frequent, is_first_word = np.zeros((2, len(unigram_hashes)), bool)
        is_frequent[frequent_filter.admitted(_tag_hashes(unigram_hashes, ITSELF))] = (
            True
        )
        is_first_word[probe_filter(unigram_hashes, _INTERMEDIATE_KIND)] = True
        is_frequent[_SEGMENT_END_CODE] = is_first_word[_SEGMENT_END_CODE] = False

        starts = np.flatnonzero(is_first_word[self.codes])
        hashes = unigram_hashes[self.codes[starts]]
        for size in count(1):
            if not len(starts):
                return
            if size > 1:
                yield self._count(ITSELF, starts[probe_filter(hashes, ITSELF)], size)
                yield self._with_previous(
                    starts[probe_filter(hashes, WITH_PREVIOUS)], size
                )
            can_extend = is_frequent[self.codes[starts + size]]
            starts, hashes = starts[can_extend], hashes[can_extend]
            yield self._count(
                WITH_NEXT, starts[probe_filter(hashes, WITH_NEXT)], size + 1
            )
            hashes = _extend_hashes(hashes, word_hashes[self.codes[starts + size]])
            prefix_matches = probe_filter(hashes, _INTERMEDIATE_KIND)
            starts, hashes = starts[prefix_matches], hashes[prefix_matches]

    def rows(
        self, kind: int, codes: list, counts: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch of phrase counts. `codes` holds one array per word position."""
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(counts)),
                "kind": np.full(len(counts), kind, np.int32),
                "phrase": pc.binary_join_element_wise(
                    *map(self.words.take, codes), " "
                ),
                "count": counts,
            }
        )

    def _count(self, kind: int, starts: np.ndarray, size: int) -> pa.RecordBatch:
        codes, aggregates = self._grouped(starts, size)
        return self.rows(kind, codes, aggregates["count_all"])

    def _with_previous(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        codes, aggregates = self._grouped(
            starts, size, ("previous", "min"), ("previous", "max")
        )
        previous = aggregates["previous_min"]
        has_unique_previous = (previous == aggregates["previous_max"]) & (
            previous != _SEGMENT_END_CODE
        )
        extended_codes = [
            word_codes[has_unique_previous] for word_codes in (previous, *codes)
        ]
        return self.rows(
            WITH_PREVIOUS, extended_codes, aggregates["count_all"][has_unique_previous]
        )

    def _grouped(
        self, starts: np.ndarray, size: int, *extra_aggs: tuple
    ) -> tuple[list, dict]:
        """Group the phrases at `starts`, returning their codes, counts and `extra_aggs` results."""
        key_columns = {
            str(offset): self.codes[starts + offset] for offset in range(size)
        }
        table = pa.table(key_columns | {"previous": self.codes[starts - 1]})
        groups = table.group_by(list(key_columns), use_threads=False)
        aggregated = groups.aggregate([([], "count_all"), *extra_aggs])
        columns = {
            name: aggregated[name].to_numpy() for name in aggregated.column_names
        }
        return [columns[name] for name in key_columns], columns


def _materialize_chunks(docs: DataFrame) -> DataFrame:
    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, buffered_bytes = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(*batch.to_pydict().values()):
                buffers[lang].append(text)
                buffered_bytes += len(text) + 1
                if buffered_bytes >= CHUNK_BYTES:
                    yield from map(_encode_chunk, buffers, buffers.values())
                    buffers, buffered_bytes = defaultdict(list), 0
        yield from map(_encode_chunk, buffers, buffers.values())

    lang = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        lang.alias("lang"), sanitize_text().cast("binary").alias("text")
    )
    path = str(create_scratch_folder(docs.sparkSession, "phrases") / "chunks")
    create_parquet_writer(
        ensure_parallelism(texts).mapInArrow(build_chunks, _CHUNK_SCHEMA)
    ).options(**_SMALL_ROW_GROUP_OPTIONS).save(path)
    return docs.sparkSession.read.schema(_CHUNK_SCHEMA).parquet(path)


def _encode_chunk(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    normalized = (
        b".".join([b"", *texts, b""])
        .translate(_NORMALIZATION_TABLE)
        .replace(b".", b" . ")
    )
    words = pc.split_pattern(pa.array([normalized], pa.large_binary()), b" ").flatten()
    encoded = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return pa.record_batch(
        {
            "lang": [lang],
            "vocabulary": [b" ".join(encoded.dictionary.to_pylist())],
            "codes": [codes.tobytes()],
            "n_words": [int(np.count_nonzero(codes))],
        }
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        for row in zip(batch["lang"], batch["vocabulary"], batch["codes"]):
            yield _Chunk(*(value.as_py() for value in row))


def _sum_partial_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    totals = partial_counts.groupBy("lang", "kind", "phrase").agg(
        F.sum("count").alias("count")
    )
    return totals.filter(col("count") >= min_count)


def _build_phrase_filter(phrases: DataFrame, expected_items: int) -> HashFilter:
    @arrow_udf("bigint")
    def hash_phrases(langs: pa.Array, kinds: pa.Array, texts: pa.Array) -> pa.Array:
        words = hash_words(texts.cast(pa.large_binary()).to_pylist())
        starts = np.cumsum(words.counts) - words.counts
        hashes = np.fromiter(map(_language_seed, langs.to_pylist()), np.uint64)
        for offset in range(words.counts.max(initial=0)):
            has_word = words.counts > offset
            hashes[has_word] = _extend_hashes(
                hashes[has_word], words.hashes[starts[has_word] + offset]
            )
        return pa.array(_tag_hashes(hashes, kinds.to_numpy()).view(np.int64))

    return HashFilter.of(
        phrases.select(hash_phrases("lang", "kind", "phrase")), expected_items
    )


def _language_seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes * GOLDEN_RATIO + word_hashes)


def _tag_hashes(hashes: np.ndarray, kind: int | np.ndarray) -> np.ndarray:
    return (hashes ^ np.uint64(kind)) * GOLDEN_RATIO
