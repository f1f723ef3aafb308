"""The words of many texts as one array of hashes, for the n-gram work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Texts are taken about this many bytes at a time, so that their arrays stay in the CPU's cache.
_SLICE_BYTES = 2**18


class NGramHashes(NamedTuple):
    """Runs of consecutive words: the hash of each, its text's number and its first word's."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


class WordHashes(NamedTuple):
    """The hash of every word, the number of its text, and the count of words in each text."""

    hashes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def grams(self, size: int) -> NGramHashes:
        """Every run of `size` words that lies within one text."""
        runs = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:runs].copy()
        for step in range(1, size):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes[step : step + runs]
        starts = np.flatnonzero(self.owners[:runs] == self.owners[size - 1 :])
        return NGramHashes(mix64(hashes[starts]), self.owners[starts], starts)


def hash_words(texts: list[bytes]) -> WordHashes:
    """Split UTF-8 texts at ASCII white space and give each word a 64-bit hash."""
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, stops = edges[0::2], edges[1::2]
    lengths = stops - starts

    # A word of up to 16 bytes is told by its length and its first and last eight bytes.
    eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    spare_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = eight_bytes[starts] << spare_bits
    tail = eight_bytes[np.maximum(starts, stops - 8)] << spare_bits
    hashes = mix64(mix64(head + lengths.astype(np.uint64) * GOLDEN_RATIO) + tail)
    long = np.flatnonzero(lengths > 16)
    spans = zip(starts[long].tolist(), stops[long].tolist())
    hashes[long] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )

    ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return WordHashes(hashes, np.repeat(np.arange(len(texts)), counts), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: a bijection that lets every input bit reach every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Non-null texts as UTF-8, in order, in lists of bounded size. No text is cut."""
    current, size = [], 0
    for text in texts.cast(pa.large_binary()).to_pylist():
        current.append(text)
        size += len(text) + 256
        if size >= _SLICE_BYTES:
            yield current
            current, size = [], 0
    if current:
        yield current
