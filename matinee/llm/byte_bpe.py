"""Divide-and-conquer byte-level BPE: encode each half of a text, then merge the encodings."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from matinee.llm.columns import named_struct, with_fields
from matinee.llm.corpus import sanitize_text
from matinee.operators.skew import ensure_parallelism

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. BPE merges
# are applied to each pre-token separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A split boundary ends a pre-token regardless of context: no pre-token has whitespace after a
# non-whitespace character, or punctuation after a letter or digit. `SPLIT_PATTERN` has no
# lookbehind and looks ahead only from whitespace, so the tokens on each side are independent.
_SPLIT_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t-\r])|(?<=[^\W_\U00010000-\U0010ffff])(?=[!-/:-@\[-`{-~、。，])"
)

# Unicode whitespace. A run of `_LONG_WHITESPACE_CHARS` overflows tiktoken's regex engine stack.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{_WHITESPACE}])([{_WHITESPACE}]{{{_LONG_WHITESPACE_CHARS},}})(?![^{_WHITESPACE}])"
)


class EncodedSpan(NamedTuple):
    text: str
    ids: list[int]


class TreeCodec:
    """BPE encoder and decoder that recursively splits input to `leaf_size` characters or ids."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int) -> None:
        self._ranks, self._leaf_size = ranks, leaf_size
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._pieces = self._merger(SPLIT_PATTERN)

    def encode(self, text: str) -> EncodedSpan:
        if len(text) <= self._leaf_size:
            return EncodedSpan(text, self._merge(text))
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        """Return the encoding of two concatenated spans. Associative, with empty text as identity.

        A window around the join point doubles until each side reaches a split boundary or the end
        of its text. Only that window is re-encoded, since the tokens outside it cannot change.
        """
        start = stop = None
        window_size = 8
        while start is None or stop is None:
            window_size *= 2
            start = (
                _find_last_boundary(left.text, window_size) if start is None else start
            )
            stop = (
                _find_first_boundary(right.text, window_size) if stop is None else stop
            )
        tail, head = left.text[start:], right.text[:stop]
        prefix_ids = left.ids[
            : len(left.ids) - self._tokens_in(tail, reversed(left.ids))
        ]
        suffix_ids = right.ids[self._tokens_in(head, right.ids) :]
        return EncodedSpan(
            left.text + right.text,
            [*prefix_ids, *self._merge(tail + head), *suffix_ids],
        )

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._pieces.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _tokens_in(self, text: str, ids: Iterable[int]) -> int:
        """Count the leading `ids` whose combined byte length equals that of `text`."""
        num_bytes = len(text.encode())
        offsets = accumulate(map(self._sizes.get, ids), initial=0)
        return next(
            count for count, offset in enumerate(offsets) if offset == num_bytes
        )

    def _merge(self, text: str) -> list[int]:
        if len(text) < _LONG_WHITESPACE_CHARS:
            return self._pieces.encode_ordinary(text)
        ids = []
        for index, part in enumerate(_LONG_WHITESPACE_RUN.split(text)):
            ids += (self._single_piece if index % 2 else self._pieces).encode_ordinary(
                part
            )
        return ids

    @cached_property
    def _single_piece(self) -> tiktoken.Encoding:
        return self._merger(r"(?s).+")

    def _merger(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Load merge ranks from a .tiktoken file, which has a base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_texts(
    docs_df: DataFrame, ranks: dict[bytes, int], leaf_size: int = 4096
) -> DataFrame:
    """Add `token_ids`, matching tiktoken's encoding of the full `text` without special tokens.

    Null or empty text produces no tokens, and empty input produces empty output. Each row is
    encoded independently within a single task, regardless of its id. Recursive splitting keeps
    the cost linear in the text length.
    """
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(broadcast_ranks.value, leaf_size)
        for texts in batches:
            encoded = (codec.encode(text).ids for text in texts.to_pylist())
            rows = [np.fromiter(ids, np.int32, len(ids)) for ids in encoded]
            yield pa.array(rows, pa.list_(pa.int32()))

    return with_fields(
        ensure_parallelism(docs_df), named_struct(token_ids=encode(sanitize_text()))
    )


def decode_tokens(
    docs_df: DataFrame, ranks: dict[bytes, int], leaf_size: int = 4096
) -> DataFrame:
    """Add `decoded`, the bytes of each row's `token_ids`, or null if any id is null or unknown."""
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(ranks)

    def decode_row(codec: TreeCodec, ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return codec.decode(ids.to_numpy())
        except (KeyError, OverflowError):
            return None

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(broadcast_ranks.value, leaf_size)
        for id_lists in batches:
            yield pa.array(
                [decode_row(codec, ids.values) for ids in id_lists], pa.binary()
            )

    return docs_df.withColumn("decoded", decode("token_ids"))


def _find_last_boundary(text: str, window_size: int) -> int | None:
    """Find the last boundary in the trailing window, else 0 if it covers the text, else None."""
    boundaries = [
        match.start()
        for match in _SPLIT_BOUNDARY.finditer(text, max(len(text) - window_size, 0))
    ]
    return boundaries[-1] if boundaries else 0 if window_size >= len(text) else None


def _find_first_boundary(text: str, window_size: int) -> int | None:
    """Find the first boundary in the leading window, else the text's end if covered, else None."""
    match = _SPLIT_BOUNDARY.search(text, 0, window_size)
    return match.start() if match else len(text) if window_size >= len(text) else None
