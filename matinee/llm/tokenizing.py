"""Tokenise documents into chunks of token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from matinee.llm.corpus import deduplicate_by_id, sanitize_text
from matinee.operators.skew import ensure_parallelism

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Latin-1 letters, and ASCII punctuation except the apostrophe, which can start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

_MAX_CACHED_WORDS = 2**20
_MAX_CACHED_WORD_BYTES = 48


class CachedWordEncoder:
    """Encoder with a per-word cache, for tokenizers that lowercase text and discard whitespace.

    These tokenizers spend most of their time on preprocessing rather than merges. Most cache misses
    are letters followed by punctuation, so the letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._cache: dict[bytes, bytes] = {}
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model_letters = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check that the fast path matches `tokenizer` on letters, punctuation and whitespace."""
        if tokenizer.pre_tokenizer is None:
            return False
        words = [f"A{letter}b" for letter in _LETTERS] + [
            f"It{punct}." for punct in _PUNCTUATION
        ]
        probe = "".join(
            space.join(words) + 2 * space for space in string.whitespace
        ).encode()
        return cls(tokenizer).encode(probe) == _encode_full_text(tokenizer, probe)

    def encode(self, text: bytes) -> bytes:
        get_cached = self._cache.get
        return b"".join(
            [get_cached(word) or self._learn(word) for word in text.split()]
        )

    def _learn(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(text := word.decode())
        if not word_match:
            ids = _encode_full_text(self._tokenizer, word)
        elif (letters := word_match[1].lower()) != text:
            ids = self.encode(f"{letters} {word_match[2]}".encode())
        else:
            tokens = self._model.tokenize(letters.translate(self._model_letters))
            ids = _pack_token_ids([token.id for token in tokens])
        if len(self._cache) >= _MAX_CACHED_WORDS:
            self._cache.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._cache[word] = ids
        return ids


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | Path, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each full `text`, append `end_id`, and split the ids into chunks of `max_length`.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length` and `ids` (packed as little-endian uint32). Only a document's last chunk can be
    shorter. A null or empty text yields only `end_id`, and special token strings in the text are
    encoded as ordinary text. Null and duplicate ids are handled by `deduplicate_by_id`. Empty input
    produces empty output.
    """
    # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_bytes()}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = tokenizer_broadcast.value
        if "encode" not in worker_state:
            worker_state["encode"] = _build_encoder(worker_state["file"])
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.to_pydict().values()):
                ids = worker_state["encode"](text) + _pack_token_ids([end_id])
                for chunk_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_length)
                ):
                    chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    rows.append(
                        (doc_id, chunk_index, start, len(chunk) // ID_BYTES, chunk)
                    )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts_df = deduplicate_by_id(docs.select("doc_id", "text"))
    texts_df = texts_df.select(
        col("doc_id").cast("bigint"), sanitize_text().cast("binary")
    )
    return ensure_parallelism(texts_df).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def _build_encoder(tokenizer_bytes: bytes) -> Callable[[bytes], bytes]:
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if CachedWordEncoder.suits(tokenizer):
        return CachedWordEncoder(tokenizer).encode
    return partial(_encode_full_text, tokenizer)


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_token_ids(
        tokenizer.encode(text.decode(), add_special_tokens=False).ids
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
