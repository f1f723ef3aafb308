import bisect
import random
import struct
import zlib
from collections import defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.errors import InputError
from matinee.llm import queries
from matinee.llm.corpus import read_table, resolve_tokenizer_path
from matinee.llm.packing import assemble_sequences, pack_pieces
from matinee.llm.stages import PACKING_TOKENIZER
from matinee.llm.tokenizing import CachedWordEncoder, tokenize_into_chunks
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *" \n\xa0\x1f'.,!_1ÉßΣİJ中😀̌",
    "'s",
    "'LL",
    "The",
    "ción",
    "<|endoftext|>",
]


@cache
def tokenizer(name=PACKING_TOKENIZER):
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def encode_token_ids(text, name=PACKING_TOKENIZER):
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_tightly_packed(placements, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert len(seq_lengths) <= 1.005 * count_best_fit_sequences(
        [row["length"] for row in placements], capacity
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
    | st.text(max_size=30)
)
def test_cached_word_encoder_matches_tokenizer(text):
    assert CachedWordEncoder(tokenizer()).encode(text.encode()) == encode_token_ids(
        text
    )


def test_query_chunks_and_packs_every_token(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = encode_token_ids(text) + bytes(4)
        chunks = enumerate(
            ids[start : start + 8192] for start in range(0, len(ids), 8192)
        )
        expected += [
            (doc_id, i, 2048 * i, len(chunk) // 4, zlib.crc32(chunk))
            for i, chunk in chunks
        ]
    placements = records(queries.packed_pieces(spark, data_dir))
    assert sorted(tuple(row.values())[:5] for row in placements) == expected
    assert_tightly_packed(placements, 2048)


@pytest.mark.parametrize("common_length", [1, 171])
def test_packs_pieces_with_skewed_lengths(spark, common_length):
    rng = random.Random(common_length)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 511) for _ in range(4000)]
    rows = [(i, 0, length) for i, length in enumerate(lengths + [common_length] * 2000)]
    placements = records(pack_pieces(spark.createDataFrame(rows, PIECE_SCHEMA), 511))
    assert sorted(tuple(row.values())[:3] for row in placements) == rows
    assert_tightly_packed(placements, 511)


def test_accepts_duplicate_and_null_keys_and_rejects_invalid_lengths(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 7), (None, None, 3)]
    placements = records(
        pack_pieces(
            add_conflicting_columns(spark.createDataFrame(rows, PIECE_SCHEMA)), 10
        )
    )
    assert len(placements) == 4 and preserves_conflicting_columns(
        placements, ["sequence_id"]
    )
    assert_tightly_packed(placements, 10)
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, None), (2, 0, 0), (3, 0, 11)], PIECE_SCHEMA),
            10,
        )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_sequences(spark, name):
    assert CachedWordEncoder.suits(tokenizer(name)) == (name == PACKING_TOKENIZER)
    texts = {
        1: None,
        2: "",
        3: " a" * 63,
        4: " a" * 64,
        5: prose(50_000, 1),
        6: "<|endoftext|>",
    }
    docs = add_conflicting_columns(
        documents(spark, [*texts.items(), (2, ""), (None, "x")])
    )
    pieces = tokenize_into_chunks(docs, resolve_tokenizer_path(name), 64)
    placements = pack_pieces(pieces.drop("ids"), 64)
    sequences = dict(
        collect_sorted_tuples(
            assemble_sequences(placements, pieces), "sequence_id", "ids"
        )
    )
    reconstructed = defaultdict(bytes)
    for doc_id, _, _, length, sequence_id, offset in collect_sorted_tuples(placements):
        reconstructed[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert reconstructed == {
        doc_id: encode_token_ids(text, name) + bytes(4)
        for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_pieces(spark):
    pieces = tokenize_into_chunks(
        documents(spark, {}), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert records(pack_pieces(pieces)) == []
