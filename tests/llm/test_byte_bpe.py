from functools import cache
from hashlib import sha256

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import byte_bpe, queries
from matinee.llm.corpus import read_table, resolve_tokenizer_path
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

CHARACTERS = " \n\t\r\xa0\x1f\u3000'._!1²aé中、😀\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "re", "the", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
) | st.text(max_size=60)


@cache
def ranks():
    return byte_bpe.load_ranks(resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))


@cache
def whole():
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def tree(leaf_size):
    return byte_bpe.TreeCodec(ranks(), leaf_size)


@settings(max_examples=1000, deadline=None)
@given(TEXT_STRATEGY, st.sampled_from([1, 3, 20]))
def test_tree_codec_matches_tiktoken_for_any_leaf_size(text, leaf_size):
    assert tree(leaf_size).encode(text).ids == whole().encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_join_satisfies_monoid_laws(first, second, third):
    join = tree(20).join
    a, b, c, identity = map(tree(20).encode, (first, second, third, ""))
    assert join(join(a, b), c) == join(a, join(b, c))
    assert join(identity, a) == a == join(a, identity)


def test_long_whitespace_runs_match_tiktoken():
    for text in ("a" + " \n" * 60_000 + "b", "a" + " " * 120_000 + "b", "\n" * 120_000):
        assert tree(4096).encode(text).ids == whole().encode_ordinary(text)


def test_query_matches_tiktoken(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = whole().encode_ordinary(text or "")
        digests = (
            sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert (
        collect_sorted_tuples(queries.byte_token_digests(spark, data_dir)) == expected
    )


def test_edge_case_rows_round_trip(spark):
    texts = [None, "", "\x00", prose(200_000, 1), "ab" * 100_000, " " * 1_100_000 + "x"]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (2, "\x00"), (None, "a")])
    )
    rows = records(
        byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks()), ranks())
    )
    assert len(rows) == 8 and preserves_conflicting_columns(rows)
    assert all(row["decoded"] == (row["text"] or "").encode() for row in rows)
    assert records(byte_bpe.encode_texts(documents(spark, {}), ranks())) == []


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(None,), ([1, None],), ([10**6],), ([-1],), ([],)]
    decoded = byte_bpe.decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>"), ranks()
    )
    assert collect_sorted_tuples(decoded, "decoded") == [(None,)] * 4 + [(b"",)]
