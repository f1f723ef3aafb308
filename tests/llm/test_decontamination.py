import math
import random
import re
import string

import pytest

from matinee.llm import hash_filter, queries
from matinee.llm.corpus import read_table
from matinee.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    sha256,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def build_windows(items, size):
    windows = {}
    for item_id, text in items:
        if words := tokenize_words(text):
            for start in range(max(len(words) - size + 1, 1)):
                windows.setdefault(words[start : start + size], set()).add(item_id)
    return windows


def is_match(window, doc_span, matching):
    size = min(matching.shingle_words, len(window))
    offsets = range(len(window) - size + 1)
    matched_shingles = sum(
        window[i : i + size] == doc_span[i : i + size] for i in offsets
    )
    return matched_shingles >= math.ceil(matching.containment * len(offsets))


def find_matches_brute_force(docs, items, matching):
    """Compare every benchmark window with every same-length span of every document."""
    rows = []
    windows = build_windows(items, matching.window_words)
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for window, item_ids in windows.items():
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)], matching):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids |= item_ids - {None}
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        stops = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        rows.append(
            (doc_id, len(words), len(hit_positions), starts, stops, sorted(matched_ids))
        )
    return rows


def found(spark, docs, items, matching=MatchSettings()):
    benchmark = add_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    )
    result = find_contamination(
        add_conflicting_columns(documents(spark, docs)), benchmark, matching
    )
    return collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "spans.start", "spans.stop", "item_ids"
    )


def generate_small_vocab_texts(count, lengths, seed):
    """Generate texts from a vocabulary small enough that shingles repeat in every order."""
    rng = random.Random(seed)
    tokens = ["a ", "A-", "b_", "É\n", "é, "]
    return [
        (n, "".join(rng.choices(tokens, k=rng.choice(lengths)))) for n in range(count)
    ]


@pytest.mark.parametrize("matching", [MatchSettings(6, 3), MatchSettings(8, 2, 0.7)])
def test_join_matches_brute_force(spark, matching):
    docs = generate_small_vocab_texts(80, range(60), 1)
    items = generate_small_vocab_texts(20, [0, 2, 3, 4, 5, 9, 14], 2)
    assert found(spark, docs, items, matching) == find_matches_brute_force(
        docs, items, matching
    )


def test_saturated_filter_and_hot_keys_do_not_affect_results(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(hash_filter, "MAX_CELL_BITS", 1)
    items = [(n, prose(30, n)) for n in range(12)]
    docs = [
        (n, f"{prose(20, -n % 2 * n)} {prose(15, n % 2 * n % 20)}") for n in range(90)
    ]
    assert found(spark, docs, items) == find_matches_brute_force(
        docs, items, MatchSettings()
    )


def test_edge_case_rows_are_evaluated_independently(spark):
    passage = prose(12, 1)
    long_text = prose(200_000, 2)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "Lone1"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (None, passage),
        (1, None),
        (1, ""),
        (2, "LONE1 lone12"),
        (3, f"{long_text} {passage}"),
    ] * 2
    assert found(spark, docs, items)[::2] == [
        (None, 12, 12, [0], [12], [9, 10]),
        (1, 0, 0, [], [], []),
        (1, 0, 0, [], [], []),
        (2, 2, 1, [0], [1], []),
        (3, 200_012, 12, [200_000], [200_012], [9, 10]),
    ]
    assert found(spark, [], items) == []
    assert found(spark, [(1, passage)], []) == [(1, 12, 0, [], [], [])]


def test_drops_documents_above_contamination_threshold(spark):
    item = prose(10, 1)
    texts = {1: item, 2: f"{item} {prose(10, 2)}", 3: prose(20, 3)}
    benchmark = spark.createDataFrame([("q-1", item)], "item_id string, text string")
    docs = add_conflicting_columns(documents(spark, texts))
    retained_rows = records(drop_contaminated(docs, benchmark, 0.5))
    assert sorted(row["doc_id"] for row in retained_rows) == [
        2,
        3,
    ] and preserves_conflicting_columns(retained_rows)


def test_query_matches_sliding_window_lookup(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    windows = build_windows(
        collect_sorted_tuples(read_table(spark, data_dir, "benchmark")), 10
    )
    sizes = set(map(len, windows))
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := windows.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids))
        digest = sha256(",".join(sorted(matched_ids)))
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert (
        collect_sorted_tuples(queries.benchmark_overlaps(spark, data_dir)) == expected
    )
    assert any(row[-1] for row in expected)
