import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import near_dedup, probminhash, queries
from matinee.llm.corpus import read_table
from matinee.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import records, collect_sorted_tuples

TEXT_STRATEGY = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=25).map(
    " ".join
)


def count_shingles(text, size=5):
    tokens = (text or "").encode().split()
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    )


def similarity(x, y):
    if x.keys().isdisjoint(y):
        return 0
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pair_counts.items())
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def generate_templated_texts(count):
    """Yield 400-word texts from one template with 16 fields of 30 possible values each."""
    rng, tokens = random.Random(0), words(400, 1)
    for _ in range(count):
        tokens[12::25] = (f"value{rng.randrange(30)}" for _ in range(16))
        yield " ".join(tokens)


def cluster_brute_force(texts):
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            clusters[a] != clusters[b]
            and similarity(shingles[a], shingles[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return sorted((doc_id, root, doc_id == root) for doc_id, root in clusters.items())


@settings(max_examples=200, deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_probability_jaccard_matches_definition_and_respects_upper_bound(first, second):
    pair = probminhash.weighted_shingles([first.encode(), second.encode()], 1)
    exact = probminhash.probability_jaccard(*pair)
    assert exact == pytest.approx(
        similarity(count_shingles(first, 1), count_shingles(second, 1))
    )
    assert exact <= probminhash.similarity_bounds(pair, *np.eye(2, dtype=bool))[0, 0]


def test_signature_match_rate_approximates_probability_jaccard():
    texts = [b"a " * 9 + b"b c", b"a b c", b"a b b b d", prose(500, 1).encode()]
    shingles = probminhash.weighted_shingles([*texts, prose(400, 1).encode()], 1)
    signatures = probminhash.compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(shingles)), 2):
        exact = probminhash.probability_jaccard(shingles[a], shingles[b])
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.03)
    assert (probminhash.compute_signatures(shingles[3:4], 4096) == signatures[3]).all()


def test_query_matches_brute_force_clustering(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, data_dir)
    ) == cluster_brute_force(texts)


def test_finds_all_duplicates_among_many_texts_near_threshold(spark, any_limits):
    rng, texts = random.Random(3), {}
    for doc_id in range(120):
        tokens = words(200, 1)
        for i in rng.sample(range(200), rng.randint(2, 4)):
            tokens[i] = f"new{doc_id}"
        texts[doc_id] = " ".join(tokens)
    expected = cluster_brute_force(texts)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 110
    small_block_settings = NearDedupSettings(block_bytes=2**16, crowd_blocks=2)
    assert (
        collect_sorted_tuples(
            find_duplicate_clusters(documents(spark, texts), small_block_settings)
        )
        == expected
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = {
        doc_id: f"{prose(140, 0)}\n{prose(45, doc_id)}" for doc_id in range(1, 150)
    }
    texts |= {200: texts[90] + " more", 201: texts[90] + " more still"}
    tiles_spy = Mock(wraps=near_dedup._tiles)
    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    clusters = find_duplicate_clusters(
        documents(spark, texts), NearDedupSettings(crowd_blocks=0)
    )
    assert collect_sorted_tuples(clusters) == cluster_brute_force(texts)
    first_pass_count, second_pass_count = (
        call.args[0].count() for call in tiles_spy.call_args_list
    )
    assert first_pass_count > len(texts) and second_pass_count == 0


def test_templated_texts_have_bounded_verification_fanout(spark, monkeypatch):
    texts = dict(enumerate(generate_templated_texts(2000)))
    texts[5000] = texts[77] + " yours"
    verify_spy = Mock(wraps=near_dedup._verified_links)
    monkeypatch.setattr(near_dedup, "_verified_links", verify_spy)
    actual = collect_sorted_tuples(
        find_duplicate_clusters(documents(spark, texts)).filter("NOT is_kept")
    )

    # Texts that differ in more than ten fields have a similarity below 0.78.
    fields = np.array([text.split()[12:400:25] for text in texts.values()])
    neighbor_counts = [
        ((fields != doc_fields).sum(axis=1) <= 10).sum() for doc_fields in fields
    ]
    candidates = {
        doc_id: texts[doc_id]
        for doc_id, count in zip(texts, neighbor_counts)
        if count > 1
    }
    assert (
        actual == [row for row in cluster_brute_force(candidates) if not row[2]] != []
    )
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 7 * len(
        texts
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = prose(200_000, 1)
    base_text = " ".join("abcdefghijkl")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "a\nb"),
        (6, "a b c"),
        (None, "x"),
    ]
    rows += [(7, long_text), (8, long_text + " more"), (9, "y"), (9, "y"), (9, "z")]
    # The first two share exactly 8 of 10 shingles; the third shares 8 of 11 with the first.
    rows += [
        (-(2**63), base_text),
        (2**63 - 1, base_text + " m n"),
        (10, "x y z " + base_text),
    ]
    deduped_rows = records(
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    )
    assert sorted(row["doc_id"] for row in deduped_rows) == [
        -(2**63),
        1,
        4,
        6,
        7,
        9,
        10,
    ]
    assert "z" in [
        row["text"] for row in deduped_rows
    ] and preserves_conflicting_columns(deduped_rows)


def test_empty_input_returns_no_clusters(spark):
    assert records(find_duplicate_clusters(documents(spark, {}))) == []
