import random
import re
import string
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from matinee.llm import collocations, hash_filter, phrase_counts, queries
from matinee.llm.collocations import mine_collocations, association_score
from matinee.llm.corpus import read_table
from matinee.llm.phrase_counts import WITH_NEXT, PhraseCorpus
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_tuples

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_ngrams(words, sizes):
    return (
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    )


def mine_collocations_brute_force(docs, min_count=100, max_words=5, top=2000):
    counts_by_lang, rows = defaultdict(Counter), []
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                generate_ngrams(words, range(1, max_words + 1))
            )
    for lang, freq in sorted(counts_by_lang.items()):
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        frequent = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        nested_pairs = (
            (subphrase, phrase)
            for phrase in frequent
            for subphrase in generate_ngrams(phrase, range(2, len(phrase)))
        )
        scored = []
        for words in frequent - {
            subphrase
            for subphrase, phrase in nested_pairs
            if freq[phrase] >= freq[subphrase]
        }:
            splits = (
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            )
            score, _, *split_counts = min(
                (1000 * freq[words] * total_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return rows


def run_collocation_mining(spark, docs, **limits):
    df = spark.createDataFrame(docs, "lang string, text string").coalesce(2)
    return collect_sorted_tuples(
        mine_collocations(add_conflicting_columns(df), **limits)
    )


def corpus(seed):
    """Generate texts with common words, fixed phrases, their subphrases and overlapping repeats."""
    rng = random.Random(seed)
    fragments = [
        "the",
        "The",
        "of",
        "É",
        "é x",
        ".",
        "\r",
        "ha ha ha",
        "new\tyork",
        "york",
        "😀 ￿",
    ]
    fragments += [
        "one two three four five six",
        "two three",
        "ad hoc,",
        "\0 z",
        "ad lib",
    ]
    weights = [40, 10, 20, 3, 3, 15, 2, 3, 3, 1, 1, 2, 1, 1, 1, 1]
    langs = ["en", "en", "de", None, "und", ""]
    return [
        (rng.choice(langs), " ".join(rng.choices(fragments, weights, k=60)))
        for _ in range(90)
    ]


def test_collocations_match_brute_force(spark):
    docs = corpus(1) + [("en", None), ("xx", ""), ("en", "ha " * 300_000)] * 2
    assert (
        run_collocation_mining(spark, docs, min_count=4)
        == mine_collocations_brute_force(docs, 4)
        != []
    )


def test_small_chunks_and_saturated_filter_do_not_affect_results(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "CHUNK_BYTES", 900)
    monkeypatch.setattr(hash_filter, "MAX_CELL_BITS", 2)
    docs = corpus(2)
    limits = {"min_count": 3, "max_words": 3, "top": 7}
    assert run_collocation_mining(
        spark, docs, **limits
    ) == mine_collocations_brute_force(docs, **limits)


def test_prunes_low_scoring_prefixes_but_expands_potential_ties(spark, monkeypatch):
    expanded_prefixes = set()
    original_count = PhraseCorpus.count

    def count_spy(self, candidates, expected):
        expanded_prefixes.update(
            phrase
            for (phrase,) in collect_sorted_tuples(
                candidates.filter(f"kind = {WITH_NEXT}"), "phrase"
            )
        )
        return original_count(self, candidates, expected)

    monkeypatch.setattr(PhraseCorpus, "count", count_spy)
    monkeypatch.setattr(collocations, "WIDENING", 1)
    # 'x y' ties on score with 'a b', which is finalized much earlier, and wins the tie on count.
    text = "a b. " * 2 + "b. " * 6 + "m. " * 4 + "x y. " * 8 + "of the. " * 9
    assert run_collocation_mining(spark, [("en", text)], min_count=2, top=1) == [
        ("en", 1, "x y", 8, 8, 8, 48, 6000)
    ]
    assert "x" in expanded_prefixes and not expanded_prefixes & {"of", "the"}


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    total_words = 9 * 10**17 + 7
    left = 3 * 10**15 + 2
    right = 10**15 + 1
    (score,) = (
        spark.range(1)
        .select(association_score(*map(lit, (phrase_count, total_words, left, right))))
        .first()
    )
    assert score == 1000 * phrase_count * total_words // (left * right)


def test_empty_input_returns_no_rows(spark):
    assert run_collocation_mining(spark, []) == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "lang", "text"
    )
    assert (
        collect_sorted_tuples(queries.top_collocations(spark, data_dir))
        == mine_collocations_brute_force(docs)
        != []
    )
