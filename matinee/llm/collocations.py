"""Top-k collocation mining per language, using best-first branch and bound over phrase prefixes.

A phrase with count a, split into parts with counts l and r, scores 1000 * a * n / (l * r) at its
lowest-scoring split. Since a <= r, no extension of a prefix can score above 1000 * n / l for any
count l along that prefix. This upper bound orders the frontier. Each pass over the corpus extends
the most promising prefixes by one word and computes their exact scores. A prefix is pruned once its
bound falls below the k-th best score for its language. Prefixes that can only tie are not pruned.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.llm.phrase_counts import (
    ITSELF,
    WITH_NEXT,
    WITH_PREVIOUS,
    PhraseCorpus,
    take_words,
    word_count,
)
from matinee.operators.ordering import top_n_per_key
from matinee.operators.skew import lookup_join, row_bytes, materialize_with_size
from matinee.session import get_task_count
from matinee.sources.scratch import materialize, materialize_with_metrics
from matinee.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Each pass also expands prefixes whose upper bound is lower than before by up to this factor.
WIDENING = 16

_RESULT_SCHEMA = """
    lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint
"""


def mine_collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000
) -> DataFrame:
    """Return the `top` phrases of 2 to `max_words` words per `lang`, counted over the full `text`.

    ASCII letters are lowercased. Texts are split into segments on `.,;:!?` and line breaks, and
    segments into words on spaces and tabs. A phrase needs `min_count` occurrences, including
    overlapping ones, and is dropped if it only occurs within a single longer phrase of at most
    `max_words` words.

    Returns `lang`, the 1-based `rank`, `phrase`, its count `a`, the counts `l` and `r` at its
    lowest-scoring split (the earliest on ties), the language's total word count `n`, and `score`,
    computed exactly and rounded down. Ties are broken by descending `a`, then by UTF-8 phrase order.

    A null text is treated as empty and a null language as 'und'. Duplicate rows are each counted.
    IDs and other columns are ignored. A corpus or language with no qualifying phrase yields no rows.
    """
    if min_count < 1 or max_words < 2 or top < 1:
        raise ValueError("min_count and top must be positive, and max_words at least 2")
    corpus = PhraseCorpus.of(docs, min_count)
    totals, totals_bytes = materialize_with_size(corpus.totals)

    def join_on_language(df: DataFrame, lang_stats: DataFrame) -> DataFrame:
        return lookup_join(df, lang_stats, ["lang"], "left", totals_bytes)

    # A node is a frequent phrase; `lefts` holds the counts of its proper prefixes.
    nodes = join_on_language(corpus.words, totals).selectExpr(
        "lang", "phrase", "count AS a", "CAST(array() AS array<bigint>) AS lefts", "n"
    )
    max_prefix_count = coalesce(get("lefts", 0), "a")
    upper_bound = association_score(lit(1), col("n"), max_prefix_count, lit(1))
    top_phrases = create_empty_df(docs.sparkSession, _RESULT_SCHEMA)
    count_limit = 0
    while True:
        cutoff_scores = top_phrases.filter(col("rank") == top).selectExpr(
            "lang", "score AS to_match"
        )
        candidates = join_on_language(nodes, cutoff_scores).filter(
            upper_bound >= zeroifnull("to_match")
        )
        frontier, metrics = materialize_with_metrics(
            candidates.drop("to_match"),
            rows=F.count("*"),
            size=F.sum(row_bytes(nodes)),
            lightest=F.min(max_prefix_count),
        )
        if not metrics["rows"]:
            return top_phrases
        count_limit = min(max(count_limit, metrics["lightest"]) * WIDENING, 2**63 - 1)
        log.info(
            "%d prefixes are open; growing those with counts to %d",
            metrics["rows"],
            count_limit,
        )
        active_nodes = frontier.filter(max_prefix_count <= count_limit)
        phrase_counts = corpus.count(
            _build_count_requests(active_nodes, max_words), metrics["rows"] * max_words
        )
        counts, count_bytes = materialize_with_size(
            phrase_counts.unionByName(corpus.words)
        )
        scored = _score_phrases(
            _drop_subsumed_phrases(active_nodes, counts, count_bytes, max_words),
            counts,
            count_bytes,
        )
        top_phrases = materialize(
            _top_k_per_language(top_phrases.drop("rank").unionByName(scored), top)
        )
        children = _expand_nodes(counts, active_nodes, metrics["size"], max_words)
        nodes = frontier.filter(max_prefix_count > count_limit).unionByName(children)


def association_score(
    joint_count: Column, total: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute floor(1000 * joint_count * total / (left_count * right_count)).

    Uses decimal arithmetic so that the products do not overflow.
    """
    a, n, left, right = (
        count.cast("decimal(19)")
        for count in (joint_count, total, left_count, right_count)
    )
    return call_function("div", a * n * 1000, left * right)


def _phrase_length() -> Column:
    return word_count(col("phrase"))


def _split_phrases(nodes: DataFrame) -> DataFrame:
    """Return one row per split of each node: prefix length `k`, prefix count `l`, suffix `rest`."""
    splits = nodes.select(
        "lang", "phrase", "a", "n", posexplode("lefts").alias("k", "l")
    )
    one_based_splits = splits.withColumn("k", col("k") + 1)
    return one_based_splits.withColumn(
        "rest", take_words(col("phrase"), col("k") - _phrase_length())
    )


def _build_count_requests(nodes: DataFrame, max_words: int) -> DataFrame:
    """Request the counts needed to expand the nodes, check them for subsumption and score them."""
    extendable = nodes.filter(_phrase_length() < max_words).select("lang", "phrase")
    suffixes = _split_phrases(nodes).select("lang", col("rest").alias("phrase"))
    return (
        extendable.withColumn("kind", lit(WITH_NEXT))
        .union(
            extendable.filter(_phrase_length() > 1).withColumn(
                "kind", lit(WITH_PREVIOUS)
            )
        )
        .union(suffixes.filter(_phrase_length() > 1).withColumn("kind", lit(ITSELF)))
    )


def _drop_subsumed_phrases(
    nodes: DataFrame, counts: DataFrame, count_bytes: int, max_words: int
) -> DataFrame:
    """Drop single words and phrases subsumed by a longer phrase with the same count.

    Checking one-word extensions is enough: if any longer phrase subsumes it, one of those does too.
    """
    signed_length = when(col("kind") == WITH_NEXT, _phrase_length() - 1).otherwise(
        1 - _phrase_length()
    )
    extensions = counts.filter(
        (col("kind") != ITSELF) & _phrase_length().between(3, max_words)
    )
    subphrases = extensions.select(
        "lang", take_words(col("phrase"), signed_length), "count"
    )
    join_keys = ["lang", "phrase", "a"]
    return lookup_join(
        nodes.filter(_phrase_length() > 1),
        subphrases.toDF(*join_keys),
        join_keys,
        "left_anti",
        count_bytes,
    )


def _score_phrases(nodes: DataFrame, counts: DataFrame, count_bytes: int) -> DataFrame:
    suffix_counts = counts.filter(col("kind") == ITSELF).selectExpr(
        "lang", "phrase AS rest", "count AS r"
    )
    score = association_score(*map(col, "anlr")).alias("score")
    return (
        lookup_join(
            _split_phrases(nodes), suffix_counts, ["lang", "rest"], "inner", count_bytes
        )
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language, ranking within salted groups first to limit skew."""
    order_by = [desc("score"), desc("a"), "phrase"]
    salt = pmod(xxhash64("phrase"), lit(get_task_count(scored.sparkSession)))
    top_per_salt = top_n_per_key(
        scored.withColumn("salt", salt), ["lang", "salt"], order_by, top, "rank"
    )
    ranked = top_n_per_key(top_per_salt, ["lang"], order_by, top, "rank")
    return ranked.select("lang", col("rank").cast("bigint"), *scored.columns[1:])


def _expand_nodes(
    counts: DataFrame, nodes: DataFrame, node_bytes: int, max_words: int
) -> DataFrame:
    extensions = counts.filter(
        (col("kind") == WITH_NEXT) & (_phrase_length() <= max_words)
    )
    children = extensions.withColumn(
        "parent", take_words(col("phrase"), _phrase_length() - 1)
    )
    parents = nodes.withColumnRenamed("phrase", "parent")
    return lookup_join(
        children, parents, ["lang", "parent"], "inner", node_bytes
    ).selectExpr("lang", "phrase", "count AS a", "array_append(lefts, a) AS lefts", "n")
