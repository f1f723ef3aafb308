import math
import re
from collections import Counter
from dataclasses import replace

import pytest

from matinee.llm import queries
from matinee.llm.corpus import read_table
from matinee.llm.quality import (
    COUNT_COLUMNS,
    QualitySettings,
    fit_quality_model,
    score_quality,
)
from matinee.llm.stages import fit_and_score_quality
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, trusted boolean"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = collect_sorted_tuples(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    verdicts = queries.quality_verdicts(spark, data_dir)
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in texts]
    assert (
        collect_sorted_tuples(verdicts, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert verdicts.filter("base_failed AND kept").count() == 0


def test_predictions_match_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    scored_df = fit_and_score_quality(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_score_is_mean_ngram_log_ratio(spark, any_limits):
    texts = {1: "a b a", 2: "a b c", 3: "x x x x", 4: "b"}
    settings = QualitySettings(holdout_every=10**9)
    docs = documents(spark, texts)
    model = fit_quality_model(
        docs, spark.createDataFrame([(1, True)], LABEL_SCHEMA), settings
    )

    ngrams = {i: [*t.split(), *zip(t.split(), t.split()[1:])] for i, t in texts.items()}
    raw = Counter(g for doc_ngrams in ngrams.values() for g in doc_ngrams)
    target = Counter(ngrams[1])
    scale = target.total() / raw.total()
    for doc_id, score in collect_sorted_tuples(
        score_quality(docs, model), "doc_id", "score"
    ):
        log_ratios = [
            math.log((target[g] + 4) / (raw[g] * scale + 4)) for g in ngrams[doc_id]
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios))

    lenient_model = replace(model, settings=replace(settings, min_words=0))
    for threshold, is_kept in ((score, True), (math.nextafter(score, math.inf), False)):
        scored_df = score_quality(docs, replace(lenient_model, threshold=threshold))
        assert (doc_id, is_kept) in collect_sorted_tuples(scored_df, "doc_id", "kept")


def test_handles_edge_case_rows_and_labels(spark):
    similar_words = " ".join(f"abcdefgh{i}stuvwxyz" for i in range(40))
    texts = [
        None,
        "",
        " \n\t",
        "a\xa0b\x1fc\vd\x00 😀<>\n\n\nx\nx\nx ",
        "w " * 50,
        similar_words,
    ]
    texts += ["z" * 2_000_000, prose(300_000, 1), prose(30, 2), prose(30, 2)]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    docs = add_conflicting_columns(documents(spark, rows))
    labels = spark.createDataFrame(
        [(None, True), (7, None), (8, True), (8, False)], LABEL_SCHEMA
    )
    scored_rows = records(score_quality(docs, fit_quality_model(docs, labels)))
    assert len(scored_rows) == len(rows) and preserves_conflicting_columns(
        scored_rows, ["score"]
    )
    for row in scored_rows:
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == compute_expected_metrics(row["text"])
        assert row["score"] == 0 and row["kept"] != row["base_failed"]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, {})
    model = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert records(score_quality(docs, model)) == []
