"""Detect credentials with broad patterns and filter out false positives with a random forest.

The forest is trained with Spark ML and compiled into a single SQL expression, so a scan is a
projection of built-in functions with no Python UDFs, joins or shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    col,
    concat_ws,
    expr,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from matinee.errors import InputError
from matinee.functions.binding import let, evaluate_once
from matinee.llm.columns import named_struct, pack_rows, unpack_rows, with_fields
from matinee.llm.corpus import sanitize_text
from matinee.llm.secret_candidates import in_context, with_candidates
from matinee.llm.secret_features import features
from matinee.operators.skew import ensure_parallelism
from matinee.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 25
    depth: int = 10
    seed: int = 7
    # Maximum number of labelled findings to train on, sampled by hash.
    max_findings: int = 100_000


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL.

    Each tree is an expression over the feature array `f` that returns 1 for a secret, else 0.
    """

    trees: tuple[str, ...]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> SecretForest:
        tree_outlines = (
            iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees
        )
        return cls(tuple(map(_tree_to_sql, tree_outlines)))

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees voting 'secret' for each feature array in `features_col`."""
        votes = " + ".join(self.trees)
        return expr(f"transform(`{features_col}`, f -> ({votes}) / {len(self.trees)})")


def fit_secret_forest(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> SecretForest:
    """Fit a forest on labelled findings with `value`, `before`, `after`, `path` and `is_secret`.

    Null strings are treated as empty and unlabelled rows are skipped. Both classes must be present.
    """
    return SecretForest.of(fit_classifier(findings, settings))


def fit_classifier(
    findings: DataFrame, settings: ForestSettings = ForestSettings()
) -> RandomForestClassificationModel:
    columns = ["value", "before", "after", "path"]
    labelled_df = findings.select(*columns, "is_secret").dropna(subset="is_secret")
    sample_df = labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(
        settings.max_findings
    )
    training_df, metrics = materialize_with_metrics(
        sample_df.select(
            let(struct(*columns), features).alias("features"),
            col("is_secret").cast("double").alias("label"),
        ),
        secret_share=avg("label"),
    )
    if metrics["secret_share"] in (None, 0, 1):
        raise InputError("the findings must include both secrets and false alarms")
    return RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        seed=settings.seed,
        featureSubsetStrategy="onethird",
    ).fit(training_df.withColumn("features", array_to_vector(col("features"))))


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    min_score: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan each full `text` and add `findings`, `n_secrets` and `redacted_text` columns.

    Each finding has a `start` (0-based, in code points), `length`, `score` and `is_secret`, which
    is true if the score is at least `min_score`. `path_col` names the column holding the file path
    or source. A null text or path is treated as empty. Rows are scanned independently, regardless
    of id, and empty input produces empty output.
    """
    df = pack_rows(
        ensure_parallelism(docs),
        text=sanitize_text(),
        path=sanitize_text(path_col or lit("")),
    )
    values, gaps = col("values"), col("gaps")
    feature_arrays = transform(
        values, lambda value, i: let(in_context(value, i), features)
    )
    df = with_candidates(df).withColumn("features", evaluate_once(feature_arrays))
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    scores_and_offsets = named_struct(
        scores=forest.scores("features"), stops=let(segment_lengths, _prefix_sums)
    )
    df = with_fields(df, scores_and_offsets)

    def is_secret(i: Column) -> Column:
        return get("scores", i) >= min_score

    def build_finding(value: Column, i: Column) -> Column:
        return named_struct(
            start=col("stops")[i] - length(value),
            length=length(value),
            score=col("scores")[i],
            is_secret=is_secret(i),
        )

    def redact_segment(gap: Column, i: Column) -> Column:
        return concat_ws("", gap, when(is_secret(i), mask).otherwise(get(values, i)))

    return unpack_rows(
        df,
        findings=transform(values, build_finding),
        n_secrets=size(F.filter("scores", lambda score: score >= min_score)).cast(
            "bigint"
        ),
        redacted_text=array_join(transform(gaps, redact_segment), ""),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, as appending to an array takes quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    steps = sequence(lit(0), floor(log2(size(numbers) + 1)).cast("int"))
    return aggregate(steps, numbers, add_shifted)


def _tree_to_sql(outline: Iterator[str]) -> str:
    """Convert the next subtree in a tree's `toDebugString` lines to nested SQL `if` calls."""
    line = next(outline).strip()
    if line.startswith("Predict: "):
        return str(int(float(line.removeprefix("Predict: "))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(outline)
    _ = next(outline)
    right_sql = _tree_to_sql(outline)
    return f"if(f[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
