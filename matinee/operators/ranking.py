"""Baseline ranking model: ridge regression that predicts the label from user and movie vectors.

It checks that a dataset version has learnable signal and sets a baseline error for other models.
The features are powers of the cosine similarity (user-movie affinity) and the normalized movie
vector (user-independent appeal). Rows with mismatched vector dimensions are excluded from both
training and scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, sqrt, when

from matinee.errors import InputError
from matinee.functions.matrices import to_matrix, normalize_rows
from matinee.operators.samples import VECTOR_COLUMNS
from matinee.operators.vector_sums import sum_over_partitions

_COSINE_POWERS = np.arange(4)


@dataclass(frozen=True)
class Ranker:
    """Ridge regression model. With no training rows it has no weights and predicts `mean_label`."""

    mean_label: float = 0.5
    dimension: int = 0
    weights: tuple[float, ...] = ()


def fit_ranker(train_df: DataFrame, reg_param: float = 1.0) -> Ranker:
    """Fit the model by summing per-partition normal equations. Vectors must share one dimension."""
    valid_df = train_df.filter(_dimensions_match()).select(*VECTOR_COLUMNS, "label")
    size = F.size("movie_embedding")
    dimension, max_dimension = valid_df.agg(F.min(size), F.max(size)).first()
    if dimension is None:
        return Ranker()
    if dimension != max_dimension:
        raise InputError(
            f"the training vectors have from {dimension} to {max_dimension} components"
        )
    num_cols = len(_COSINE_POWERS) + dimension + 1

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_gram = np.zeros((num_cols, num_cols))
        for users, movies, labels in (batch.columns for batch in batches):
            augmented = np.column_stack(
                [_build_features(users, movies, dimension), labels]
            )
            partial_gram += augmented.T @ augmented
        return partial_gram

    gram = sum_over_partitions(valid_df, compute_gram_matrix, (num_cols, num_cols))
    penalty = np.diag([0.0] + [reg_param] * (num_cols - 2))
    weights = np.linalg.solve(gram[:-1, :-1] + penalty, gram[:-1, -1])
    return Ranker(float(gram[0, -1] / gram[0, 0]), dimension, tuple(weights.tolist()))


def with_predictions(samples: DataFrame, model: Ranker) -> DataFrame:
    """Add a `prediction` column in [0, 1], null where the two vectors differ in dimension."""

    @arrow_udf("double")
    def predict(users: pa.Array, movies: pa.Array) -> pa.Array:
        predictions = np.full(len(users), model.mean_label)
        if model.weights:
            sizes = np.array(
                [vectors.value_lengths().fill_null(0) for vectors in (users, movies)]
            )
            valid = (sizes == model.dimension).all(axis=0)
            features = _build_features(
                users.filter(valid), movies.filter(valid), model.dimension
            )
            predictions[valid] = (features * model.weights).sum(axis=1)
        return pa.array(predictions.clip(0, 1))

    return samples.withColumn(
        "prediction", when(_dimensions_match(), predict(*VECTOR_COLUMNS))
    )


def compute_prediction_errors(scored_df: DataFrame, baseline: float) -> DataFrame:
    """Return the RMSE of the model and of the constant `baseline` prediction for each split."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("label") - prediction) ** 2))

    return (
        scored_df.filter(col("prediction").isNotNull())
        .groupBy("dataset_split")
        .agg(
            count("*").alias("rows"),
            rmse(col("prediction")).alias("rmse"),
            rmse(lit(baseline)).alias("constant_rmse"),
        )
    )


def _dimensions_match() -> Column:
    return F.size("user_embedding") == F.size("movie_embedding")


def _build_features(users: pa.Array, movies: pa.Array, dimension: int) -> np.ndarray:
    user_matrix, movie_matrix = (
        normalize_rows(to_matrix(arr, dimension)) for arr in (users, movies)
    )
    cosines = (user_matrix * movie_matrix).sum(axis=1, keepdims=True)
    return np.hstack([cosines**_COSINE_POWERS, movie_matrix])
