"""Jobs that train an initial ranking model and use it to rank candidate lists."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from matinee.errors import InputError
from matinee.operators import ranking
from matinee.operators.candidates import rank_by_prediction, with_embeddings
from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.samples import VECTOR_COLUMNS
from matinee.operators.snapshots import get_current_vectors
from matinee.operators.splits import TEST, TRAIN, VAL
from matinee.plans.splits import read_splits
from matinee.plans.workspace import Workspace
from matinee.sources.datasets import DraftVersion, DatasetVersion

_MODEL_FILE = "model.json"


def train_ranker(splits: DatasetVersion, workspace: Workspace) -> DatasetVersion:
    """Train and publish a ranker with its val/test predictions and model and baseline errors."""
    model = ranking.fit_ranker(splits.read(TRAIN))
    draft = _write_model_draft(model, splits.name, workspace)
    predictions_df = ranking.with_predictions(read_splits(splits, (VAL, TEST)), model)
    draft.write(predictions_df.drop(*VECTOR_COLUMNS))
    error_metrics = ranking.compute_prediction_errors(
        draft.read(), model.mean_label
    ).collect()
    return draft.commit(
        inputs={"splits": splits.folder},
        counts={row.dataset_split: row.asDict() for row in error_metrics},
        source_version=splits.name,
    )


def publish_neutral_ranker(workspace: Workspace) -> DatasetVersion:
    """Publish a fallback model that preserves candidate order, for use until samples exist."""
    return _write_model_draft(ranking.Ranker(), None, workspace).commit()


def score_candidates(
    stored_snapshots: DataFrame, movies: MovieVectors, workspace: Workspace
) -> DatasetVersion:
    """Rank the latest candidate lists with the latest saved model and publish the result.

    Fails if no model exists or if it was trained on vectors of a different dimension.
    """
    model_version = workspace.models.version()
    candidates_version = workspace.candidates.version()
    model = load_ranker(model_version)
    if model.weights and model.dimension != movies.dimension:
        mismatch_detail = f"{model.dimension} components, not {movies.dimension}"
        raise InputError(
            f"the model in {model_version.folder} was trained on vectors of {mismatch_detail}"
        )
    features_df = with_embeddings(
        candidates_version.read(), get_current_vectors(stored_snapshots), movies
    )
    return workspace.ranked_candidates.publish(
        rank_by_prediction(ranking.with_predictions(features_df, model)),
        inputs={"candidates": candidates_version.folder, "model": model_version.folder},
        parameters={"trained_on": model_version.entry["source_version"]},
        source_version=candidates_version.name,
    )


def load_ranker(version: DatasetVersion) -> ranking.Ranker:
    return ranking.Ranker(**(version.folder / _MODEL_FILE).read_json()["model"])


def _write_model_draft(
    model: ranking.Ranker, dataset_version: str | None, workspace: Workspace
) -> DraftVersion:
    draft = workspace.models.draft()
    payload = {"dataset_version": dataset_version, "model": asdict(model)}
    (draft.folder / _MODEL_FILE).write_json(payload)
    return draft
