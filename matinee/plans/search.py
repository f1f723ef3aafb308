"""Jobs that publish per-metric indexes and run exact nearest-neighbor search against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matinee.operators.metric_search import MetricIndex, check_metric, nearest_by_metric
from matinee.plans.catalog import read_movie_vectors
from matinee.plans.workspace import Workspace
from matinee.settings import CandidateSettings
from matinee.sources.datasets import DatasetVersion


def publish_metric_indexes(
    vectors_path: str, workspace: Workspace, metrics: Sequence[str]
) -> list[DatasetVersion]:
    """Publish a self-contained index of the unnormalized movie vectors for each metric."""
    for metric in metrics:
        check_metric(metric)
    index = MetricIndex.of(read_movie_vectors(workspace, vectors_path), metrics[0])

    def publish_index(metric: str) -> DatasetVersion:
        draft = workspace.metric_index.draft()
        counts = draft.write(index.members) | {
            "cells": draft.write(index.cells, "cells")["rows"]
        }
        parameters = {
            "dimension": index.dimension,
            "metric": metric,
            "normalized": False,
        }
        return draft.commit({"movie_vectors": vectors_path}, parameters, counts)

    return list(map(publish_index, metrics))


def read_metric_index(version: DatasetVersion) -> MetricIndex:
    parameters = version.manifest["parameters"]
    return MetricIndex(
        parameters["metric"],
        parameters["dimension"],
        version.read(),
        version.read("cells"),
    )


def search_metric_index(
    user_vectors: DataFrame,
    index_version: DatasetVersion,
    workspace: Workspace,
    count: int = CandidateSettings.nearest,
) -> DatasetVersion:
    """Publish the top `count` movies for each user under the index's metric.

    The manifest records the total number of user-movie pairs and how many were scored.
    """
    index = read_metric_index(index_version)
    result = nearest_by_metric(user_vectors, index, count)
    draft = workspace.nearest_movies.draft()
    counts = draft.write(result.matches) | {
        "pairs": result.pairs,
        "pairs_scored": result.pairs_scored,
    }
    return draft.commit(
        {"index": index_version.folder},
        {"metric": index.metric},
        counts,
        index_version.name,
    )
