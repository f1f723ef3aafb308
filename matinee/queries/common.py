"""Helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.movie_vectors import MovieVectors, load_movie_vectors
from matinee.plans.workspace import Workspace
from matinee.sources.scratch import create_scratch_folder
from matinee.sources.tables import Tables

# Queries use a fixed reference time so that their results are reproducible.
AS_OF = datetime(2025, 4, 15, tzinfo=timezone.utc)


def create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(create_scratch_folder(spark, "workspace"))


def movie_vectors(tables: Tables) -> MovieVectors:
    return load_movie_vectors(tables.read("movie_embeddings"))


def vectors_path(tables: Tables) -> str:
    return tables.paths("movie_embeddings")["movie_embeddings"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
