"""Jobs that transform the raw movie tables into searchable vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matinee.encoders import Encoder
from matinee.functions.bounded_search import INNER_PRODUCT
from matinee.operators import catalog, encoding
from matinee.operators.cells import COARSE_TOLERANCE, CellIndex, build_cells
from matinee.operators.metric_search import check_metric
from matinee.operators.movie_vectors import (
    MovieVectors,
    load_movie_vectors,
    search_table,
)
from matinee.operators.skew import ensure_parallelism
from matinee.plans.workspace import Workspace
from matinee.settings import CatalogSettings
from matinee.sources.datasets import DatasetVersion
from matinee.sources.scratch import observe
from matinee.sources.tables import Tables, read_parquet

CATALOG_INPUTS = ("movies", "movie_links", "movie_metadata", "movie_tags")

# Catalog columns that are stored alongside each vector.
DESCRIPTIVE_COLUMNS = catalog.CATALOG_COLUMNS[:11]

INDEXED_VECTORS = "vectors"


def read_enriched_movies(
    tables: Tables, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Read, join and clean the four catalog inputs. If any are missing, the error lists them all."""
    return catalog.enrich_movies(*tables.read_all(*CATALOG_INPUTS), settings)


def build_catalog(
    tables: Tables, workspace: Workspace, settings: CatalogSettings = CatalogSettings()
) -> DatasetVersion:
    """Publish the catalog as Parquet, with a JSON Lines copy for manual inspection."""
    enriched, observation = observe(
        read_enriched_movies(tables, settings), rows=count("*")
    )
    draft = workspace.catalog.draft()
    write_metrics = draft.write(
        catalog.keep_described(catalog.with_documents(enriched, settings))
    )
    draft.write_json_lines(draft.read(), "jsonl")
    return draft.commit(
        inputs=tables.paths(*CATALOG_INPUTS),
        parameters={"catalog": settings},
        counts={
            "rows_before_filter": observation.get["rows"],
            "rows_after_filter": write_metrics["rows"],
        },
    )


def build_movie_vectors(workspace: Workspace, encoder: Encoder) -> DatasetVersion:
    """Encode the latest catalog and publish one unit vector per entry."""
    source = workspace.catalog.version()
    encoded = encoding.encode_fields(
        encoding.with_fields(ensure_parallelism(source.read())), encoder
    )
    return workspace.movie_vectors.publish(
        encoding.fuse_field_vectors(encoded).select(*DESCRIPTIVE_COLUMNS, "embedding"),
        inputs={"catalog": source.data_path},
        parameters={"encoder": repr(encoder), "field_weights": encoding.FIELD_WEIGHTS},
        source_version=source.name,
    )


def read_movie_vectors(workspace: Workspace, path: str) -> MovieVectors:
    return load_movie_vectors(read_parquet(workspace.spark, path))


def build_search_table(
    vectors_path: str,
    workspace: Workspace,
    normalize: bool = True,
    metric: str = INNER_PRODUCT,
) -> DatasetVersion:
    """Publish the movie vectors in the format used by nearest-neighbour search."""
    check_metric(metric)
    movies = read_movie_vectors(workspace, vectors_path)
    return workspace.search_table.publish(
        search_table(movies, normalize),
        inputs={"movie_vectors": vectors_path},
        parameters={
            "dimension": movies.dimension,
            "normalized": normalize,
            "metric": metric,
        },
    )


def build_cell_index(vectors_path: str, workspace: Workspace) -> DatasetVersion:
    """Cluster the non-zero movie vectors into cells, and publish the centroids and assignments."""
    index = build_cells(read_movie_vectors(workspace, vectors_path).without_zeros())
    draft = workspace.cell_index.draft()
    member_metrics = draft.write(
        index.members, squared_distance=F.sum("squared_distance")
    )
    cell_metrics = draft.write(index.cells(), "cells")
    return draft.commit(
        {"movie_vectors": vectors_path},
        counts={**member_metrics, "cells": cell_metrics["rows"]},
    )


def build_search_index(workspace: Workspace) -> DatasetVersion:
    """Publish a self-contained index: the latest search table's `vectors` and their cells."""
    source = workspace.search_table.version()
    draft = workspace.search_index.draft()
    counts = draft.write(source.read(), INDEXED_VECTORS)
    parameters = source.manifest["parameters"]
    double_vectors = source.read().withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    index = build_cells(
        MovieVectors(double_vectors, parameters["dimension"], counts["rows"]),
        COARSE_TOLERANCE,
    )
    draft.write(index.members)
    counts["cells"] = draft.write(index.cells(), "cells")["rows"]
    return draft.commit(
        {"search_table": source.data_path}, parameters, counts, source.name
    )


def read_indexed_vectors(version: DatasetVersion) -> MovieVectors:
    dimension = version.manifest["parameters"]["dimension"]
    return MovieVectors(
        version.read(INDEXED_VECTORS), dimension, version.entry["row_count"]
    )


def read_cell_index(version: DatasetVersion) -> CellIndex:
    return CellIndex.from_tables(version.read("cells"), version.read())
