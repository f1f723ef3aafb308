"""Tests for the movie catalog and for generated and externally supplied movie vectors."""

import math
from dataclasses import dataclass

import numpy as np
import pytest
from matinee.errors import InputError
from matinee.operators.movie_vectors import load_movie_vectors
from matinee.plans import catalog as jobs
from matinee.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    records,
    table,
    collect_sorted_tuples,
    create_vector_df,
)


@dataclass(frozen=True)
class FakeTitleEncoder:
    """Encode titles along one axis and all other fields along the other."""

    dimension: int = 2

    def load(self):
        return lambda texts: [
            [5, 0] if text.startswith("Title") else [0, 2] for text in texts
        ]


@pytest.fixture
def csv_tables(spark, tmp_path):
    files = {
        "movies": 'movieId,title,genres\n1,"Heat, The (1995)",Crime\n2,Bare (2001),\n3,,\n',
        "links": "movieId,imdbId,tmdbId\n1,0000042,\n2,7,20\n3,8,30.0\n",
        "movie_metadata": (
            'id,title,overview,adult\n30,Twin,"Two\n<b>lines</b>", YES \n30,Twin,x,\n,,y,\n'
        ),
        "movie_tags": "userId,movieId,tag\n1,1,Slow\n2,1,b\n3,1, SLOW \n4,,lost\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return Tables(spark, tmp_path)


def test_builds_catalog_from_csv_files(csv_tables, out):
    version = jobs.build_catalog(csv_tables, out)
    first_movie_text = (
        "Title: Heat, The (1995)\nGenres: Crime\nUser tags: slow, b\nRelease year: 1995"
    )
    assert collect_sorted_tuples(
        version.read(), "movie_id", "imdb_id", "adult", "embedding_text"
    ) == [
        (1, "0000042", None, first_movie_text),
        (3, "8", None, "Title: Twin\nOverview: x"),
        (3, "8", " YES ", "Title: Twin\nOverview: Two lines\nAdult: Yes"),
    ]
    assert collect_sorted_tuples(version.read("jsonl")) == collect_sorted_tuples(
        version.read()
    )
    assert version.manifest["counts"] == {
        "rows_before_filter": 4,
        "rows_after_filter": 3,
    }


def test_error_lists_all_missing_inputs(spark, tmp_path, out):
    (tmp_path / "movies.csv").write_text("movieId,title,genres\n")
    with pytest.raises(InputError, match="movie_links, movie_metadata, movie_tags"):
        jobs.build_catalog(Tables(spark, tmp_path), out)


def test_build_movie_vectors_requires_catalog_and_uses_given_encoder(csv_tables, out):
    with pytest.raises(InputError, match="catalog"):
        jobs.build_movie_vectors(out, FakeTitleEncoder())
    jobs.build_catalog(csv_tables, out)
    vectors_df = (
        jobs.build_movie_vectors(out, FakeTitleEncoder()).read().filter("movie_id = 1")
    )
    weighted_sum = np.array([0.04, 0.30 + 0.10 + 0.05])
    assert_same_rows(
        collect_sorted_tuples(vectors_df, "embedding"),
        [(list(weighted_sum / np.linalg.norm(weighted_sum)),)],
    )


def test_invalid_vector_does_not_replace_valid_vector(spark):
    rows = [
        (1, None, [1.0]),
        (2, 5, [math.nan]),
        (3, 5, [1.0, 0.0]),
        (4, 5, [0.0, 0.0]),
        (5, 5, [1.0, 2.0, 3.0]),
        (6, 5, [1.0, None]),
        (7, 5, [-math.inf, 1.0]),
        (8, 6, []),
        (9, 6, None),
    ]
    raw_df = spark.createDataFrame(
        rows, "row_no long, movie_id long, embedding array<double>"
    )
    assert collect_sorted_tuples(load_movie_vectors(raw_df).rows) == [
        (5, 4, [0.0, 0.0], 2)
    ]
    assert collect_sorted_tuples(load_movie_vectors(raw_df, keep="first").rows) == [
        (5, 3, [1.0, 0.0], 2)
    ]
    with pytest.raises(InputError, match="no usable vector"):
        load_movie_vectors(raw_df.filter("row_no > 5"))


def test_load_movie_vectors_accepts_column_aliases_and_string_values(spark):
    raw_df = spark.createDataFrame(
        [("4", "[1, 2]"), ("4", "[3, 4]")], "movieID string, vector string"
    )
    assert collect_sorted_tuples(
        load_movie_vectors(raw_df).rows, "movie_id", "embedding"
    ) == [(4, [3.0, 4.0])]
    with pytest.raises(InputError, match="movie_embedding, embedding, vector"):
        load_movie_vectors(raw_df.drop("vector"))


def test_search_table_manifest_records_inputs_and_parameters(spark, tmp_path, out):
    path = str(tmp_path / "vectors")
    create_vector_df(spark, {1: [3, 4], 2: [0, 0]}).write.parquet(path)
    version = jobs.build_search_table(path, out)
    assert_same_rows(
        records(version.read()), [(1, [0.6, 0.8], 2), (2, [0.0, 0.0], 2)], 1e-7
    )
    assert version.manifest["inputs"] == {"movie_vectors": path}
    assert version.manifest["row_count"] == 2
    parameters = {"dimension": 2, "normalized": True, "metric": "inner_product"}
    assert version.manifest["parameters"] == parameters
    assert collect_sorted_tuples(
        jobs.build_search_table(path, out, False, "l2").read()
    )[0][1] == [3, 4]
