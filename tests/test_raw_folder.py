"""Tests for reading large CSV files in input splits."""

import csv
import hashlib
import io
import random

import pytest

from matinee import schemas
from matinee.errors import InputError
from matinee.plans.catalog import read_enriched_movies
from matinee.plans.raw_tables import (
    LoadedTables,
    load_raw_folder,
    quarantine_table_name,
)
from matinee.sources import csv_files
from matinee.sources.csv_files import CsvFiles
from matinee.sources.files import Location
from matinee.sources.raw_folder import read_raw_table, verify_published_checksums
from tests import models
from tests.support import configured, select, collect_sorted_tuples

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 1500,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
}


@pytest.fixture
def raw(spark, tmp_path):
    metadata_header = ",".join(["runtime", "id", *schemas.METADATA_COLUMNS])
    # tags.csv contains an intentionally truncated record.
    files = {
        "ratings.csv": "userId,movieId,rating,timestamp\r\n1,1,4.5,9\r\n1,,4,9\r\n2,1,7,9",
        "movies.csv": '﻿movieId,title,genres\n1,"A ""Long""\nTitle, The (1999)",Drama\n',
        "links.csv": "movieId,imdbId,tmdbId\n1,0012,5\n",
        "tags.csv": 'userId,movieId,tag,timestamp\n1,1,\\,3\n1,1,"open\n1,1,later,3\n',
        "movie_metadata.csv": f'{metadata_header}\n90,5,,"",Its plot\n',
    }
    folder = tmp_path / "raw files"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    checksum_lines = (
        f"{hashlib.md5(text.encode()).hexdigest()}  {name}\n"
        for name, text in files.items()
    )
    (folder / "checksums.txt").write_text("".join(checksum_lines))
    return folder


def test_arbitrary_split_boundaries_match_sequential_read(spark, tmp_path):
    rng, expected = random.Random(1), []
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\r",
        " ",
        "\\",
        "\0",
        "é",
        "text",
        '",\n"',
    ]
    for name, header, line_ending in (
        ("a.csv", ["x", "y\nz"], "\n"),
        ("b.csv", ["y\nz", "x"], "\r\n"),
    ):
        rows = [
            ["".join(rng.choices(tokens, k=n % size)) for size in (7, 10)]
            for n in range(150)
        ]
        rows[70][0] = "a,b\n" * 1200
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [[], header, *rows[:9], [], *rows[9:]]
        )
        (tmp_path / name).write_bytes(f'{buffer.getvalue()}5" tall,last'.encode())
        for record_no, row in enumerate([*rows, ['5" tall', "last"]], 1):
            expected.append((name, record_no, *(row if name == "a.csv" else row[::-1])))
    (tmp_path / "blank.csv").write_text("\n \n")

    with configured(spark, SMALL_SPLIT_CONF):
        files = CsvFiles(spark, str(tmp_path))
        column_indices = {
            uri: list(map(file_header.index, ["x", "y\nz"]))
            for uri, file_header in files.headers.items()
        }
        actual = collect_sorted_tuples(
            files.records(["x", "y"], column_indices), "uri", "record_no", "x", "y"
        )
    assert [(uri.rpartition("/")[2], *rest) for uri, *rest in actual] == expected
    assert files.split_count > 10


@pytest.mark.parametrize(
    "settings", [{}, SMALL_SPLIT_CONF], ids=["one_split", "small_splits"]
)
def test_unclosed_quote_does_not_drop_subsequent_records(spark, tmp_path, settings):
    # Synthetic malformed records: unclosed quotes and fragments of a field value.
    malformed = {
        40: '40,"open',
        41: "its second line",
        300: '5","again',
        599: "too,many,cells",
    }
    lines = [
        malformed.get(n, f"{n},plain text {n}") + "\r\n" * (n % 7 == 0)
        for n in range(1, 700)
    ]
    lines[9] = '10,"two\nlines"'
    (tmp_path / "a.csv").write_bytes("\r\n".join(["x,y", *lines]).encode())
    (tmp_path / "b.csv").write_bytes(b'x,"y\r\n1,one\r\n\r\n2,two')
    with configured(spark, settings):
        files = CsvFiles(spark, str(tmp_path))
        records_df = files.records(["x", "y"], dict.fromkeys(files.headers, [0, 1]))
        actual = [
            row[1:]
            for row in collect_sorted_tuples(
                records_df, "uri", "record_no", "is_closed", "x", "y"
            )
        ]
    assert list(files.headers.values()) == [["x", "y"]] * 2
    assert [record_no for record_no, is_closed, *_ in actual if not is_closed] == list(
        malformed
    )
    valid_texts = {
        n: f"plain text {n}" for n in range(1, 700) if n not in malformed
    } | {10: "two\nlines"}
    expected = [
        (n, True, str(n), text)
        for n, text in [*valid_texts.items(), (1, "one"), (2, "two")]
    ]
    assert [row for row in actual if row[1]] == expected


def test_error_identifies_oversized_record(spark, tmp_path, monkeypatch):
    # Synthetic data: two stray quotes in a.csv, and two valid fields in b.csv that also span splits.
    oversized_record = '2,"' + "3,three\n" * 2000 + '4,5"\n'
    valid_record = '6,"' + "line\n" * 900 + '"\n'
    (tmp_path / "a.csv").write_text(f"x,y\n1,one\n{oversized_record}")
    (tmp_path / "b.csv").write_text(f"x,y\n{valid_record}{valid_record}")
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 5000)

    def read_records(name):
        files = CsvFiles(spark, str(tmp_path / name))
        return files.records(["x"], dict.fromkeys(files.headers, [0]))

    with configured(spark, SMALL_SPLIT_CONF):
        assert (
            collect_sorted_tuples(read_records("b.csv"), "record")
            == [(valid_record.rstrip(),)] * 2
        )
        with pytest.raises(InputError, match="record 2 of .*a.csv"):
            read_records("a.csv")


def test_parallel_read_of_large_ratings_file_matches_reference_parser(
    spark, data_root, tmp_path
):
    query = "FROM delivered_files WHERE file_kind = 'ratings' AND md5(file_text) = expected_md5"
    bodies = [
        r["file_text"].partition("\n")[2] for r in select(data_root / "sf0.01", query)
    ]
    text = "\n".join(["userId,movieId,rating,timestamp", *bodies])
    (tmp_path / "ratings.csv").write_bytes(text.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": len(text) // 9}):
        ratings_df = read_raw_table(
            Location(spark, tmp_path / "ratings.csv"), "ratings"
        )
        actual = collect_sorted_tuples(
            ratings_df, "record_no", *schemas.TABLES["ratings"]
        )
        assert ratings_df.rdd.getNumPartitions() >= 9
    assert actual == [
        row[1:-1] for row in models.parse_rating_records("ratings.csv", text)
    ]


def test_loads_raw_folder_into_tables_and_quarantines_invalid_records(spark, raw, out):
    version = load_raw_folder(Location(spark, raw), out)
    tables = LoadedTables(version)
    assert collect_sorted_tuples(tables.read("ratings")) == [(1, 1, 4.5, 9)]
    assert collect_sorted_tuples(tables.read("movies")) == [
        (1, 'A "Long"\nTitle, The (1999)', "Drama")
    ]
    assert collect_sorted_tuples(tables.read("movie_metadata"))[0][:5] == (
        5,
        None,
        None,
        "Its plot",
        None,
    )
    assert collect_sorted_tuples(
        read_enriched_movies(tables), "imdb_id", "top_user_tags"
    ) == [("0012", ["\\", "later"])]

    def collect_quarantined(table_name):
        return collect_sorted_tuples(
            version.read(quarantine_table_name(table_name)), "record_no", "verdict"
        )

    assert collect_quarantined("ratings") == [(2, "null_value"), (3, "invalid")]
    assert collect_quarantined("movie_tags") == [(2, "unclosed_quote")]
    assert collect_sorted_tuples(
        version.read(quarantine_table_name("ratings")), "record"
    ) == [("1,,4,9",), ("2,1,7,9",)]
    assert collect_sorted_tuples(version.read("ratings"), "record") == [(None,)]


def test_load_aborts_and_reports_bad_checksums_missing_columns_or_missing_files(
    spark, raw, out, tmp_path
):
    def assert_load_fails(folder, error_pattern):
        with pytest.raises(InputError, match=error_pattern):
            load_raw_folder(Location(spark, folder), out)

    (raw / "links.csv").write_text("movieId,other\n1,2\n")
    assert_load_fails(raw, "checksums in .*: links.csv$")
    (raw / "checksums.txt").write_text("")
    assert_load_fails(raw, "links.csv lacks the columns: imdb_id, tmdb_id")
    assert_load_fails(tmp_path, "lacks the files: ratings.csv, movies.csv")
    assert out.raw_tables.latest_name() is None


@pytest.mark.parametrize(
    "fault", ["changed", "longer", "shorter", "gap", "no_start", "whole"]
)
def test_byte_range_checksums_verify_entire_file(spark, tmp_path, fault):
    def write_and_verify(data, checksum_lines):
        (tmp_path / "all ratings.csv").write_bytes(data)
        (tmp_path / "checksums.txt").write_text("".join(reversed(checksum_lines)))
        return verify_published_checksums(Location(spark, tmp_path))

    # The file contents and injected faults are synthetic.
    data = random.Random(1).randbytes(300)
    checksum_lines = [
        f"{hashlib.md5(data[offset : offset + 100]).hexdigest()}  all ratings.csv offset {offset}-{offset + 99}\n"
        for offset in (0, 100, 200)
    ]
    fault_cases = {
        "changed": (data[:150] + bytes([data[150] ^ 1]) + data[151:], checksum_lines),
        "longer": (data + b"\n", checksum_lines),
        "shorter": (data[:200], checksum_lines),
        "gap": (data, checksum_lines[::2]),
        "no_start": (data, checksum_lines[1:]),
        "whole": (data, [*checksum_lines, f"{'0' * 32}  all ratings.csv\n"]),
    }
    assert write_and_verify(data, checksum_lines) == ["all ratings.csv"]
    with pytest.raises(InputError, match="checksums in .*: all ratings.csv$"):
        write_and_verify(*fault_cases[fault])
