import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from matinee.errors import InputError
from matinee.llm import queries, sql, warc
from matinee.llm.warc_records import (
    CorruptArchiveError,
    build_page_record,
    payload_digest,
)
from tests.llm.support import prose, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    database,
    records,
    corrupt_files,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_DATE = "2025-01-01T00:00:00Z"


def round_trip(spark, tmp_path, rows, **options):
    pages_df = add_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    archives = warc.write_pages(pages_df, tmp_path / "streams", **options)
    warc.normalize_archives(archives, tmp_path / "seekable")
    return warc.read_records(warc.read_index(spark, tmp_path / "seekable")).withColumns(
        {"page_id": warc.page_id("record_id"), "refers_to": warc.page_id("refers_to")}
    )


def test_query_matches_reference_sql(spark, data_root):
    expected = (
        database(data_root / "sf0.01")
        .sql(sql.ARCHIVED_PAGES)
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(
        records(queries.archived_pages(spark, str(data_root / "sf0.01"))), expected
    )


def test_query_matches_python_reference(spark, data_root):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in (
        database(data_root / "sf0.1").sql("FROM pages ORDER BY 1").fetchall()
    ):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = hashlib.sha1(payload).digest()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), base64.b32encode(digest).decode(), *type_and_ref)
        )
    assert (
        collect_sorted_tuples(queries.archived_pages(spark, str(data_root / "sf0.1")))
        == expected
    )


def test_very_long_url_does_not_drop_records(spark, tmp_path):
    rows = [
        (n, "http://a/" + "x" * 2_000_000 * (n == 3), f"page {n}") for n in range(40)
    ]
    assert collect_sorted_tuples(
        round_trip(spark, tmp_path, rows), "page_id", "url"
    ) == [row[:2] for row in rows]


def test_query_raises_on_corrupt_archives(spark, data_root, monkeypatch):
    original_write_pages = warc.write_pages

    def write_and_corrupt(pages_df, folder):
        archives = original_write_pages(pages_df, folder)
        assert corrupt_files(
            Path(str(folder).removeprefix("file:")).glob("*00000.warc.gz")
        )
        return archives

    monkeypatch.setattr(warc, "write_pages", write_and_corrupt)
    with pytest.raises(CorruptArchiveError, match="has 0 of"):
        queries.archived_pages(spark, str(data_root / "sf0.001"))


def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, any_limits
):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = prose(400_000, 1)
    rows = [
        (5, "http://a/é b\r\nX: y", nested_warc),
        (-3, None, nested_warc),
        (None, "http://a/", nested_warc),
        (7, "http://a/", None),
        (8, "http://a/", ""),
        (9, "http://a/", long_html),
        (9, "http://a/", long_html),
    ]
    actual_df = round_trip(spark, tmp_path, rows)

    def make_expected_row(page_id, html, refers_to=None):
        payload = html.encode()
        type_and_payload = ("revisit", b"") if refers_to else ("response", payload)
        return (
            page_id,
            *type_and_payload,
            len(payload),
            payload_digest(payload),
            refers_to,
        )

    columns = (
        "page_id record_type payload payload_bytes payload_digest refers_to".split()
    )
    assert collect_sorted_tuples(actual_df, *columns) == [
        make_expected_row(None, nested_warc, -3),
        make_expected_row(-3, nested_warc),
        make_expected_row(5, nested_warc, -3),
        make_expected_row(7, ""),
        make_expected_row(8, "", 7),
        make_expected_row(9, long_html),
        make_expected_row(9, long_html),
    ]


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    actual_df = round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
    assert collect_sorted_tuples(actual_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).count() == 0


def test_normalize_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    payloads = enumerate(prose(900, seed).encode() for seed in range(40))
    raw_records = [
        build_page_record(i, f"http://a/{i}", payload, None, WARC_DATE)
        for i, payload in payloads
    ]
    gzip_stream = gzip.compress(b"".join(raw_records))
    # The last two files are intentionally corrupt.
    files = {
        "whole stream.warc.gz": gzip_stream,
        "plain.warc": b"".join(raw_records),
        "members.warc.gz": b"".join(map(gzip.compress, raw_records)),
        "cut.warc.gz": gzip_stream[: len(gzip_stream) // 2],
        "other.warc": raw_records[0] + b"not a record",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    report_df = warc.normalize_archives(
        warc.list_archives(spark, tmp_path / "in"), tmp_path / "out"
    )
    report_by_name = {Path(row["source"]).name[:3]: row for row in records(report_df)}
    assert [
        report_by_name[name]["records"] for name in ("who", "pla", "mem", "oth")
    ] == [40, 40, 40, 1]
    assert 0 < report_by_name["cut"]["records"] < 40
    assert {name for name, row in report_by_name.items() if row["damage"]} == {
        "cut",
        "oth",
    }

    index_df = warc.read_index(spark, tmp_path / "out").filter(
        col("path").contains("whole")
    )
    content = next((tmp_path / "out").glob("whole*.warc.gz")).read_bytes()
    spans = collect_sorted_tuples(index_df, "offset", "length")
    assert [
        gzip.decompress(content[offset : offset + size]) for offset, size in spans
    ] == raw_records
    assert sum(size for _, size in spans) == len(content)
    single_record_df = warc.read_records(index_df.filter(col("url") == "http://a/17"))
    assert collect_sorted_tuples(single_record_df, "payload") == [
        (prose(900, 17).encode(),)
    ]

    with pytest.raises(InputError, match="not empty"):
        warc.normalize_archives(report_df, tmp_path / "out")
