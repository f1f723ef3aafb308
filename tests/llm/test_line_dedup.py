from matinee.llm import queries, sql
from matinee.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, database, records, collect_sorted_tuples


def lines(letters: str) -> str:
    return "\n".join(letters)


def test_query_matches_reference_sql(spark, data_root, any_limits):
    data_dir = data_root / "sf0.01"
    expected = (
        database(data_dir).sql(sql.DEDUPLICATED_LINES).to_arrow_table().to_pylist()
    )
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(
        records(queries.deduplicated_lines(spark, str(data_dir))), expected
    )


def test_query_matches_sequential_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    seen = set()
    expected = []
    for doc_id, text, *_ in (
        database(data_dir).sql("FROM documents ORDER BY doc_id").fetchall()
    ):
        doc_lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(doc_lines) if line.strip()]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            if (window := tuple(doc_lines[i].strip() for i in indices)) in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        retained_lines = (
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        expected.append(
            (doc_id, "\n".join(retained_lines), len(doc_lines), len(removed_indices))
        )
    assert (
        collect_sorted_tuples(queries.deduplicated_lines(spark, str(data_dir)))
        == expected
    )


def test_removes_later_duplicate_windows_and_merges_overlapping_spans(spark):
    texts = {
        1: lines("abcde"),
        2: lines("xabcdycdez"),
        3: lines("abxbc"),
        4: "p\n a \n\nb\r\nc\nq",
        5: lines("kkkkkk"),
        6: lines("mnomno"),
    }
    rows_by_id = {
        row["doc_id"]: row
        for row in records(remove_repeated_lines(documents(spark, texts)))
    }
    deduped_texts = {
        doc_id: row["text"].replace("\n", "") for doc_id, row in rows_by_id.items()
    }
    assert deduped_texts == {
        1: "abcde",
        2: "xyz",
        3: "abxbc",
        4: "pq",
        5: "k",
        6: "mno",
    }
    assert rows_by_id[2]["removed_spans"] == [
        {"first": 1, "last": 4},
        {"first": 6, "last": 8},
    ]
    assert (rows_by_id[4]["n_lines"], rows_by_id[4]["n_removed_lines"]) == (6, 4)


def test_preserves_edge_case_rows(spark):
    long_text = prose(300_000, 1, line_words=6)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, "\n\n\n\n"),
        (5, long_text),
        (6, long_text + "\nend"),
    ]
    rows += [(7, lines("abc")), (7, lines("abc")), (None, lines("abcd"))]
    deduped_df = remove_repeated_lines(add_conflicting_columns(documents(spark, rows)))
    expected = [(None, "d"), (1, ""), *rows[1:5], (6, "end"), *rows[6:8]]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected
    assert preserves_conflicting_columns(records(deduped_df))
    assert remove_repeated_lines(documents(spark, {})).count() == 0
