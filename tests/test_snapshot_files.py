"""The cost of reading snapshot vectors scales with the referenced rows, not the file size."""

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.sources.snapshot_files import read_candidate_rows, read_referenced_vectors
from tests.support import collect_sorted_tuples


def pointers(spark, paths_by_user):
    rows = [(user_id, str(path)) for user_id, path in paths_by_user.items()]
    return spark.createDataFrame(rows, "user_id bigint, uri string")


def test_unreferenced_vectors_are_not_read_or_shuffled(spark, tmp_path):
    path = tmp_path / "old.parquet"
    ids = [*range(-1000, 8999), -7]
    vectors = [[float(row), 1.0] for row in range(len(ids))]
    pq.write_table(
        pa.table({"user_id": ids, "embedding": vectors}), path, row_group_size=1000
    )
    # Deliberately corrupt the vectors in a row group that has no referenced users.
    unreferenced_chunk = pq.read_metadata(path).row_group(2).column(1)
    with path.open("r+b") as file:
        file.seek(
            unreferenced_chunk.dictionary_page_offset
            or unreferenced_chunk.data_page_offset
        )
        file.write(b"\xff" * unreferenced_chunk.total_compressed_size)

    pointers_df = pointers(spark, dict.fromkeys([-7, 4321, 20_000], path))
    assert read_candidate_rows(pointers_df).count() == 3
    assert collect_sorted_tuples(
        read_referenced_vectors(pointers_df), "user_id", "embedding", "problem"
    ) == [
        (-7, [993.0, 1.0], None),
        (4321, [5321.0, 1.0], None),
        (20_000, None, "no_row"),
    ]


def test_ids_match_across_types_and_incompatible_schema_fails_only_its_file(
    spark, tmp_path
):
    tables = {
        1: {"user_id": ["9", "1"], "embedding": ["[9]", "[1]"]},
        2: {"user_id": pa.array([None, 2], pa.int8()), "embedding": [[9.0], [2.0]]},
        3: {"user_id": [3], "embedding": [{"size": 1, "values": [3.0]}]},
        4: {"user_id": [4 + 32_749], "embedding": [[9.0]]},
    }
    paths_by_user = {user_id: tmp_path / f"{user_id}.parquet" for user_id in tables}
    for user_id, columns in tables.items():
        pq.write_table(pa.table(columns), paths_by_user[user_id])
    assert collect_sorted_tuples(
        read_referenced_vectors(pointers(spark, paths_by_user)),
        "user_id",
        "embedding",
        "problem",
    ) == [
        (1, [1.0], None),
        (2, [2.0], None),
        (3, None, "unreadable_file"),
        (4, None, "no_row"),
    ]
