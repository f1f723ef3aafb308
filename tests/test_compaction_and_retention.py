import json

import pyarrow as pa
import pyarrow.parquet as pq

from matinee.operators.retention import USER_TABLES
from matinee.operators.snapshots import get_current_vectors
from matinee.plans.compaction import WITHOUT_VECTOR, upsert_pointers, compact_snapshots
from matinee.plans.retention import CHANGES, purge_inactive_users, publish_user_tables
from matinee.schemas import get_table_ddl
from matinee.sources.datasets import Dataset
from matinee.sources.snapshot_files import read_referenced_vectors
from tests.streaming import append_to_inbox
from tests.support import (
    at,
    auth,
    failing_once,
    corrupt_files,
    make_snapshot_row,
    collect_sorted_tuples,
    watch,
)


def test_compaction_reads_mixed_format_files_and_updates_pointers(spark, out, tmp_path):
    float32_vector_type = pa.list_(pa.float32(), 2)
    tables = {
        "arrays": {
            "user_id": [1, 2, 1],
            "embedding": pa.array([[1, 0], [2, 0], [9, 9]], float32_vector_type),
        },
        "mixed": {
            "user_id": pa.array([3, 4, 5, 6], pa.int32()),
            "user_embedding": ["[3]", None, "[cut", None],
            "long_term_embedding": [[9.0], [4.0], [9.0], None],
        },
        "anyone": {"embedding": ["[7e0]", "[9]"]},
    }
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns), store_dir / f"{name}.parquet", row_group_size=2
        )
    (store_dir / "8.json").write_text(
        json.dumps({"user_id": 8, "embedding": [8]}, indent=2)
    )
    (store_dir / "9.json").write_text(json.dumps({"embedding": "[9]"}))
    # These files are intentionally corrupt. No pointer references the last one.
    for name in ("cut.json", "cut.parquet", "unnamed.parquet"):
        (store_dir / name).write_text('{"user_id": 1, "embed')
    file_names = (
        ["arrays.parquet"] * 2
        + ["mixed.parquet"] * 4
        + ["anyone.parquet", "8.json", "9.json"]
    )
    file_names += ["8.json", "cut.json", "cut.parquet", "gone.parquet"]
    pointers = [
        (user_id, f"{store_dir}/{name}") for user_id, name in enumerate(file_names, 1)
    ] + [(14, None)]
    upsert_pointers(
        spark.createDataFrame(pointers, get_table_ddl("user_pointers")), out
    )

    with failing_once(Dataset, "register"):
        compact_snapshots(out)
    assert collect_sorted_tuples(out.file_pointers.read()) == pointers
    version = compact_snapshots(out)
    expected_vectors = [
        (1, [1, 0]),
        (2, [2, 0]),
        *((user_id, [user_id]) for user_id in (3, 4, 7, 8, 9)),
    ]
    assert (
        collect_sorted_tuples(version.read(), "user_id", "embedding")
        == expected_vectors
    )
    assert dict(
        collect_sorted_tuples(version.read(WITHOUT_VECTOR), "user_id", "problem")
    ) == {
        5: "unreadable_vector",
        6: "no_vector",
        10: "no_row",
        11: "unreadable_file",
        12: "unreadable_file",
        13: "missing_file",
        14: "no_pointer",
    }
    corrupt_files(store_dir.iterdir())
    reloaded_df = read_referenced_vectors(out.file_pointers.read()).filter(
        "problem IS NULL"
    )
    assert (
        collect_sorted_tuples(reloaded_df, "user_id", "embedding") == expected_vectors
    )


def test_current_vectors_use_first_non_null_vector_column(spark):
    vector_columns = "user_embedding array<double>, long_term_embedding string"
    schema = f"snapshot_id bigint, user_id bigint, embedding_version string, {vector_columns}"
    snapshots_df = spark.createDataFrame(
        [(1, 1, "v", [0.1], "[9]"), (2, 2, "v", None, "[2]")], schema
    )
    assert collect_sorted_tuples(
        get_current_vectors(snapshots_df), "user_id", "embedding"
    ) == [(1, [0.1]), (2, [2.0])]


def test_purge_is_atomic_and_idempotent(inbox, out):
    append_to_inbox(
        inbox,
        "auth_events",
        [auth(1, "login", 1, "old"), auth(2, "login", 2, "new", 5)],
    )
    watches = [
        watch(1, 2, session="old", minute=10),
        watch(2, 1, session="new", minute=9),
    ]
    append_to_inbox(inbox, "user_events", watches)
    append_to_inbox(
        inbox,
        "user_snapshots",
        [make_snapshot_row(user_id, user_id, 0) for user_id in (1, 2, 3)],
    )
    initial_version = publish_user_tables(inbox, out)
    with failing_once(Dataset, "register"):
        purge_inactive_users(out, at(10))
    assert out.user_tables.latest_name() == initial_version.name

    purged_version = purge_inactive_users(out, at(10))
    remaining_keys = {
        name: collect_sorted_tuples(purged_version.read(name), key)
        for name, key in USER_TABLES.items()
    }
    assert list(remaining_keys.values()) == [
        [(2,)],
        [("new",)],
        [(2,)],
        [(1,)],
        [(2,), (3,)],
    ]
    assert collect_sorted_tuples(purged_version.read("user_events")) == [
        watch(1, 2, session=None, minute=10)
    ]
    assert collect_sorted_tuples(purged_version.read("sessions"), "event_count") == [
        (1,)
    ]
    assert purge_inactive_users(out, at(10)).read(CHANGES).count() == 0
