"""Versioned datasets, keyed tables, warehouse tables and scratch folders."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit, raise_error, when

from matinee.errors import InputError
from matinee.sources import datasets, keyed_table
from matinee.sources.database import read_log_after
from matinee.sources.datasets import Dataset
from matinee.sources.files import Location
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize, create_scratch_folder, scratch_scope
from matinee.sources.tables import read_parquet
from tests.support import table, collect_sorted_tuples, watch


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their rows."""
    value = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    return spark.range(8, numPartitions=4).select(value.alias("id"))


def test_versions_are_sequential_and_immutable(spark, root):
    dataset = Dataset(root)
    for size in (3, 0):
        dataset.publish(spark.range(size), parameters={"size": size})
    assert [(v.name, v.entry["row_count"]) for v in dataset.versions()] == [
        ("v0001", 3),
        ("v0002", 0),
    ]
    assert [version.read().count() for version in dataset.versions()] == [3, 0]
    assert (root / "latest" / "manifest.json").read_json()["parameters"] == {"size": 0}


def test_republishing_version_replaces_registry_entry(spark, root):
    dataset = Dataset(root)
    original_df = dataset.publish(spark.range(3), "v0007").read()
    dataset.publish(spark.range(5), "v0007")
    assert [version.read().count() for version in dataset.versions()] == [5]
    assert original_df.count() == 3 and dataset.next_name() == "v0008"


def test_commit_rewrites_only_recent_registry_entries(root, monkeypatch):
    monkeypatch.setattr(datasets, "PAGE_ENTRIES", 2)
    dataset = Dataset(root)
    names = ["v0007", *"abcdefgh"]
    for name in names:
        dataset.draft(name).commit(row_count=1)
    dataset.draft("a").commit(row_count=2)
    assert len(dataset.registry()["versions"]) < 4 and dataset.next_name() == "v0008"
    assert [version.name for version in dataset.versions()] == names
    assert [dataset.version(name).entry["row_count"] for name in "ab"] == [2, 1]


def test_failed_write_preserves_latest_version(spark, root, failing):
    dataset = Dataset(root)
    dataset.publish(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        dataset.publish(failing)
    assert dataset.latest_name() == "v0001"
    assert (root / "latest" / "manifest.json").read_json()["version"] == "v0001"
    retried_version = dataset.publish(spark.range(2))
    assert (retried_version.name, retried_version.read().count()) == ("v0002", 2)


@pytest.mark.parametrize("key", ["data_parts_prefix", "data_parquet", "version_dir"])
def test_supports_registries_from_external_writers(spark, root, tmp_path, key):
    spark.range(4).write.parquet(str(tmp_path / "old" / "parts" / "nested"))
    entry = {
        "version": "v0003",
        key: str(tmp_path / ("old" if key == "version_dir" else "old/parts")),
    }
    (tmp_path / "registry").mkdir()
    registry = {"latest_version": "v0003", "versions": [entry]}
    (tmp_path / "registry" / "versions.json").write_text(json.dumps(registry))
    assert Dataset(root).version().read().count() == 4
    Dataset(root).publish(spark.range(1))
    assert Dataset(root).version().name == "v0004"


def test_read_parquet_reports_all_missing_columns_and_missing_path(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "rows"))
    with pytest.raises(InputError, match="a, b"):
        read_parquet(spark, str(tmp_path / "rows"), ["a", "id", "b"])
    with pytest.raises(InputError, match="does not exist"):
        read_parquet(spark, str(tmp_path / "absent"))


def test_jdbc_log_read_is_partitioned_by_id_with_fixed_upper_bound(spark, monkeypatch):
    partition_specs = []

    def fake_jdbc(_, url, table_name, *partitioning, properties):
        if not partitioning:
            return spark.createDataFrame([(8,)])
        partition_specs.append(partitioning)
        return table(spark, table_name, [watch(event_id) for event_id in (5, 6, 8, 9)])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    events_df = read_log_after(
        spark, "jdbc:none", "user_events", cursor=5, connections=2
    )
    assert collect_sorted_tuples(events_df, "event_id") == [
        (6,),
        (8,),
    ] and partition_specs == [("event_id", 5, 9, 2)]


def test_replaces_file_when_rename_cannot_overwrite(root):
    target, source = root / "a.json", root / "b.json"
    target.write_json("old")
    source.write_json("new")
    target._replace_with(source)
    assert target.read_json() == "new" and not source.exists()


def test_keyed_table_is_consistent_across_replays_and_compaction(
    spark, root, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    target_table = KeyedTable(root, ["key"], "key long, value long")
    expected = {}
    assert collect_sorted_tuples(target_table.read()) == []
    for position, keys in enumerate(
        [range(40), [1], [1, 2], [], [50], range(20, 60), [0]]
    ):
        updates_df = spark.createDataFrame(
            [(key, position) for key in keys], "key long, value long"
        )
        assert target_table.upsert(updates_df, position)
        assert not target_table.upsert(
            updates_df.withColumn("value", lit(-1)), position
        )
        expected.update(dict.fromkeys(keys, position))
        assert collect_sorted_tuples(KeyedTable(root, ["key"]).read()) == sorted(
            expected.items()
        )
    assert not (root / "changes-1").exists()
    small_lookup_df = target_table.read_for(spark.range(3).selectExpr("id * 50 AS key"))
    assert collect_sorted_tuples(small_lookup_df) == [(0, 6), (50, 5)]
    assert (
        "PushedFilters: [In(key"
        in small_lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    large_lookup_df = target_table.read_for(
        spark.range(300).selectExpr("id * 50 AS key")
    )
    assert collect_sorted_tuples(large_lookup_df) == collect_sorted_tuples(
        small_lookup_df
    )
    plan = large_lookup_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_lists_retired_folders_from_previous_writers(spark, root):
    for position in range(3):
        KeyedTable(root, ["id"]).replace(spark.range(1), position)
    assert KeyedTable(root, ["id"]).retired_folders() == ["all-0", "all-1"]


def test_failed_upsert_leaves_table_unchanged(spark, root, failing):
    target_table = KeyedTable(root, ["id"])
    target_table.upsert(spark.range(2), 0)
    with pytest.raises(Exception, match="disk full"):
        target_table.upsert(failing, 1)
    assert (
        collect_sorted_tuples(target_table.read()) == [(0,), (1,)]
        and target_table.position() == 0
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in Path(file).parts
    assert outer_folder.exists() and not Location(spark, file).exists()
