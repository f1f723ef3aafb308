"""A merge-on-read Parquet table with one row per key and exactly-once streaming upserts.

Plain Parquet does not support merges, so an upsert writes only the changed rows to a new folder and
then replaces `table.json`, the manifest of active folders. Readers take the latest row per key. The
cost of an upsert is proportional to the rows it changes, and a failed one leaves the table intact.
Files are sorted by key and use small pages, so a point lookup reads about one page.

A writer deletes the folders it wrote once they are no longer in use. Obsolete folders left by
earlier runs are listed under `retired` in `table.json` for an external retention process.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from matinee.operators.ordering import top_n_per_key
from matinee.operators.skew import fetch_by_keys, repartition_even_ranges
from matinee.schemas import get_dataframe_ddl
from matinee.sources.files import Location, ManagedFolder
from matinee.sources.scratch import observe
from matinee.sources.tables import create_empty_df

# Compaction runs when the table has more folders than this.
MAX_FOLDERS = 16

# A page is the smallest unit a lookup can read. Parquet's default limit is 20,000 rows.
PAGE_ROWS = 1000


class KeyedTable:
    def __init__(
        self, root: Location, keys: Sequence[str], schema: str | None = None
    ) -> None:
        """`schema` is needed only to read a table that has not been written yet."""
        self.root = root
        self.keys = list(keys)
        self._empty = {"position": None, "schema": schema, "folders": []}
        self._written: dict[str, ManagedFolder] = {}
        self._retired: list[ManagedFolder] = []

    def position(self) -> int | None:
        """Return the batch or request ID of the last committed update."""
        return self._state()["position"]

    def has_reached(self, position: int) -> bool:
        last_position = self.position()
        return last_position is not None and last_position >= position

    def read(self) -> DataFrame:
        state = self._state()
        return self._newest_rows(state["folders"], state["schema"])

    def read_for(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match `rows` on the full key, or on the key prefix `by`."""
        state = self._state()
        if not state["folders"]:
            return create_empty_df(self.root.spark, state["schema"])
        dfs = self._parts(state["folders"], state["schema"])
        matched_df = fetch_by_keys(_union_with_age(dfs), rows, by or self.keys)
        return top_n_per_key(matched_df, self.keys, ["_age"], 1, "_rank").select(
            dfs[0].columns
        )

    def retired_folders(self) -> list[str]:
        """Return the names of folders that are no longer part of the table but may still exist."""
        return self._state().get("retired", [])

    def upsert(self, changes_df: DataFrame, position: int) -> bool:
        """Upsert rows by key. Return False without writing if `position` was already reached."""
        if self.has_reached(position):
            return False
        folders = self._state()["folders"]
        new_folder = self._write(changes_df, f"changes-{position}")
        folders = [folder for folder in [*folders, new_folder] if folder["rows"]]
        if len(folders) > MAX_FOLDERS:
            folders = self._merged(
                folders, get_dataframe_ddl(changes_df), f"merged-{position}"
            )
        self._commit(folders, changes_df, position)
        return True

    def replace(self, rows: DataFrame, position: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._commit([self._write(rows, f"all-{position or 0}")], rows, position)

    def _state(self) -> dict[str, Any]:
        return (self.root / "table.json").read_json(self._empty)

    def _write(self, rows: DataFrame, name: str) -> dict[str, Any]:
        observed_df, observation = observe(
            rows.sortWithinPartitions(self.keys), rows=count("*")
        )
        # Disable dictionary encoding for the key: every lookup would decode the dictionary again.
        parquet_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            f"parquet.enable.dictionary#{self.keys[0]}": False,
        }
        with self.root.new_child(name).removed_on_failure() as folder:
            observed_df.write.options(**parquet_options).parquet(
                str(folder), compression="zstd"
            )
        self._written[folder.name] = folder
        return {"name": folder.name, "rows": observation.get["rows"]}

    def _merged(self, folders: list[dict], schema: str, name: str) -> list[dict]:
        """Compact the delta folders, including the base once they reach 25% of its row count."""
        base, *deltas = folders
        retained = (
            [base]
            if base["rows"] > 4 * sum(folder["rows"] for folder in deltas)
            else []
        )
        compacted_df = self._newest_rows(folders[len(retained) :], schema)
        return [
            *retained,
            self._write(repartition_even_ranges(compacted_df, self.keys), name),
        ]

    def _commit(
        self, folders: list[dict], schema_df: DataFrame, position: int | None
    ) -> None:
        old_state = self._state()
        active = {folder["name"] for folder in folders}
        # Defer deleting this writer's obsolete folders until the next set is retired, so that
        # in-flight reads have time to finish.
        obsolete = self._written.keys() - active
        expired = self._retired if obsolete else []
        for folder in expired:
            folder.remove()
        tracked = {
            *old_state.get("retired", []),
            *(f["name"] for f in old_state["folders"]),
            *obsolete,
        }
        retired = sorted(tracked - active - {folder.name for folder in expired})
        state = {
            "position": position,
            "schema": get_dataframe_ddl(schema_df),
            "folders": folders,
        }
        (self.root / "table.json").write_json(state | {"retired": retired})
        if obsolete:
            self._retired = [self._written.pop(name) for name in obsolete]

    def _newest_rows(self, folders: list[dict], schema: str) -> DataFrame:
        if not folders:
            return create_empty_df(self.root.spark, schema)
        base_df, *delta_dfs = self._parts(folders, schema)
        if not delta_dfs:
            return base_df
        changes_df = _union_with_age(delta_dfs)
        latest_df = top_n_per_key(changes_df, self.keys, ["_age"], 1, "_rank").select(
            base_df.columns
        )
        return latest_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))

    def _parts(self, folders: list[dict], schema: str) -> list[DataFrame]:
        paths = [str(self.root / folder["name"]) for folder in folders]
        return [self.root.spark.read.schema(schema).parquet(path) for path in paths]


def _union_with_age(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames, adding an `_age` column that counts up from 0 for the last one."""
    dfs_with_age = [
        df.withColumn("_age", lit(age)) for age, df in enumerate(reversed(dfs))
    ]
    return reduce(DataFrame.unionByName, dfs_with_age)
