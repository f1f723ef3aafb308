"""Online user vector store: incremental snapshots of changed users, plus one pointer per user.

The snapshots form one table partitioned by `stored_in`, which names a version or a range of
versions. Each pointer records its partition, which enables partition pruning on lookup.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring, when

from matinee.functions.times import format_snapshot_name
from matinee.operators.skew import lookup_join, materialize_with_size
from matinee.sources.datasets import Dataset, DatasetVersion
from matinee.sources.files import Location, utc_now
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize_with_metrics
from matinee.sources.tables import create_empty_df

SNAPSHOT_NAME_FORMAT = "%Y-%m-%d-%H-%M"

# Maps backfill partition granularity in seconds to the version prefix used as the partition value.
PARTITION_FORMATS = {
    60: "YYYY-MM-DD-hh-mm",
    3600: "YYYY-MM-DD-hh",
    86_400: "YYYY-MM-DD",
}

IMPORTED = "adopted"

_SNAPSHOT_REF_SCHEMA = """
    user_id bigint, snapshot_id bigint, embedding_version string, previous_version string,
    stored_in string
"""
_POINTER_SCHEMA = f"{_SNAPSHOT_REF_SCHEMA}, adopted_id bigint, adopted_version string"
_LINEAGE_SCHEMA = f"{_SNAPSHOT_REF_SCHEMA}, source_event_count int, source_event_max_id bigint, created_at timestamp"
_SNAPSHOT_SCHEMA = f"{_LINEAGE_SCHEMA}, embedding array<double>"


class UserVectorStore:
    """Versioned user vectors. A snapshot's ID is the writer's cursor: the last event or batch read."""

    def __init__(self, root: Location) -> None:
        self.snapshots = Dataset(root / "snapshots")
        self.pointers = KeyedTable(root / "pointers", ["user_id"], _POINTER_SCHEMA)

    def cursor(self) -> int | None:
        return self.pointers.position()

    def all_snapshots(self) -> DataFrame:
        """Return all vectors since the last backfill, in the schema the snapshot operators expect."""
        return self.snapshots.read_all(_SNAPSHOT_SCHEMA, versions=self._series())

    def lineage(self) -> DataFrame:
        return self.snapshots.read_all(_LINEAGE_SCHEMA, "lineage", self._series())

    def current(self, users_df: DataFrame | None = None) -> DataFrame:
        """Return current vectors for `users_df` or all users, scanning only referenced partitions."""
        pointers_df = (
            self.pointers.read()
            if users_df is None
            else self.pointers.read_for(users_df)
        )
        partitions_df, size = materialize_with_size(
            pointers_df.groupBy("stored_in").count()
        )
        # Dynamic partition pruning only applies if the lookup side has a filter of its own.
        pruned_df = lookup_join(
            self.all_snapshots(),
            partitions_df.filter("count > 0"),
            ["stored_in"],
            "semi",
            size,
        )
        return pruned_df.join(pointers_df, ["user_id", "snapshot_id"], "left_semi")

    def adopt(self, current_df: DataFrame, cursor: int) -> None:
        """Seed the store by importing each user's existing `embedding` and `embedding_version`."""
        lineage_df = self._commit(
            _add_snapshot_metadata(current_df, IMPORTED, cursor), IMPORTED, cursor
        )
        import_columns = {
            "adopted_id": col("snapshot_id"),
            "adopted_version": col("embedding_version"),
        }
        self.pointers.upsert(
            _align_to_schema(lineage_df.withColumns(import_columns), _POINTER_SCHEMA),
            cursor,
        )

    def publish(
        self,
        vectors_df: DataFrame,
        snapshot_time: datetime,
        cursor: int,
        recomputed_users_df: DataFrame | None = None,
    ) -> None:
        """Write a snapshot of `vectors_df`, then atomically update the pointers and the cursor.

        Users in `recomputed_users_df` with no new vector revert to their imported one, if any. No
        snapshot is written if there are no vectors. This is a no-op if `cursor` was already reached.
        """
        if self.pointers.has_reached(cursor):
            return
        previous_df = self.pointers.read_for(
            vectors_df if recomputed_users_df is None else recomputed_users_df
        ).selectExpr(
            "user_id",
            "embedding_version AS previous_version",
            "adopted_id",
            "adopted_version",
        )
        joined_df, metrics = materialize_with_metrics(
            vectors_df.join(previous_df, "user_id", "full"), vectors=count("embedding")
        )
        version = snapshot_time.astimezone(timezone.utc).strftime(SNAPSHOT_NAME_FORMAT)
        name = self._folder_name(version, cursor)
        updated_df = _add_snapshot_metadata(
            joined_df.filter("embedding IS NOT NULL"), name, cursor
        )
        updated_df = updated_df.withColumn("embedding_version", lit(version))
        reverted_df = joined_df.filter("embedding IS NULL").withColumns(
            {
                "snapshot_id": col("adopted_id"),
                "embedding_version": col("adopted_version"),
                "stored_in": when(col("adopted_id").isNotNull(), IMPORTED),
            }
        )
        if metrics["vectors"]:
            self._commit(updated_df, name, cursor)
        self.pointers.upsert(
            _align_to_schema(
                updated_df.unionByName(reverted_df, True), _POINTER_SCHEMA
            ),
            cursor,
        )

    def backfill(
        self, history_df: DataFrame, cursor: int, partition_seconds: int = 60
    ) -> None:
        """Rebuild the store from the output of `compute_historical_user_vectors`.

        Each user's latest vector gets `cursor` as its snapshot ID, and earlier ones count down from
        there. Versions are partitioned by minute, hour or day, according to `partition_seconds`.
        """
        version = format_snapshot_name(col("refresh_time"))
        columns = {
            "snapshot_id": lit(cursor).cast("bigint") - col("later_refreshes"),
            "embedding_version": version,
            "previous_version": format_snapshot_name(col("previous_refresh_time")),
            "stored_in": substring(
                version, 1, len(PARTITION_FORMATS[partition_seconds])
            ),
            "created_at": col("refresh_time"),
        }
        snapshots_df = history_df.withColumns(columns).hint("rebalance", "stored_in")
        name = f"backfill_{utc_now():%Y%m%d%H%M%S%f}"
        sorted_df = snapshots_df.sortWithinPartitions(
            "stored_in", "embedding_version", "user_id"
        )
        latest_df = self._commit(sorted_df, name, cursor, first=name).filter(
            f"snapshot_id = {cursor}"
        )
        self.pointers.replace(
            _align_to_schema(latest_df, _POINTER_SCHEMA).repartitionByRange("user_id"),
            cursor,
        )

    def _commit(self, df: DataFrame, name: str, cursor: int, **state: str) -> DataFrame:
        """Commit a snapshot with its lineage and return the lineage DataFrame."""
        draft = self.snapshots.draft(name)
        previous_version = F.max("previous_version")
        metrics = draft.write(
            _align_to_schema(df, _SNAPSHOT_SCHEMA),
            partition_by=["stored_in"],
            previous=previous_version,
        )
        draft.write(_align_to_schema(draft.read(), _LINEAGE_SCHEMA), "lineage")
        state |= {"previous": metrics["previous"], "cursor": cursor}
        counts = {"users": metrics["rows"]}
        draft.commit(
            inputs=state, counts=counts, source_version=str(cursor), state=state
        )
        return draft.read("lineage")

    def _series(self) -> list[DatasetVersion]:
        """Return versions from the last backfill onward. Older ones used different movie vectors."""
        first_version = self.snapshots.registry().get("first")
        return list(
            dropwhile(
                lambda v: first_version and v.name != first_version,
                self.snapshots.versions(),
            )
        )

    def _folder_name(self, name: str, cursor: int) -> str:
        """Return the snapshot's folder name. Retries reuse it; same-minute collisions get a suffix."""
        registry = self.snapshots.registry()
        if registry.get("cursor") == cursor:
            return registry["latest"]
        already_exists = (self.snapshots.draft(name).folder / "manifest.json").exists()
        return f"{name}_upto_{cursor}" if already_exists else name


def _add_snapshot_metadata(df: DataFrame, name: str, cursor: int) -> DataFrame:
    snapshot_id = lit(cursor).cast("bigint")
    return df.withColumns(
        {
            "snapshot_id": snapshot_id,
            "stored_in": lit(name),
            "created_at": lit(utc_now()),
        }
    )


def _align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema`, filling any missing from `df` with nulls."""
    empty_df = create_empty_df(df.sparkSession, schema)
    return df.unionByName(empty_df, allowMissingColumns=True).select(empty_df.columns)
