"""Event log exports, stored as one directory per export and named by UTC timestamp.

    <root>/versions/<YYYYMMDDhhmmss>/{auth_events, user_events, manifest.json}

Versions are written to a staging directory and renamed into place, oldest first, so readers that
list the directories never see a partial export. Each manifest records the cursors of both logs as
of that version, so cursors advance atomically with the data.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, split_part

from matinee import schemas
from matinee.functions.json import with_sorted_keys
from matinee.functions.times import parse_export_name
from matinee.operators.skew import repartition_even_ranges
from matinee.session import run_concurrently
from matinee.sources.datasets import Dataset
from matinee.sources.files import Location, utc_now
from matinee.sources.tables import conform_to_schema, create_empty_df

VERSION_NAME_FORMAT = "%Y%m%d%H%M%S"

# Accepted directory names for each log within a version.
_LOG_FOLDERS = {
    "auth_events": ("auth_events",),
    "user_events": ("user_events", "user_event"),
}


def export_time(name: str) -> datetime | None:
    """Parse a version name with a two- or four-digit year as a UTC time; return None if invalid."""
    if not re.fullmatch("[0-9]{12}|[0-9]{14}", name):
        return None
    digits = name if len(name) == 14 else f"20{name}"
    parts = [digits[:4], *re.findall("..", digits[4:])]
    try:
        return datetime(*map(int, parts), tzinfo=timezone.utc)
    except ValueError:
        return None


class ExportStore:
    def __init__(self, root: Location) -> None:
        self.root = root
        self.versions = root / "versions"
        # Write-ahead record of the versions that the last writer was about to move into place.
        self._announced = root / "registry" / "announced.json"

    def names(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> list[str]:
        """List the version names in the time range (`after`, `until`], oldest first."""
        parsed_names = (
            (export_time(name), name) for name in self.versions.child_names()
        )
        return [
            name
            for timestamp, name in sorted(pair for pair in parsed_names if pair[0])
            if (after is None or timestamp > after)
            and (until is None or timestamp <= until)
        ]

    def last_manifest(self) -> dict[str, Any]:
        *_, last_name = Dataset(self.root).latest_name(), *self._unregistered()
        return self._manifest(last_name) if last_name else {}

    def contents(self) -> DataFrame:
        """Read the registry as one row per `version`, with `rows` and `last_id` for its `logs`."""
        entry_schema = (
            "version string, logs map<string, struct<rows: bigint, last_id: bigint>>"
        )
        files = [str(file) for file in Dataset(self.root).registry_files()]
        if not files:
            return create_empty_df(self.root.spark, entry_schema)
        reader = self.root.spark.read.schema(f"versions array<struct<{entry_schema}>>")
        return reader.json(files, multiLine=True).select(inline("versions"))

    def read(self, log: str, names: Iterable[str] | None = None) -> DataFrame:
        """Read a log from the named versions (default: all), adding an `export_time` column."""
        spark = self.root.spark
        names = self.names() if names is None else names
        folders = [self._log_folder(name, log) for name in names]
        if not any(folders):
            return create_empty_df(
                spark, f"{schemas.get_table_ddl(log)}, export_time timestamp"
            )
        df = conform_to_schema(spark.read.parquet(*filter(None, folders)), log)
        version = split_part(col("_metadata.file_path"), lit("/"), lit(-3))
        return df.withColumn("export_time", parse_export_name(version))

    def watches_after(self, cursor: datetime | None) -> DataFrame:
        """Read watch events from the versions after `cursor`, without scanning other versions."""
        return self.read("user_events", self.names(after=cursor))

    @contextmanager
    def unread_watches(self, cursor_file: Location) -> Iterator[DataFrame]:
        """Yield watch events after the stored cursor, advancing it only if the block succeeds."""
        last_read = cursor_file.read_json({}).get("version")
        names = self.names(after=export_time(last_read) if last_read else None)
        yield self.read("user_events", names)
        if names:
            cursor_file.write_json({"version": names[-1]})

    def write(self, logs: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Publish each log's rows by `export_version`, which must be later than existing versions.

        Each log is written in a single pass, regardless of how many versions it spans. Empty
        versions are not created. `metadata` is added to every manifest.
        """
        staging = self.root.new_child(f"_staging-{uuid.uuid4().hex}")
        try:
            staging_tasks = [
                partial(_stage_log, df, log, staging / log) for log, df in logs.items()
            ]
            staged_stats = dict(
                zip(logs, run_concurrently(self.root.spark, staging_tasks))
            )
            manifests = self._manifests(staged_stats, metadata)
            run_concurrently(
                self.root.spark,
                [partial(_assemble_version_folder, staging, m) for m in manifests],
            )
            self.versions.make_folder()
            self._announced.write_json(
                self._unregistered() + [m["version"] for m in manifests]
            )
            for manifest in manifests:
                (staging / manifest["version"]).move_to(
                    self.versions / manifest["version"]
                )
        finally:
            staging.remove()
        self.register(manifests)

    def register(self, new_manifests: Iterable[dict[str, Any]] = ()) -> None:
        """Register all unregistered versions, including those left by an interrupted run."""
        manifests_by_name = {
            manifest["version"]: manifest for manifest in new_manifests
        }
        unregistered = self._unregistered()
        manifests = [
            manifests_by_name.get(name) or self._manifest(name) for name in unregistered
        ]
        entries = [
            {
                "version": name,
                "version_dir": str(self.versions / name),
                **{
                    key: manifest.get(key)
                    for key in ("created_at", "row_count", "logs")
                },
            }
            for name, manifest in zip(unregistered, manifests)
        ]
        if entries:
            Dataset(self.root).register(entries, manifests[-1])

    def _unregistered(self) -> list[str]:
        """Return versions newer than the registry's latest, avoiding a file listing if possible."""
        after = export_time(Dataset(self.root).latest_name() or "")
        pending_names = self._announced.read_json()
        if pending_names is None:
            return self.names(after)
        newer_names = (
            name for name in pending_names if after is None or export_time(name) > after
        )
        return [name for name in newer_names if (self.versions / name).exists()]

    def _manifests(
        self, staged_stats: Mapping[str, list], metadata: Mapping
    ) -> list[dict[str, Any]]:
        stats_by_version = defaultdict(dict)
        for log, version_stats in staged_stats.items():
            for name, row_count, last_id in version_stats:
                stats_by_version[name][log] = {"rows": row_count, "last_id": last_id}
        cursors = self.last_manifest().get("cursors", {})
        manifests = []
        for name in sorted(stats_by_version, key=export_time):
            stats_by_log = stats_by_version[name]
            for log, stats in stats_by_log.items():
                last_id = max(stats["last_id"], cursors.get(log, stats)["last_id"])
                cursors = {**cursors, log: {"last_id": last_id, "version": name}}
            manifests.append(
                {
                    "version": name,
                    "created_at": utc_now().isoformat(),
                    "row_count": sum(stats["rows"] for stats in stats_by_log.values()),
                    "logs": stats_by_log,
                    "cursors": cursors,
                    **metadata,
                }
            )
        return manifests

    def _manifest(self, name: str) -> dict[str, Any]:
        return (self.versions / name / "manifest.json").read_json({})

    def _log_folder(self, name: str, log: str) -> str | None:
        candidates = (self.versions / name / folder for folder in _LOG_FOLDERS[log])
        return next((str(folder) for folder in candidates if folder.exists()), None)


def _stage_log(rows: DataFrame, log: str, folder: Location) -> list:
    """Write a log partitioned by version and return each version's name, row count and max ID."""
    id_col = schemas.LOG_ID_COLUMNS[log]
    # Range partitioning keeps a small export in one file and spreads a large one across tasks.
    partitioned_df = repartition_even_ranges(
        rows.select("export_version", *schemas.TABLES[log]), ["export_version", id_col]
    )
    if "metadata_json" in partitioned_df.columns:
        partitioned_df = partitioned_df.withColumn(
            "metadata_json", with_sorted_keys(col("metadata_json"))
        )
    partitioned_df.write.parquet(
        str(folder), partitionBy="export_version", compression="zstd"
    )
    reader = folder.spark.read.schema(f"{id_col} bigint, export_version string")
    staged_df = reader.parquet(str(folder))
    return staged_df.groupBy("export_version").agg(count("*"), F.max(id_col)).collect()


def _assemble_version_folder(staging: Location, manifest: dict[str, Any]) -> None:
    name = manifest["version"]
    (staging / name / "manifest.json").create_json(manifest)
    for log in manifest["logs"]:
        (staging / log / f"export_version={name}").move_to(staging / name / log)
