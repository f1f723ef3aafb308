"""Datasets with numbered, immutable versions.

    <root>/versions/<name>/<output>/    data
    <root>/versions/<name>/manifest.json
    <root>/latest/manifest.json
    <root>/registry/version.json        most recent entries
    <root>/registry/pages/<n>.json      older entries (write-once)

Data is always written to a new directory, and the registry is updated last. Readers resolve
versions through the registry, so commits are atomic. A dataset supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, is_dataclass
from functools import cached_property
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, count, count_if

from matinee.errors import InputError, ResumeError
from matinee.schemas import get_dataframe_ddl
from matinee.sources.files import Location, utc_now
from matinee.sources.scratch import observe
from matinee.sources.tables import create_empty_df, create_parquet_writer, read_parquet

log = logging.getLogger(__name__)

MAIN_OUTPUT = "parts"

# Entries are archived in pages of this size to bound the file that each commit rewrites.
PAGE_ENTRIES = 100

_REGISTRY_FILES = ("version.json", "versions.json")


class DatasetVersion:
    """A published dataset version, described by its registry entry."""

    def __init__(self, root: Location, entry: dict[str, Any]) -> None:
        self.spark = root.spark
        self.entry = entry
        self.name: str = entry["version"]
        path = entry.get("version_dir") or root / "versions" / self.name
        self.folder = Location(root.spark, path)

    @cached_property
    def manifest(self) -> dict[str, Any]:
        return (self.folder / "manifest.json").read_json({})

    @property
    def data_path(self) -> str:
        registered_path = self.entry.get("data_parts_prefix") or self.entry.get(
            "data_parquet"
        )
        return registered_path or str(self.folder / MAIN_OUTPUT)

    def read(self, output: str = MAIN_OUTPUT) -> DataFrame:
        """Read an output. The main output falls back to `data_path` if no outputs are listed."""
        outputs = self.manifest.get("outputs", {})
        if output in outputs:
            return _read_output(self.folder, outputs[output])
        if output == MAIN_OUTPUT and not outputs:
            return read_parquet(self.spark, self.data_path)
        raise InputError(f"{self.folder} has no output named {output}")


class Dataset:
    def __init__(self, root: Location) -> None:
        self.root = root

    def registry(self) -> dict[str, Any]:
        candidates = (
            (self.root / "registry" / name).read_json() for name in _REGISTRY_FILES
        )
        return next(filter(None, candidates), {})

    def registry_files(self) -> list[Location]:
        """Return the files that contain registry entries, oldest first."""
        pages = [
            self._page(number) for number in range(self.registry().get("pages", 0))
        ]
        files = (self.root / "registry" / name for name in _REGISTRY_FILES)
        return pages + [file for file in files if file.exists()][:1]

    def versions(self) -> list[DatasetVersion]:
        entries = (
            entry
            for file in self.registry_files()
            for entry in _get_version_entries(file.read_json())
        )
        entries_by_name = {entry["version"]: entry for entry in entries}
        return [DatasetVersion(self.root, entry) for entry in entries_by_name.values()]

    def recent_versions(self) -> list[DatasetVersion]:
        """Return the versions not yet archived: at least the last `PAGE_ENTRIES`, or all."""
        return [
            DatasetVersion(self.root, entry)
            for entry in _get_version_entries(self.registry())
        ]

    def versions_between(self, first: str, last: str) -> list[DatasetVersion]:
        """Return the versions from `first` to `last`, inclusive.

        Uses a binary search over the pages, so version names must be in ascending order.
        """
        registry = self.registry()
        page_count = registry.get("pages", 0)

        def read_entries(page: int) -> list[dict[str, Any]]:
            return _get_version_entries(
                registry if page == page_count else self._page(page).read_json()
            )

        start_page = bisect_left(
            range(page_count), first, key=lambda page: read_entries(page)[-1]["version"]
        )
        entries = (
            entry
            for page in range(start_page, page_count + 1)
            for entry in read_entries(page)
        )
        up_to_last = takewhile(lambda entry: entry["version"] <= last, entries)
        return [
            DatasetVersion(self.root, entry)
            for entry in up_to_last
            if entry["version"] >= first
        ]

    def latest_name(self) -> str | None:
        registry = self.registry()
        return registry.get("latest_version") or registry.get("latest")

    def version(self, name: str | None = None) -> DatasetVersion:
        """Return the named version, or the latest if no name is given."""
        name = name or self.latest_name()
        for list_versions in (self.recent_versions, self.versions):
            for version in list_versions():
                if version.name == name:
                    return version
        raise InputError(f"{self.root} has no published version {name or ''}".rstrip())

    def read_all(
        self,
        schema: str,
        output: str = MAIN_OUTPUT,
        versions: Iterable[DatasetVersion] | None = None,
    ) -> DataFrame:
        """Read an output of an incremental dataset across `versions` (default: all) in one scan."""
        selected_versions = self.versions() if versions is None else versions
        folders = [
            version.folder / version.entry["outputs"][output]
            for version in selected_versions
        ]
        if not folders:
            return create_empty_df(self.root.spark, schema)
        # Read partitions from multiple base directories as a single table.
        reader = self.root.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*map(str, folders))

    def next_name(self) -> str:
        return f"v{_get_max_version_number(self.registry()) + 1:04d}"

    def draft(self, name: str | None = None) -> DraftVersion:
        return DraftVersion(self, name or self.next_name())

    def publish(
        self,
        df: DataFrame,
        name: str | None = None,
        rows_per_file: int = 0,
        **commit_kwargs: Any,
    ) -> DatasetVersion:
        """Publish `df` as a single-output version. `commit_kwargs` go to `DraftVersion.commit`."""
        draft = self.draft(name)
        counts = draft.write(df, rows_per_file=rows_per_file)
        return draft.commit(counts=counts, **commit_kwargs)

    def register(
        self,
        entries: list[dict[str, Any]],
        latest_manifest: dict[str, Any],
        **state: Any,
    ) -> None:
        """Upsert registry entries by version name and mark the last one as the latest."""
        names = {entry["version"] for entry in entries}
        registry = self.registry()
        recent = [
            entry
            for entry in _get_version_entries(registry)
            if entry["version"] not in names
        ] + entries
        state["highest_number"] = _get_max_version_number(
            registry | {"versions": recent}
        )
        page_count = registry.get("pages", 0)
        while len(recent) >= 2 * PAGE_ENTRIES:
            self._page(page_count).write_json({"versions": recent[:PAGE_ENTRIES]})
            page_count = page_count + 1
            recent = recent[PAGE_ENTRIES:]
        (self.root / "latest" / "manifest.json").write_json(latest_manifest)
        self.update_registry(
            latest=entries[-1]["version"], versions=recent, pages=page_count, **state
        )

    def update_registry(self, **updates: Any) -> None:
        """Set top-level registry keys. Writers also store their cursors here."""
        registry = self.registry()
        if "latest_version" in registry:
            registry["latest"] = registry.pop("latest_version")
        (self.root / "registry" / _REGISTRY_FILES[0]).write_json(
            {**registry, **updates}
        )

    def _page(self, number: int) -> Location:
        return self.root / "registry" / "pages" / f"{number:06d}.json"


class DraftVersion:
    """An in-progress version that is not visible to readers until `commit`."""

    def __init__(self, dataset: Dataset, name: str) -> None:
        self.dataset = dataset
        self.name = name
        self.folder = dataset.root / "versions" / name
        self.outputs: dict[str, dict[str, Any]] = {}

    def write(
        self,
        df: DataFrame,
        output: str = MAIN_OUTPUT,
        rows_per_file: int = 0,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> dict[str, Any]:
        """Write a Parquet output and return its row count (`rows`) and the observed `metrics`."""
        observed_df, observation = observe(df, rows=count("*"), **metrics)
        writer = create_parquet_writer(observed_df, rows_per_file)
        folder = self._save(
            writer.partitionBy(*partition_by) if partition_by else writer, output
        )
        self._record(output, folder, df, observation.get["rows"])
        return observation.get

    def write_json_lines(self, df: DataFrame, output: str) -> None:
        """Write an output as UTF-8 JSON Lines, including null fields."""
        observed_df, observation = observe(df, rows=count("*"))
        folder = self._save(
            observed_df.write.format("json").option("ignoreNullFields", False), output
        )
        self._record(output, folder, df, observation.get["rows"], "json")

    def write_by(
        self,
        df: DataFrame,
        partition_col: str,
        outputs: Mapping[str, str],
        rows_per_file: int = 0,
        parent_name: str = "data",
    ) -> dict[str, int]:
        """Write multiple Parquet outputs in a single pass and return their row counts.

        `outputs` maps each value of `partition_col` to an output name. Repeated calls append to
        the same outputs, and the returned counts are cumulative.
        """
        counts = {
            name: count_if(col(partition_col) == value)
            for value, name in outputs.items()
        }
        observed_df, observation = observe(df, **counts)
        parent = self._save(
            create_parquet_writer(observed_df, rows_per_file).partitionBy(
                partition_col
            ),
            parent_name,
        )
        for value, name in outputs.items():
            folder = f"{parent}/{partition_col}={value}"
            rows = observation.get[name]
            if not rows:
                (self.folder / folder).make_folder()
            if existing := self.outputs.get(name):
                parents = existing["folder"].rpartition("/")[0].strip("{}")
                folder = f"{{{parents},{parent}}}/{partition_col}={value}"
                rows = rows + existing["rows"]
            self._record(name, folder, df.drop(partition_col), rows)
        return {name: self.outputs[name]["rows"] for name in outputs.values()}

    def read(self, output: str = MAIN_OUTPUT) -> DataFrame:
        return _read_output(self.folder, self.outputs[output])

    def resume(self, run: Mapping[str, Any], restart: bool = False) -> int:
        """Restore outputs from a `save_progress` checkpoint and return the completed step count.

        `run` describes everything the outputs depend on. Raises `ResumeError` if it differs from
        the checkpointed run, unless `restart` is set, which discards the checkpoint.
        """
        checkpoint = None if restart else (self.folder / "progress.json").read_json()
        if checkpoint:
            changed_keys = [
                key
                for key, value in _dataclasses_to_dicts(run).items()
                if checkpoint["run"].get(key) != value
            ]
            if changed_keys:
                raise ResumeError(
                    f"cannot resume {self.folder}; changed: {', '.join(changed_keys)}"
                )
            self.outputs = checkpoint["outputs"]
            return checkpoint["steps"]
        self.save_progress(run, 0)
        return 0

    def save_progress(self, run: Mapping[str, Any], steps: int) -> None:
        progress = {
            "run": _dataclasses_to_dicts(run),
            "steps": steps,
            "outputs": self.outputs,
        }
        (self.folder / "progress.json").write_json(progress)

    def commit(
        self,
        inputs: Mapping[str, Any] | None = None,
        parameters: Mapping[str, Any] | None = None,
        counts: Mapping[str, Any] | None = None,
        source_version: str | None = None,
        state: Mapping[str, Any] | None = None,
        row_count: int | None = None,
    ) -> DatasetVersion:
        """Write the manifest and register the version.

        `state` is saved in the same registry write, so a cursor stored there advances atomically
        with the commit. `row_count` is used for versions without a main output.
        """
        main_output = self.outputs.get(MAIN_OUTPUT)
        summary = {
            "version": self.name,
            "created_at": utc_now().isoformat(),
            "source_version": source_version,
            "row_count": main_output["rows"] if main_output else row_count,
            "version_dir": str(self.folder),
        }
        manifest = {
            **summary,
            "inputs": _dataclasses_to_dicts(inputs),
            "parameters": _dataclasses_to_dicts(parameters),
            "counts": _dataclasses_to_dicts(counts),
            "outputs": self.outputs,
        }
        manifest_file = self.folder / "manifest.json"
        folders = {name: output["folder"] for name, output in self.outputs.items()}
        entry = {**summary, "manifest": str(manifest_file), "outputs": folders}
        if main_output:
            entry["data_parts_prefix"] = str(self.folder / main_output["folder"])
        manifest_file.write_json(manifest)
        self.dataset.register([entry], manifest, **(state or {}))
        log.info(
            "published %s: %s rows, %s",
            self.folder,
            entry["row_count"],
            manifest["counts"],
        )
        return DatasetVersion(self.dataset.root, entry)

    def _save(self, writer: DataFrameWriter, name: str) -> str:
        with self.folder.new_child(name).removed_on_failure() as folder:
            writer.save(str(folder))
        return folder.name

    def _record(
        self,
        output: str,
        folder: str,
        df: DataFrame,
        rows: int,
        file_format: str = "parquet",
    ) -> None:
        self.outputs[output] = {
            "folder": folder,
            "format": file_format,
            "rows": rows,
            "schema": get_dataframe_ddl(df),
        }


def _get_version_entries(registry: dict[str, Any]) -> list[dict[str, Any]]:
    return registry.get("versions", [])


def _get_max_version_number(registry: dict[str, Any]) -> int:
    names = (entry["version"] for entry in _get_version_entries(registry))
    numbers = [int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)]
    return max([registry.get("highest_number", 0), *numbers])


def _read_output(version_folder: Location, output: dict[str, Any]) -> DataFrame:
    reader = version_folder.spark.read.format(output["format"]).schema(output["schema"])
    return reader.load(str(version_folder / output["folder"]))


def _dataclasses_to_dicts(values: Mapping[str, Any] | None) -> dict[str, Any]:
    return {
        name: asdict(v) if is_dataclass(v) else v for name, v in (values or {}).items()
    }
