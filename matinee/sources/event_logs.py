"""Append-only login and watch event logs, written by ingestion and read by downstream consumers.

    <root>/batches/<number>/{auth_events, user_events, quarantine, manifest.json}

Each batch is written to a staging directory and renamed into place, so a request's events appear
in both logs atomically. The batch manifest records the last IDs, cumulative row counts and each
writer's cursor as of that batch. The logs support one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matinee import schemas
from matinee.operators.ingest import as_log
from matinee.session import run_concurrently
from matinee.sources.files import Location
from matinee.sources.scratch import observe
from matinee.sources.tables import Tables, create_empty_df, create_stream_reader

QUARANTINE = "quarantine"

_SCHEMAS = {
    log_name: schemas.get_table_ddl(log_name) for log_name in schemas.LOG_ID_COLUMNS
} | {
    QUARANTINE: """
        request_id bigint, outcome string, failed_position int, reason string,
        received_at timestamp, request_body string
    """
}


class EventLogs:
    def __init__(self, root: Location) -> None:
        self.root = root
        self.spark = root.spark

    def manifest(self) -> dict[str, Any] | None:
        """Return the latest batch's manifest. `latest.json` is only a hint and may be stale."""
        batch_no = (self.root / "latest.json").read_json(-1)
        while self._batch(batch_no + 1).exists():
            batch_no += 1
        return (self._batch(batch_no) / "manifest.json").read_json()

    def start(self, base_tables: Tables | None = None) -> None:
        """Initialize the logs if needed, either empty or continuing from `base_tables`."""
        if self.manifest():
            return
        last_ids = {
            log_name: (
                base_tables and base_tables.read(log_name).agg(F.max(id_col)).first()[0]
            )
            or 0
            for log_name, id_col in schemas.LOG_ID_COLUMNS.items()
        }
        base_path = base_tables and str(base_tables.folder)
        self._add(
            {}, {"batch": 0, "earlier": base_path, "last_ids": last_ids, "cursors": {}}
        )

    def append(
        self,
        events_df: DataFrame,
        writer_id: str,
        position: int,
        failed_df: DataFrame | None = None,
    ) -> None:
        """Append accepted events with each log's next IDs, and quarantine failed requests.

        Idempotent: does nothing if the writer's cursor has already reached `position`.
        """
        last_manifest = self.manifest()
        if last_manifest["cursors"].get(writer_id, position - 1) >= position:
            return
        last_ids = last_manifest["last_ids"]
        assign_id_tasks = [
            partial(as_log, events_df, log_name, last_id)
            for log_name, last_id in last_ids.items()
        ]
        outputs = {} if failed_df is None else {QUARANTINE: failed_df}
        for log_name, (log_df, last_id) in zip(
            list(last_ids), run_concurrently(self.spark, assign_id_tasks)
        ):
            outputs[log_name], last_ids[log_name] = log_df, last_id
        cursors = last_manifest["cursors"] | {writer_id: position}
        self._add(
            outputs,
            last_manifest | {"batch": last_manifest["batch"] + 1, "cursors": cursors},
        )

    def earlier_last_ids(self) -> dict[str, int]:
        """Return each log's last ID at initialization, before any appends."""
        return (self._batch(0) / "manifest.json").read_json()["last_ids"]

    def rows_written(self) -> dict[str, int]:
        """Return the total rows appended to each log and to the quarantine across all runs."""
        return dict.fromkeys(_SCHEMAS, 0) | self.manifest()["totals"]

    def appended(self, name: str) -> DataFrame:
        """Read the rows appended to a log or to the quarantine."""
        if not self.manifest():
            return create_empty_df(self.spark, _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self._pattern(name))

    def read(self, log_name: str) -> DataFrame:
        base_tables = self._earlier()
        appended_df = self.appended(log_name)
        return (
            base_tables.read(log_name).unionByName(appended_df)
            if base_tables
            else appended_df
        )

    def stream(self, log_name: str) -> DataFrame:
        self.start()
        base_tables = self._earlier()
        appended_df = (
            create_stream_reader(self.spark)
            .schema(_SCHEMAS[log_name])
            .parquet(self._pattern(log_name))
        )
        return (
            base_tables.stream(log_name).unionByName(appended_df)
            if base_tables
            else appended_df
        )

    def _add(self, outputs: dict[str, DataFrame], manifest: dict[str, Any]) -> None:
        def write_output(name: str) -> int:
            if name not in outputs:
                (staging / name).make_folder()
                return 0
            observed_df, observation = observe(outputs[name], rows=count("*"))
            observed_df.write.parquet(str(staging / name), compression="zstd")
            return observation.get["rows"]

        with self.root.new_child(
            f"_staging-{uuid.uuid4().hex}"
        ).removed_on_failure() as staging:
            counts = run_concurrently(
                self.spark, [partial(write_output, name) for name in _SCHEMAS]
            )
            totals = Counter(manifest.get("totals")) + Counter(
                dict(zip(_SCHEMAS, counts))
            )
            (staging / "manifest.json").create_json(manifest | {"totals": totals})
            (self.root / "batches").make_folder()
            staging.move_to(self._batch(manifest["batch"]))
        (self.root / "latest.json").write_json(manifest["batch"])

    def _earlier(self) -> Tables | None:
        base_path = (self.manifest() or {}).get("earlier")
        return Tables(self.spark, base_path) if base_path else None

    def _batch(self, batch_no: int) -> Location:
        return self.root / "batches" / f"{batch_no:09d}"

    def _pattern(self, name: str) -> str:
        return str(self.root / "batches" / "*" / name)
