"""Streaming consumers that write event exports and build labelled samples from them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matinee.operators.movie_vectors import MovieVectors
from matinee.operators.samples import online_samples, with_watch_labels
from matinee.operators.snapshots import load_snapshots
from matinee.plans.workspace import Workspace
from matinee.schemas import LOG_ID_COLUMNS
from matinee.settings import Settings
from matinee.sources.exports import VERSION_NAME_FORMAT, export_time
from matinee.sources.files import utc_now
from matinee.sources.scratch import materialize
from matinee.streaming.runner import Consumer, each_batch

EXPORTS_PER_BATCH = 1000

_SAMPLE_SCHEMA = """
    event_id bigint, export_time timestamp, user_id bigint, movie_id bigint,
    user_embedding array<double>, movie_embedding array<double>, label double
"""


def exported_events(
    auth: DataFrame,
    watch_log: DataFrame,
    workspace: Workspace,
    clock: Callable[[], datetime] = utc_now,
) -> Consumer:
    """Export each micro-batch of both logs as a single timestamped version."""

    def export_batch(batch: DataFrame, batch_id: int) -> None:
        last_manifest = workspace.exports.last_manifest()
        if last_manifest.get("batch_id") == batch_id:
            workspace.exports.register()
            return
        version_time = clock().astimezone(timezone.utc)
        if last_manifest:
            version_time = max(
                version_time,
                export_time(last_manifest["version"]) + timedelta(seconds=1),
            )
        versioned = batch.withColumn(
            "export_version", lit(version_time.strftime(VERSION_NAME_FORMAT))
        )
        logs = {log: versioned.filter(col("log") == log) for log in LOG_ID_COLUMNS}
        workspace.exports.write(logs, batch_id=batch_id)

    def read_exports() -> DataFrame:
        return _union_logs(
            workspace.exports.read("auth_events"), workspace.exports.read("user_events")
        )

    writer = each_batch(_union_logs(auth, watch_log), export_batch)
    return Consumer(
        workspace.consumers / "exported_events",
        writer,
        read_exports,
        interval_seconds=100,
    )


def labelled_samples(
    read_snapshots: Callable[[], DataFrame],
    movies: MovieVectors,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> Consumer:
    """Append the labelled samples of every new export to a dataset.

    An export can span many files, and its snapshot lookback depends on all of its watch events.
    The stream therefore reads the manifests, one per export, so that each batch processes only
    complete exports.
    """
    dataset = workspace.streamed_samples
    workspace.exports.versions.make_folder()
    manifests = (
        workspace.spark.readStream.schema("version string")
        .options(multiLine=True, maxFilesPerTrigger=EXPORTS_PER_BATCH)
        .json(str(workspace.exports.versions / "*" / "manifest.json"))
    )

    def append_samples(batch: DataFrame, batch_id: int) -> None:
        version_name = f"batch-{batch_id:08d}"
        if dataset.latest_name() == version_name:
            return
        export_versions = sorted(
            (row.version for row in batch.collect()), key=export_time
        )
        snapshots = materialize(load_snapshots(read_snapshots()))
        watch_events = workspace.exports.read("user_events", export_versions)
        samples = online_samples(
            watch_events, snapshots, movies, settings.online.snapshot_coverage
        )
        dataset.publish(
            with_watch_labels(samples, settings.labels),
            version_name,
            inputs={"exports": export_versions},
        )

    consumer_dir = workspace.consumers / "labelled_samples"
    return Consumer(
        consumer_dir,
        each_batch(manifests, append_samples),
        lambda: dataset.read_all(_SAMPLE_SCHEMA),
        100,
    )


def _union_logs(auth: DataFrame, watch_log: DataFrame) -> DataFrame:
    return auth.withColumn("log", lit("auth_events")).unionByName(
        watch_log.withColumn("log", lit("user_events")), allowMissingColumns=True
    )
