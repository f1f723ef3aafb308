"""Jobs that publish training samples."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from matinee.errors import InputError, require_columns
from matinee.operators import profiles, samples, snapshots
from matinee.operators.watches import WATCH_COLUMNS
from matinee.plans.catalog import read_movie_vectors
from matinee.plans.profiles import FUTURE_EVENTS, USER_PROFILES
from matinee.plans.workspace import Workspace
from matinee.session import run_concurrently
from matinee.settings import BlendWeights, OnlineSettings
from matinee.sources.datasets import DatasetVersion
from matinee.sources.files import utc_now
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import append_to_table

MAX_BUILD_HISTORY = 200

# Cap rows per file: repeated vectors compress so well that readers cannot size tasks by bytes alone.
SAMPLES_PER_FILE = 50_000

# Returns the watch events, with `export_time`, exported after the given time (all events if None).
IncrementalWatchReader = Callable[[datetime | None], DataFrame]


def build_offline_samples(
    vectors_path: str,
    workspace: Workspace,
    blend_weights: BlendWeights = BlendWeights(),
    target_table: str | None = None,
) -> DatasetVersion:
    """Join the latest profiles' future ratings with user and movie vectors and publish the samples.

    If `target_table` is set, the samples are also appended to that table.
    """
    profiles_version = workspace.profiles.version()
    profiles_df = profiles_version.read(USER_PROFILES)
    future_events = profiles_version.read(FUTURE_EVENTS)
    require_columns(
        profiles_df,
        ("user_id", profiles.LONG_TERM_COLUMN, profiles.SHORT_TERM_COLUMN),
        USER_PROFILES,
    )
    require_columns(future_events, samples.FUTURE_COLUMNS, FUTURE_EVENTS)
    movies = read_movie_vectors(workspace, vectors_path)
    user_vectors = profiles.fuse_profiles(profiles_df, blend_weights)
    version = workspace.offline_samples.publish(
        samples.offline_samples(future_events, user_vectors, movies, users_stored=True),
        rows_per_file=SAMPLES_PER_FILE,
        inputs={"profiles": profiles_version.folder, "movie_vectors": vectors_path},
        parameters={**profiles_version.manifest["parameters"], "blend": blend_weights},
        source_version=profiles_version.name,
    )
    if target_table:
        append_to_table(version.read(), target_table)
    return version


def build_online_samples(
    read_watches_after: IncrementalWatchReader,
    stored_snapshots: DataFrame,
    vectors_path: str,
    workspace: Workspace,
    settings: OnlineSettings = OnlineSettings(),
) -> DatasetVersion | None:
    """Publish samples for the exports after the stored cursor, or return None if there are none.

    The cursor is committed atomically with the new version. It also advances past exports that
    produced no samples, since an earlier snapshot cannot become available for them later.
    """
    dataset = workspace.online_samples
    registry = dataset.registry()
    cursor = registry.get("cursor")
    watches_df = read_watches_after(datetime.fromisoformat(cursor) if cursor else None)
    require_columns(
        watches_df, ("export_time", "user_id", *WATCH_COLUMNS), "the exported watches"
    )
    last_export_seconds, watch_count = watches_df.agg(
        F.max(unix_seconds("export_time")), count("*")
    ).first()
    if not watch_count:
        return None
    has_no_version, movies, snapshots_df = run_concurrently(
        workspace.spark,
        [
            lambda: snapshots.get_version_times(stored_snapshots).isEmpty(),
            lambda: read_movie_vectors(workspace, vectors_path),
            lambda: materialize(snapshots.load_snapshots(stored_snapshots)),
        ],
    )
    if has_no_version:
        raise InputError("the snapshot table has no valid version")

    draft = dataset.draft()
    samples_df = samples.online_samples(
        watches_df, snapshots_df, movies, settings.snapshot_coverage
    )
    write_metrics = draft.write(samples_df, rows_per_file=SAMPLES_PER_FILE)
    last_export_time = datetime.fromtimestamp(
        last_export_seconds, timezone.utc
    ).isoformat()
    build_record = {
        "built_at": utc_now().isoformat(),
        "exports_after": cursor,
        "exports_until": last_export_time,
        "version": draft.name if write_metrics["rows"] else None,
    }
    history = [*registry.get("history", []), build_record][-MAX_BUILD_HISTORY:]
    state = {"cursor": last_export_time, "history": history}
    if not write_metrics["rows"]:
        dataset.update_registry(**state)
        return None
    return draft.commit(
        inputs={"exports_after": cursor, "movie_vectors": vectors_path},
        parameters={"snapshot_coverage": settings.snapshot_coverage},
        counts={"watches": watch_count, "samples": write_metrics["rows"]},
        source_version=last_export_time,
        state=state,
    )
