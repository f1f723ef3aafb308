"""Job that compacts the current vectors from many snapshot files into a single snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matinee.operators.skew import repartition_even_ranges
from matinee.plans.workspace import Workspace
from matinee.sources.datasets import DatasetVersion
from matinee.sources.scratch import materialize
from matinee.sources.snapshot_files import read_referenced_vectors

log = logging.getLogger(__name__)

WITHOUT_VECTOR = "without_vector"


def upsert_pointers(pointers: DataFrame, workspace: Workspace) -> None:
    """Upsert one `uri` per `user_id`, replacing any existing pointers for those users."""
    position = workspace.file_pointers.position()
    workspace.file_pointers.upsert(
        pointers.select("user_id", "uri"), (position or 0) + 1
    )


def compact_snapshots(workspace: Workspace) -> DatasetVersion:
    """Publish all readable vectors referenced by the pointers, then point to the compacted files.

    Pointers that do not resolve to a vector are left unchanged and listed, with the reason, in the
    `without_vector` output. The pointer update is atomic: if the job is interrupted, the pointers
    reference either all old files or all new ones.
    """
    resolved_df = materialize(read_referenced_vectors(workspace.file_pointers.read()))
    resolved_df = resolved_df.withColumnRenamed("uri", "source_uri")
    valid_df = resolved_df.filter("problem IS NULL").drop("problem")
    draft = workspace.compacted_vectors.draft()
    counts = draft.write(repartition_even_ranges(valid_df, ["user_id"]))
    counts[WITHOUT_VECTOR] = draft.write(
        resolved_df.filter("problem IS NOT NULL"), WITHOUT_VECTOR
    )["rows"]
    version = draft.commit({"pointers": workspace.file_pointers.root}, counts=counts)
    upsert_pointers(
        version.read().withColumn("uri", col("_metadata.file_path")), workspace
    )
    if counts[WITHOUT_VECTOR]:
        log.warning(
            "%d pointers give no vector; see %s", counts[WITHOUT_VECTOR], version.folder
        )
    return version
