"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized DataFrame survives executor loss, has a truncated lineage, and supports column
pruning when read back.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matinee.session import is_local
from matinee.sources.files import Location, ManagedFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "matinee.scratchScope"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new shared folder, deleted when the enclosing `scratch_scope` or session ends."""
    name = f"matinee-{label}-{uuid.uuid4().hex}"
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return Location(spark, scope_path).new_child(name)
    folder = Location(spark, _get_scratch_root(spark)).new_child(name)
    folder.remove_on_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running streams do not leak them."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = Location(spark, _get_scratch_root(spark)).new_child(
        f"matinee-scope-{uuid.uuid4().hex}"
    )
    sc.setLocalProperty(_SCOPE_PROPERTY, str(folder))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame that reads it back.

    `compact` enables delta encoding of integers and zstd compression, which suits sorted numbers.
    """
    path = str(create_scratch_folder(df.sparkSession, "table") / "rows")
    options = {"parquet.writer.version": "v2", "compression": "zstd"} if compact else {}
    df.write.options(**options).option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the aggregate metrics collected during the write."""
    observed_df, observation = observe(df, **metrics)
    return materialize(observed_df), observation.get


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to `df`. They are available after its first action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), observation


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()
