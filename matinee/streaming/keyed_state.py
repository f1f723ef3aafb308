"""Stateful operators that keep bounded per-session or per-user state in Spark's state store.

A micro-batch reads and writes only the keys it contains, regardless of total state size. Each task
first pre-aggregates its rows to the few relevant ones per key, which limits skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matinee.operators import histories
from matinee.operators.histories import WATCH_DTYPE, WATCH_SCHEMA
from matinee.schemas import get_dataframe_ddl

# A task pre-aggregates its buffer whenever it reaches this many rows.
COMBINE_ROWS = 2**18

_CLAIM_COLUMNS = ("micros", "log_name", "log_event_id", "user_id")
_OWNER_STATE_SCHEMA = """
    micros bigint, log_name string, log_event_id bigint, user_id bigint, first_batch bigint,
    last_batch bigint
"""
_OWNER_SCHEMA = (
    "session_id string, user_id bigint, revise_from bigint, revise_to bigint"
)

# Spark passes the micro-batch ID to every task. Unlike wall-clock time, it is monotonic.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def track_session_conflicts(claims: DataFrame) -> DataFrame:
    """Emit the owner (`user_id`) of each session that another user claims in or before a batch.

    A session emits no row if all of its claims in the batch are the owner's, unless the batch
    changed the owner. On an ownership change, `revise_from` and `revise_to` are the IDs of the
    first and last earlier batches that contained claims on the session.
    """

    def aggregate_claims(rows: pa.Table) -> pa.Table:
        aggregations = [
            *((name, "first") for name in _CLAIM_COLUMNS),
            ("least", "min"),
            ("greatest", "max"),
        ]
        sorted_rows = rows.sort_by([(name, "ascending") for name in _CLAIM_COLUMNS])
        aggregated = sorted_rows.group_by("session_id", use_threads=False).aggregate(
            aggregations
        )
        columns = ["session_id", *map("_".join, aggregations)]
        return (
            aggregated.select(columns)
            .rename_columns(rows.column_names)
            .cast(rows.schema)
        )

    def update_owner(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        previous = state.getOption
        rows = [row[1:] for frame in frames for row in frame.to_numpy(object).tolist()]
        candidates = [tuple(row[:4]) for row in rows] + (
            [previous[:4]] if previous else []
        )
        *arrival, owner = min(candidates)
        state.update((*arrival, owner, previous[4] if previous else batch_id, batch_id))
        owner_changed = previous is not None and previous[3] != owner
        if owner_changed or any(user != owner for row in rows for user in row[4:]):
            batch_range = previous[4:] if owner_changed else (None, None)
            yield pd.DataFrame(
                [(*key, owner, *batch_range)],
                columns=_OWNER_SCHEMA.split()[::2],
                dtype=object,
            )

    flat_claims = claims.select(
        "session_id",
        unix_micros("arrival.created_at").alias("micros"),
        *_CLAIM_COLUMNS[1:],
        col("user_id").alias("least"),
        col("user_id").alias("greatest"),
    )
    return _stateful(
        _pre_aggregate(flat_claims, aggregate_claims),
        "session_id",
        update_owner,
        _OWNER_SCHEMA,
        _OWNER_STATE_SCHEMA,
    )


def track_watch_histories(
    watch_log: DataFrame, count: int, after_id: int | None = None
) -> DataFrame:
    """Emit the latest `count` watch events so far for each user present in a batch.

    If `after_id` is set, events up to that ID only backfill the state: a user emits no rows until
    one of their events has a higher ID.
    """

    def keep_latest_per_user(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "descending") for name in ("user_id", "micros", "event_id")]
        )
        user_ids = rows["user_id"].to_numpy()
        group_starts = np.flatnonzero(np.append(True, user_ids[1:] != user_ids[:-1]))
        group_sizes = np.diff(group_starts, append=len(user_ids))
        should_emit = np.logical_or.reduceat(
            rows["is_due"].to_numpy(), group_starts
        ).repeat(group_sizes)
        rows = rows.set_column(1, rows.field("is_due"), pa.array(should_emit))
        return rows.filter(
            np.arange(len(user_ids)) - group_starts.repeat(group_sizes) < count
        )

    def update_history(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        should_emit, history_bytes = state.getOption or (False, b"")
        history = np.frombuffer(history_bytes, WATCH_DTYPE)
        for frame in frames:
            new_watches = histories.pack_watches(
                [frame[name].to_numpy() for name in WATCH_DTYPE.names]
            )
            history = histories.merge_latest_watches(history, new_watches, count)
            should_emit = should_emit or bool(frame["is_due"].to_numpy().any())
        state.update((should_emit, history.tobytes()))
        if should_emit:
            yield pd.DataFrame(
                {"user_id": key[0]}
                | {name: history[name] for name in WATCH_DTYPE.names}
            )

    is_new = lit(True) if after_id is None else col("event_id") > after_id
    numeric_watches = watch_log.select(
        "user_id", is_new.alias("is_due"), *histories.numeric_watch_columns()
    )
    output_schema = f"user_id bigint, {WATCH_SCHEMA}"
    state_schema = "is_due boolean, watches binary"
    history_df = _stateful(
        _pre_aggregate(numeric_watches, keep_latest_per_user),
        "user_id",
        update_history,
        output_schema,
        state_schema,
    )
    # Restore NaN values, which the conversion from pandas turns into nulls.
    return histories.to_watch_log_schema(
        history_df.withColumn("seconds", coalesce("seconds", lit(math.nan)))
    )


def _pre_aggregate(
    stream: DataFrame, reduce_rows: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Pre-aggregate within each task, as Spark disallows native aggregation before a stateful operator."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= COMBINE_ROWS:
                buffer = reduce_rows(pa.Table.from_batches(buffer)).to_batches()
                if sum(map(len, buffer)) >= COMBINE_ROWS // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from reduce_rows(pa.Table.from_batches(buffer)).to_batches()

    return stream.mapInArrow(combine, get_dataframe_ddl(stream))


def _stateful(
    stream: DataFrame, key: str, update_fn: Callable, output_schema: str, state: str
) -> DataFrame:
    return stream.groupBy(key).applyInPandasWithState(
        update_fn, output_schema, state, "append", GroupStateTimeout.NoTimeout
    )
