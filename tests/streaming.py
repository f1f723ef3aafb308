"""Helpers for feeding streaming consumers incrementally and simulating crashes."""

import random

from matinee.sources.files import ManagedFolder
from tests.odd_tables import odd_tables
from tests.support import failing_once, table

# The last step of a micro-batch: all output is written, but Spark has not yet committed the batch.
POST_WRITE_CRASH_POINT = (ManagedFolder, "remove")


def append_to_inbox(inbox, table_name, rows):
    df = table(inbox.spark, table_name, rows) if isinstance(rows, list) else rows
    df.coalesce(1).write.mode("append").parquet(
        str(inbox.folder / f"{table_name}.parquet")
    )


def replay_with_crash(
    inbox, table_names, make_consumer, crash_point=POST_WRITE_CRASH_POINT
):
    """Replay the edge-case tables in three shuffled batches, injecting a crash in the second."""
    rows_by_table = odd_tables()
    for name in table_names:
        random.Random(5).shuffle(rows_by_table[name])
    for batch_index in range(3):
        for name in table_names:
            append_to_inbox(inbox, name, rows_by_table[name][batch_index::3])
        if batch_index == 1:
            with failing_once(*crash_point):
                make_consumer(*map(inbox.stream, table_names)).catch_up()
        result = make_consumer(*map(inbox.stream, table_names)).catch_up()
    return result


def collect_batch_progress(consumer):
    """Run the consumer to completion and return the progress of each non-empty micro-batch."""
    query = consumer.start()
    query.awaitTermination()
    return [progress for progress in query.recentProgress if progress.numInputRows]
