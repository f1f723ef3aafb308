"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    xxhash64,
)

from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialize_with_metrics

_EDGE_COLUMNS = ("left", "right")
_PAIR_BYTES = 48


def resolve_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each id in `column` with the minimum id of its component in `edges` (`left`, `right`).

    In each iteration, every node takes the label of the lowest-ordered node among itself and its
    neighbors, and nodes with the same label are merged. The order is re-randomized per iteration,
    so the iteration count is logarithmic in the component size, even for a chain (Łącki, Mirrokni
    and Włodarczyk, 2018). Labels are selected with partial aggregation, so no single task processes
    all edges of a high-degree node.
    """
    is_active_edge = col("left") != col("right")
    metric_aggs = {"links": count_if(is_active_edge), "rows": F.count("*")}
    # Each edge keeps its original endpoint ids through relabeling, which maps them to their final label.
    graph, metrics = materialize_with_metrics(
        edges.select(*_EDGE_COLUMNS, array(*_EDGE_COLUMNS).alias("ids")), **metric_aggs
    )
    for iteration in count():
        if not metrics["links"]:
            break
        labels = _propagate_labels(graph.filter(is_active_edge), iteration)
        for endpoint in _EDGE_COLUMNS:
            graph = _apply_label_mapping(graph, endpoint, labels, 2 * metrics["links"])
        graph, metrics = materialize_with_metrics(graph, **metric_aggs)

    min_ids = graph.groupBy("left").agg(F.min(array_min("ids")))
    nodes = graph.select(explode("ids").alias("node"), "left")
    components = _apply_label_mapping(
        nodes, "left", min_ids, metrics["rows"]
    ).distinct()
    return _apply_label_mapping(df, column, components, 2 * metrics["rows"])


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    neighbors = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"), *_EDGE_COLUMNS
    )
    neighbors = neighbors.select("node", explode(array(*_EDGE_COLUMNS)).alias("other"))
    # Most duplicates link directly to their minimum id, so ordering by id resolves them in the first iteration.
    order = xxhash64("other", lit(iteration)) if iteration else col("other")
    return neighbors.groupBy("node").agg(min_by("other", order))


def _apply_label_mapping(
    df: DataFrame, column: str, mapping: DataFrame, max_mapping_rows: int
) -> DataFrame:
    """Remap `column` using a table of (old, new) labels, leaving unmatched values unchanged."""
    joined = lookup_join(
        df,
        mapping.toDF(column, "_name"),
        [column],
        "left",
        max_mapping_rows * _PAIR_BYTES,
    )
    return joined.withColumn(column, coalesce("_name", column)).select(df.columns)
