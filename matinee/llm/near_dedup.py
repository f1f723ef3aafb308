"""Near-duplicate clustering: ProbMinHash, LSH banding, exact verification and connected components."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from matinee.functions.numbers import clamp
from matinee.llm import probminhash
from matinee.llm.corpus import deduplicate_by_id, sanitize_text, exclude_ids
from matinee.llm.words import iter_text_batches
from matinee.operators.components import resolve_connected_components
from matinee.operators.skew import lookup_join, ensure_parallelism
from matinee.session import get_task_count
from matinee.sources.scratch import materialize, materialize_with_metrics

# Per-text overhead added when sizing blocks, which also caps the number of texts in a block.
_TEXT_OVERHEAD_BYTES = 1024
_ROW_BYTES = 64
# Number of probe texts for which a task computes similarity upper bounds at a time.
_PROBE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class NearDedupSettings:
    shingle_words: int = 5
    threshold: float = 0.8
    # With 32 bands of 6 slots, the false negative rate at similarity 0.8 is about 1 in 17,000.
    bands: int = 32
    band_slots: int = 6
    # Target block size; each comparison task holds two blocks of texts. Blocks grow by up to a
    # factor of `block_growth` when each text would otherwise be replicated to many tasks.
    block_bytes: int = 2**20
    block_growth: int = 12
    # Above this many probe blocks, pruning a group by shared shingles is cheaper than comparing it all.
    crowd_blocks: int = 16


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` (the smallest id in its cluster) and `is_kept`.

    Two texts share an edge if the probability Jaccard similarity of their count-weighted word
    shingles is at least the threshold. Clusters are the connected components. Every edge is verified
    on the full texts, and every candidate pair sharing an LSH band is resolved, regardless of bucket
    size:

    1. Exact duplicates are collapsed before banding.
    2. Each text is compared with the text that most often has the smallest id in its buckets, which
       resolves most candidates.
    3. In buckets that still span multiple clusters, texts outside the largest cluster are compared
       with all the others. Buckets with the same largest cluster, or with mostly the same texts, are
       grouped so that a text is shuffled once rather than once per band. Tasks compare size-bounded
       blocks and emit only edges that merge clusters. Boilerplate can put many dissimilar texts in
       one group, so oversized groups are first pruned of texts that share too little with all other
       clusters combined.

    Tokenization splits on ASCII whitespace and is case-sensitive. A text shorter than one shingle
    matches only the same word sequence, and all null, empty and blank texts form one cluster. Null
    and duplicate ids are handled by `deduplicate_by_id`. Empty input returns an empty DataFrame.
    """
    return _assign_clusters(deduplicate_by_id(docs.select("doc_id", "text")), settings)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the smallest-id document of each `find_duplicate_clusters` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_clusters(docs, settings).filter(~col("is_kept")).select("doc_id")
    )
    return exclude_ids(docs, duplicate_ids)


def _assign_clusters(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    signatures = materialize(
        ensure_parallelism(texts).select(
            "doc_id",
            unhex(md5("text")).alias("digest"),
            octet_length("text").alias("size"),
            _minhash_signature(col("text"), settings).alias("sketch"),
        )
    )
    deduped, dedup_metrics = materialize_with_metrics(
        signatures.groupBy("digest", "size", "sketch").agg(
            F.min("doc_id").alias("doc_id"), (count("*") > 1).alias("is_copied")
        ),
        copied=count_if("is_copied"),
    )
    members, metrics = materialize_with_metrics(
        _find_candidate_buckets(deduped, settings), rows=count("*")
    )
    # Upper bound in bytes for the lookup tables below, which have at most one row per bucket member.
    bound = metrics["rows"] * _ROW_BYTES
    candidate_ids = members.select("doc_id").distinct()
    candidates = materialize(
        lookup_join(texts, candidate_ids, ["doc_id"], "left_semi", bound)
    )

    def merge_clusters(clusters: DataFrame, groups: DataFrame) -> DataFrame:
        edges = _verified_links(_tiles(groups, settings, bound), candidates, settings)
        return materialize(resolve_connected_components(clusters, "class_id", edges))

    initial_id = col("doc_id").alias("class_id")
    clusters = merge_clusters(
        candidates.select("doc_id", initial_id),
        materialize(_group_by_first_member(members)),
    )
    unresolved = _group_unresolved_buckets(
        lookup_join(members, clusters, ["doc_id"], "inner", bound), bound
    )
    groups = _merge_overlapping_groups(unresolved, settings, bound)
    clusters = merge_clusters(
        clusters, _prune_groups(groups, candidates, settings, bound)
    )

    canonical_ids = deduped.filter("is_copied").select(
        "digest", col("doc_id").alias("original")
    )
    rows = lookup_join(
        signatures,
        canonical_ids,
        ["digest"],
        "left",
        dedup_metrics["copied"] * _ROW_BYTES,
    )
    rows = rows.select("doc_id", coalesce("original", "doc_id").alias("original"))
    rows = lookup_join(
        rows, clusters.toDF("original", "class_id"), ["original"], "left", bound
    )
    cluster_id = coalesce("class_id", "original")
    return rows.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == col("doc_id")).alias("is_kept"),
    )


def _minhash_signature(text: Column, settings: NearDedupSettings) -> Column:
    @arrow_udf("binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        rows = []
        for batch in iter_text_batches(texts):
            shingles = probminhash.weighted_shingles(batch, settings.shingle_words)
            rows += map(
                bytes,
                probminhash.compute_signatures(
                    shingles, settings.bands * settings.band_slots
                ),
            )
        return pa.array(rows, pa.binary())

    return signature_udf(text)


def _find_candidate_buckets(
    signatures: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the members of LSH buckets with multiple texts, with the bucket's smallest id as `first`."""
    slots = settings.band_slots
    band = explode(sequence(lit(0), lit(settings.bands - 1)))
    bucket = xxhash64("band", substring("sketch", col("band") * slots + 1, slots))
    members = signatures.withColumn("band", band).select(
        bucket.alias("bucket"), "doc_id", "size"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return lookup_join(members, bucket_stats.filter(col("n") > 1).drop("n"), ["bucket"])


def _group_by_first_member(members: DataFrame) -> DataFrame:
    """Group each text with the `first` member it shares the most buckets with.

    That member is the group's only probe. Its size is set to 0 so that it always takes one block.
    """
    band_counts = (
        members.filter("doc_id != first").groupBy("doc_id", "size", "first").count()
    )
    best_probe = min_by("first", struct(-col("count"), "first")).alias("group")
    assigned = band_counts.groupBy("doc_id", "size").agg(best_probe)
    with_probes = assigned.union(
        assigned.selectExpr("group AS doc_id", "0 AS size", "group").distinct()
    )
    return with_probes.selectExpr(
        "*", "doc_id AS class_id", "doc_id = group AS is_probe"
    )


def _group_unresolved_buckets(members: DataFrame, bound: int) -> DataFrame:
    """Group the members of buckets that span multiple clusters by the bucket's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "class_id").count()
    largest = min_by("class_id", struct(-col("count"), "class_id"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        largest.alias("group"), count("*").alias("n")
    )
    unresolved = buckets.filter(col("n") > 1).drop("n")
    return (
        lookup_join(members, unresolved, ["bucket"], "inner", bound)
        .drop("bucket", "first")
        .distinct()
    )


def _merge_overlapping_groups(
    groups: DataFrame, settings: NearDedupSettings, bound: int
) -> DataFrame:
    """Merge groups that share texts when doing so reduces the bytes shuffled for comparison.

    Texts generated from one template appear in many small groups and would be replicated to each.
    A group's merge key is the smallest group id that any of its texts belongs to, and groups with
    the same key are merged.
    """
    is_probe = col("class_id") != col("group")
    groups, metrics = materialize_with_metrics(
        groups.withColumn("is_probe", is_probe),
        rows=count("*"),
        texts=approx_count_distinct("doc_id"),
    )
    if metrics["rows"] <= 2 * metrics["texts"]:
        return groups

    def estimate_shuffle_bytes() -> Column:
        probe_bytes = F.sum(when(is_probe, _estimated_text_bytes()).otherwise(0))
        return ceil(probe_bytes / _block_bytes(probe_bytes, settings)) * (
            2.0 * F.sum(_estimated_text_bytes()) - probe_bytes
        )

    min_groups = groups.groupBy("doc_id").agg(F.min("group").alias("home"))
    group_costs = materialize(
        groups.join(min_groups, "doc_id")
        .groupBy("group")
        .agg(F.min("home").alias("union"), estimate_shuffle_bytes().alias("sent"))
    )

    def apply_merges(merges: DataFrame) -> DataFrame:
        rows = lookup_join(
            groups, merges.select("group", "union"), ["group"], "left", bound
        )
        reassigned = rows.withColumn("group", coalesce("union", "group")).drop("union")
        return reassigned.withColumn("is_probe", is_probe).distinct()

    negated_merged_costs = (
        apply_merges(group_costs).groupBy("group").agg(-estimate_shuffle_bytes())
    )
    savings = (
        group_costs.select("union", "sent")
        .union(negated_merged_costs)
        .groupBy("union")
        .sum("sent")
    )
    beneficial = savings.filter(col("sum(sent)") > 0)
    return materialize(
        apply_merges(
            lookup_join(group_costs, beneficial, ["union"], "left_semi", bound)
        )
    )


def _prune_groups(
    groups: DataFrame, texts: DataFrame, settings: NearDedupSettings, bound: int
) -> DataFrame:
    """Drop texts from oversized groups if they provably cannot match a text in another cluster.

    The fraction of either text's weight in shared shingles is an upper bound on their similarity.
    """
    group_sizes = (
        groups.filter("is_probe")
        .groupBy("group")
        .agg(F.sum(_estimated_text_bytes()).alias("load"))
    )
    large_ids = group_sizes.filter(
        col("load") > settings.crowd_blocks * settings.block_bytes
    ).drop("load")
    if large_ids.count() == 0:
        return groups
    large_groups, small_groups = (
        lookup_join(groups, large_ids, ["group"], how, bound)
        for how in ("semi", "anti")
    )
    weights = inline(_shingle_weight_shares(col("text"), settings))
    member_key = ["group", "doc_id"]
    shingle_key = ["group", "shingle"]
    shingles = materialize(
        large_groups.join(texts, "doc_id").select(*member_key, "class_id", weights)
    )
    flags = shingles.groupBy(shingle_key).agg(
        (F.min("class_id") < F.max("class_id")).alias("is_shared")
    )
    overlap = (
        lookup_join(shingles, flags.filter("is_shared"), shingle_key)
        .groupBy(member_key)
        .sum("part")
    )
    candidates = overlap.filter(col("sum(part)") > settings.threshold - 1e-9)
    return materialize(
        large_groups.join(candidates, member_key, "semi").unionByName(small_groups)
    )


def _shingle_weight_shares(text: Column, settings: NearDedupSettings) -> Column:
    def to_struct_array(shingles: probminhash.Shingles) -> pa.StructArray:
        columns = [
            shingles.hashes.view(np.int64),
            shingles.weights / shingles.weights.sum(),
        ]
        return pa.StructArray.from_arrays(columns, ["shingle", "part"])

    @arrow_udf("array<struct<shingle: bigint, part: double>>")
    def weight_shares_udf(texts: pa.Array) -> pa.Array:
        rows = list(map(to_struct_array, _compute_shingles(texts, settings)))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rows)]), pa.concat_arrays(rows)
        )

    return weight_shares_udf(text)


def _compute_shingles(
    texts: pa.Array, settings: NearDedupSettings
) -> list[probminhash.Shingles]:
    size = settings.shingle_words
    return [
        s
        for batch in iter_text_batches(texts)
        for s in probminhash.weighted_shingles(batch, size)
    ]


def _estimated_text_bytes() -> Column:
    return col("size").cast("bigint") + _TEXT_OVERHEAD_BYTES


def _block_bytes(probe_bytes: Column, settings: NearDedupSettings) -> Column:
    """Return the block size that splits a group's probes into four blocks, clamped to the settings."""
    return clamp(
        probe_bytes / 4,
        settings.block_bytes,
        settings.block_growth * settings.block_bytes,
    )


def _tiles(rows: DataFrame, settings: NearDedupSettings, bound: int) -> DataFrame:
    """Partition each group into tiles (block pairs) so that every candidate pair lands in one tile.

    Probes are hashed into a group's first blocks and the other texts into the rest. Each probe block
    is paired with itself and with every later block. A small group is a single block.
    """
    is_probe = col("is_probe")

    def sum_bytes(condition: Column) -> Column:
        return F.sum(when(condition, _estimated_text_bytes()).otherwise(0))

    def count_blocks(condition: Column) -> Column:
        return ceil(sum_bytes(condition) / _block_bytes(sum_bytes(is_probe), settings))

    block_counts = rows.groupBy("group").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        when(count_blocks(lit(True)) > 1, count_blocks(~is_probe))
        .otherwise(0)
        .alias("other_blocks"),
    )
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    id_hash = xxhash64("doc_id")
    block = when(is_probe | (other_blocks == 0), pmod(id_hash, probe_blocks))
    block = block.otherwise(probe_blocks + pmod(id_hash, other_blocks))
    paired_blocks = sequence(
        lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1
    )
    paired_block = col("partner")
    with_counts = lookup_join(rows, block_counts, ["group"], "inner", bound)
    return with_counts.withColumn("partner", explode(paired_blocks)).select(
        "group",
        least(block, paired_block).alias("low"),
        greatest(block, paired_block).alias("high"),
        "doc_id",
        "class_id",
        (is_probe & (block <= paired_block)).alias("is_left"),
        (block >= paired_block).alias("is_right"),
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges between clusters with similar texts. Each tile emits fewer edges than it has texts."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = _compute_shingles(tile["text"], settings)
        cluster_ids, is_left, is_right = (
            tile[c].to_numpy() for c in ("class_id", "is_left", "is_right")
        )
        edges = _find_merging_edges(
            shingles, cluster_ids.copy(), is_left, is_right, settings.threshold
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )

    tile_key = ["group", "low", "high"]
    partitioned = tiles.join(texts, "doc_id").repartition(
        get_task_count(tiles.sparkSession), *tile_key
    )
    return partitioned.groupBy(tile_key).applyInArrow(
        compare_tile, "left bigint, right bigint"
    )


def _find_merging_edges(
    texts: list[probminhash.Shingles],
    cluster_ids: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    probes = np.flatnonzero(is_left)
    targets = np.flatnonzero(is_right)

    def candidate_mask(batch: np.ndarray) -> np.ndarray:
        if len(probes) == 1:
            return np.ones((1, len(targets)), bool)
        indices = np.union1d(batch, targets)
        side_masks = np.isin(indices, batch), is_right[indices]
        return (
            probminhash.similarity_bounds([texts[i] for i in indices], *side_masks)
            >= threshold
        )

    edges = []
    batches = (
        probes[i : i + _PROBE_BATCH_SIZE]
        for i in range(0, len(probes), _PROBE_BATCH_SIZE)
    )
    for probe, is_candidate in zip(
        probes, chain.from_iterable(map(candidate_mask, batches))
    ):
        probe_cluster = cluster_ids[probe]
        for target in targets[is_candidate & (cluster_ids[targets] != probe_cluster)]:
            target_cluster = cluster_ids[target]
            if target_cluster == probe_cluster:
                continue
            if (
                probminhash.probability_jaccard(texts[probe], texts[target])
                >= threshold
            ):
                edges.append((probe_cluster, target_cluster))
                cluster_ids[cluster_ids == target_cluster] = probe_cluster
    return edges
