"""Distributed alignment of wrapper expressions, producing one row per child slot."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from matinee.llm import wrappers
from matinee.llm.html_outline import child_slot_id
from matinee.llm.wrappers import Alignment

_KEYS_TYPE = pa.list_(pa.string())
_ALIGNMENT_TYPE = pa.struct({"order": _KEYS_TYPE, "steps": pa.list_(_KEYS_TYPE)})
_SEQUENCES_SCHEMA = pa.schema(
    {"parent": pa.int64(), "branch": pa.int32(), "alignment": _ALIGNMENT_TYPE}
)
_TERMS_TYPE = pa.list_(
    pa.struct(
        {
            "slot": pa.int64(),
            "position": pa.int32(),
            "optional": pa.bool_(),
            "repeat": pa.int32(),
        }
    )
)


def align_slot_terms(outlines: DataFrame) -> DataFrame:
    """Return each `slot` with its `parent` and its `Term` fields in the parent's expression.

    Each task reduces its pages to the distinct child sequences of each slot. These are aligned by
    tree aggregation: first within each branch, so that no single task receives all the sequences
    of a large host, then across branches.
    """

    def align_groups(groups: pa.Array) -> Iterator[Alignment]:
        for group in groups.to_pylist():
            partials = map(dict.values, group)
            yield wrappers.align(
                Alignment(tuple(o), tuple(map(tuple, s))) for o, s in partials
            )

    @arrow_udf(from_arrow_type(_ALIGNMENT_TYPE))
    def merge_alignments(groups: pa.Array) -> pa.Array:
        return pa.array(align_groups(groups), _ALIGNMENT_TYPE)

    @arrow_udf(from_arrow_type(_TERMS_TYPE))
    def resolve_terms(parents: pa.Array, groups: pa.Array) -> pa.Array:
        def build_term_rows(parent: int, alignment: Alignment) -> list[tuple]:
            keys = (key.rpartition(" ") for key in alignment.order)
            slots = (
                child_slot_id(parent, label, int(place)) for label, _, place in keys
            )
            return [(slot, *term) for slot, term in zip(slots, alignment.terms())]

        return pa.array(
            map(build_term_rows, parents.to_pylist(), align_groups(groups)), _TERMS_TYPE
        )

    projected = outlines.select(
        *(f"nodes.{name}" for name in ("slot", "parent", "label", "place"))
    )
    sequences = projected.mapInArrow(
        _extract_child_sequences, from_arrow_schema(_SEQUENCES_SCHEMA)
    ).distinct()
    alignments_agg = collect_list("alignment").alias("parts")
    branches = sequences.groupBy("parent", "branch").agg(alignments_agg)
    by_parent = branches.select(
        "parent", merge_alignments("parts").alias("alignment")
    ).groupBy("parent")
    return by_parent.agg(alignments_agg).select(
        "parent", inline(resolve_terms("parent", "parts"))
    )


def _extract_child_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @lru_cache(4096)
    def build_branch_alignment(children: tuple) -> tuple[int, Alignment]:
        alignment = Alignment.of([wrappers.make_key(*child) for child in children])
        return alignment.branch, alignment

    for batch in batches:
        sequences = set()
        # A page's slots fully determine its structure, so deduplicate pages on them.
        index_by_structure = {
            slots.values.to_numpy().tobytes(): i
            for i, slots in enumerate(batch["slot"])
        }
        for i in index_by_structure.values():
            slots, parents, labels, places = (
                column[i].as_py() for column in batch.columns
            )
            children = [[] for _ in slots]
            for parent, *child in zip(parents[1:], labels[1:], places[1:]):
                children[parent].append(tuple(child))
            sequences.update(zip(slots, map(tuple, children)))
        rows = {
            (slot, *build_branch_alignment(sequence)) for slot, sequence in sequences
        }
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(list(_SEQUENCES_SCHEMA)))
        )
