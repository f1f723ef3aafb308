import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matinee.llm import queries
from matinee.llm.corpus import read_table, resolve_tokenizer_path
from matinee.llm.stages import PACKING_TOKENIZER, pack_documents
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def test_each_stage_consumes_previous_stage_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    raw_df = read_table(spark, data_dir, "documents")
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for docs in stage_dfs:
        assert (
            docs.dtypes == raw_df.dtypes
            and docs.where("n_chars <> length(text)").count() == 0
        )
    filtered, line_deduped, near_deduped, redacted = (
        dict(collect_sorted_tuples(docs, "doc_id", "text")) for docs in stage_dfs
    )

    verdicts = collect_sorted_tuples(
        queries.quality_verdicts(spark, data_dir), "doc_id", "kept"
    )
    assert filtered.keys() == {doc_id for doc_id, is_kept in verdicts if is_kept}
    assert len(verdicts) > len(filtered) > 0.8 * len(verdicts)
    assert (
        filtered.keys() > line_deduped.keys() > near_deduped.keys() == redacted.keys()
    )
    assert all(line_deduped.values()) and any(
        len(text) < len(filtered[i]) for i, text in line_deduped.items()
    )
    assert len(set(near_deduped.values())) == len(near_deduped)
    secret_pattern = re.compile("[0-9a-f]{40}")
    assert (
        redacted
        == {
            i: secret_pattern.sub("[REDACTED]", text)
            for i, text in near_deduped.items()
        }
        != near_deduped
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_tuples(packed, "doc_id")
    } == redacted.keys()

    sequences = dict(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "sequences")), "sequence_id", "ids"
        )
    )
    ids = defaultdict(list)
    placement_cols = ("doc_id", "piece", "sequence_id", "offset", "length")
    for doc_id, _, sequence_id, offset, length in collect_sorted_tuples(
        packed, *placement_cols
    ):
        ids[doc_id] += np.frombuffer(
            sequences[sequence_id], "<u4", length, 4 * offset
        ).tolist()
    encode = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER))).encode
    assert ids == {
        i: [*encode(t, add_special_tokens=False).ids, 0] for i, t in redacted.items()
    }


def test_packing_stage_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, ""), (3, "a"), (None, "b")]
    packed = pack_documents(spark, add_conflicting_columns(documents(spark, rows)), "")
    assert collect_sorted_tuples(packed, "doc_id", "length") == [(1, 1), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [1, 2, 3, 3, 4]),
        ("near_dedup", [1, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, tmp_path, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    labels = spark.createDataFrame(
        [(1, None, None)], "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    short_text, long_text = (
        "\n".join(f"{size}-{i}" for i in range(size)) for size in (30, 100_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, long_text),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes and preserves_conflicting_columns(
        records(result_df)
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")
    ] == kept_ids


def test_empty_input_returns_no_pieces(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_table(spark, str(data_root / "sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.secret_findings, queries.license_findings],
)
def test_native_query_plans_contain_no_udfs(spark, data_root, query):
    plan = (
        query(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|ExistingRDD|Cartesian|NestedLoop", plan
    )
