from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit
from xxhash import xxh64_intdigest

from matinee.llm import fingerprints as fp
from matinee.llm.corpus import read_table
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def compute_fingerprints(spark, *texts):
    df = fp.fingerprint_documents(documents(spark, enumerate(texts)))
    return [
        tuple(lanes) for _, lanes in collect_sorted_tuples(df, "doc_id", "fingerprint")
    ]


def test_each_lane_is_sum_of_paragraph_hash_components(spark, data_root):
    # Spark's xxhash64 starts with seed 42 and seeds each later argument with the previous hash.
    seeds = [
        xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(fp.LANES)
    ]
    docs = fp.fingerprint_documents(
        read_table(spark, str(data_root / "sf0.001"), "documents")
    )
    for text, lanes in collect_sorted_tuples(docs, "text", "fingerprint"):
        paragraphs = filter(None, (line.strip() for line in text.encode().split(b"\n")))
        digests = [sha256(paragraph).digest() for paragraph in paragraphs]
        hashes = np.array(
            [[xxh64_intdigest(digest, seed) for digest in digests] for seed in seeds],
            "u8",
        )
        assert lanes == (hashes.view("i8") >> 48).sum(axis=1).astype("i4").tolist()


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    same = compute_fingerprints(spark, "a\nb\nb", "b\na\nb", " b \r\n\n\nb\na\n")
    different = compute_fingerprints(
        spark, "a\nb\nb", "a\nb", "a\na\nb", "a", "a b b", "A\nb\nb", ""
    )
    assert len(set(same)) == 1 and len(set(different)) == len(different)


def test_apply_edits_updates_fingerprints_incrementally(spark):
    stored = fp.fingerprint_documents(documents(spark, {1: "a\nb\nc", 2: "a", 3: "k"}))
    changes = [(1, "x\ny", "b"), (1, None, "x"), (2, None, "a"), (4, "new", None)]
    edits = spark.createDataFrame(
        changes, "doc_id bigint, inserted string, deleted string"
    )
    updated = [
        tuple(lanes)
        for _, lanes in collect_sorted_tuples(fp.apply_edits(stored, edits))
    ]
    assert updated == compute_fingerprints(spark, "a\nc\ny", "", "k", "new")


def test_lanes_wrap_on_overflow_and_format_as_eight_hex_digits(spark):
    original = lit([2**31 - 1, -(2**31), 0])
    delta = lit([1, -1, 10])
    updated = fp.inserted(original, delta)
    row = (
        spark.range(1)
        .select(fp.fingerprint_to_hex(updated), fp.deleted(updated, delta) == original)
        .first()
    )
    assert tuple(row) == ("80000000" + "7fffffff" + "0000000a", True)


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    base, other = (prose(1200, seed).split("\n") for seed in (1, 2))
    texts = {
        shared: "\n".join(base[:shared] + other[shared:])
        for shared in (0, 30, 60, 90, 100)
    }
    similarity = fp.estimate_similarity(
        fp.fingerprint("text"), fp.fingerprint(lit(texts[100]))
    )
    actual = dict(documents(spark, texts).select("doc_id", similarity).collect())
    assert actual.pop(100) == 1
    assert actual == pytest.approx({shared: shared / 100 for shared in actual}, abs=0.2)


def test_preserves_edge_case_rows(spark):
    long_text = prose(200_000, 1)
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, long_text),
        (4, long_text + "\n."),
    ]
    docs = fp.fingerprint_documents(add_conflicting_columns(documents(spark, rows)))
    similarity_to_empty = fp.estimate_similarity(
        col("fingerprint"), fp.fingerprint(lit(""))
    )
    actual = records(docs.withColumn("to_nothing", similarity_to_empty))
    assert [row["to_nothing"] for row in actual] == [1, 1, 1, 1, 0, 0]
    assert actual[0]["fingerprint"] == [0] * fp.LANES and preserves_conflicting_columns(
        actual
    )
    assert actual[4]["fingerprint"] != actual[5]["fingerprint"]
    assert records(fp.fingerprint_documents(documents(spark, {}))) == []


def test_splice_matches_fingerprint_of_edited_text(spark):
    parts = [None, "", "a", " é😀 ", "\n", "a\r\nb\n\na"]
    rows = [*product(parts, repeat=4), ("line\n" * 3000 + "x" * 10**6, "y", "\n", "z")]
    edits = spark.createDataFrame(
        rows, "before string, old string, new string, after string"
    )
    original, expected = (
        fp.fingerprint(concat_ws("", "before", part, "after"))
        for part in ("old", "new")
    )
    updated = fp.splice_fingerprint(original, *map(col, edits.columns))
    assert edits.filter(updated == expected).count() == len(rows)
