"""Queries that run each operator on its full input table in `data_dir` with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from matinee.llm import byte_bpe, warc
from matinee.llm.collocations import mine_collocations
from matinee.llm.corpus import read_table, resolve_tokenizer_path
from matinee.llm.decontamination import find_contamination
from matinee.llm.html_extraction import extract_articles
from matinee.llm.license_scan import scan_licenses
from matinee.llm.line_dedup import remove_repeated_lines
from matinee.llm.near_dedup import find_duplicate_clusters
from matinee.llm.quality import COUNT_COLUMNS
from matinee.llm.stages import (
    fit_and_score_quality,
    pack_documents,
    fit_and_scan_secrets,
)
from matinee.sources.scratch import create_scratch_folder

BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make them seekable, and read back the record metadata."""
    scratch_dir = create_scratch_folder(spark, "archives")
    streams = warc.write_pages(
        read_table(spark, data_dir, "pages"), scratch_dir / "streams"
    )
    warc.validate_record_counts(
        streams, warc.normalize_archives(streams, scratch_dir / "seekable")
    )
    return warc.read_records(warc.read_index(spark, scratch_dir / "seekable")).select(
        warc.page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = fit_and_score_quality(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the ids and bytes."""
    ranks = byte_bpe.load_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded = byte_bpe.encode_texts(_read_texts(spark, data_dir), ranks).drop("text")
    return byte_bpe.decode_tokens(encoded, ranks).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return fit_and_scan_secrets(docs).select(
        "doc_id", "n_secrets", "findings", "redacted_text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_duplicate_clusters(_read_texts(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).drop("html")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(spark, _read_texts(spark, data_dir), data_dir)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams and summarize the matched items."""
    overlaps = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_collocations(read_table(spark, data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
