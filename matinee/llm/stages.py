"""Corpus pipeline stages that apply the operators to filter and transform documents.

Each stage takes a session, the documents and the directory of the other tables. Every stage except
packing preserves its input columns, including extra ones, and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from matinee.llm.columns import pack_rows, unpack_rows
from matinee.llm.corpus import configure_for_texts, read_table, resolve_tokenizer_path
from matinee.llm.line_dedup import remove_repeated_lines
from matinee.llm.near_dedup import drop_near_duplicates
from matinee.llm.packing import assemble_sequences, pack_pieces
from matinee.llm.quality import fit_quality_model, score_quality
from matinee.llm.secret_examples import generate_injected_findings
from matinee.llm.secret_scan import fit_secret_forest, scan_secrets
from matinee.llm.tokenizing import tokenize_into_chunks
from matinee.sources.files import Location
from matinee.sources.scratch import scratch_scope

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    scored_df = fit_and_score_quality(
        _pack_documents_with_text(docs), read_table(spark, data_dir, "labels")
    )
    return unpack_rows(scored_df.filter("kept"))


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result."""
    configure_for_texts(spark)
    deduplicated_df = remove_repeated_lines(_pack_documents_with_text(docs))
    is_emptied = (col("n_removed_lines") > 0) & ~col("text").rlike(r"\S")
    return _unpack_with_text(deduplicated_df.filter(~is_emptied), col("text"))


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and drop rows with a null id."""
    configure_for_texts(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask detected secrets. All documents are retained, and null text becomes an empty string."""
    configure_for_texts(spark)
    scanned_df = fit_and_scan_secrets(
        pack_rows(docs, text=col("text"), source=col("source"))
    )
    return _unpack_with_text(scanned_df, col("redacted_text"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, returning each chunk's checksum and sequence placement.

    A null or empty text yields one chunk containing only the end-of-document token. Rows with a
    null id are dropped. For duplicate ids, the row whose text sorts last is packed.
    """
    configure_for_texts(spark)
    chunks_df = tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Assemble the token ids of `docs` into sequences using placements from `pack_documents`."""
    chunks_df = tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return assemble_sequences(placements, chunks_df)


def run_stages(
    stages: Sequence[tuple[str, Stage]], data_dir: str, output_dir: Location
) -> DataFrame:
    """Run named stages on the documents in order, each reading the previous one's Parquet output.

    A stage's scratch tables are deleted as soon as its output is written under `output_dir`.
    """
    spark = output_dir.spark
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        with scratch_scope(spark):
            stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def fit_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model, trusting documents whose `quality` label is 1, and run `score_quality`.

    Fluent but `toxic` documents are treated as unlabelled: neither positive nor negative examples.
    """
    is_high_quality = col("quality") == 1
    trusted = when(~is_high_quality, False).when(
        ~col("toxic").eqNullSafe(1), is_high_quality
    )
    model = fit_quality_model(docs, labels.select("doc_id", trusted.alias("trusted")))
    return score_quality(docs, model)


def fit_and_scan_secrets(docs: DataFrame) -> DataFrame:
    """Fit a forest on findings injected into `docs`, then scan them using `source` as the path."""
    return scan_secrets(
        docs, fit_secret_forest(generate_injected_findings(docs)), "source"
    )


def _pack_documents_with_text(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, doc_id=col("doc_id"), text=col("text"))


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    length = F.length(text).cast(packed_df.schema["row"].dataType["n_chars"].dataType)
    return unpack_rows(packed_df, text=text, n_chars=length)
