"""Pipeline that turns raw documents into packed training sequences.

python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import stages
from matinee.session import create_session
from matinee.sources.files import Location
from matinee.sources.scratch import create_scratch_folder

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("line_dedup", stages.cut_repeated_lines),
    ("near_dedup", stages.keep_one_per_class),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir` and return the packing stage's placements.

    Each stage writes to its own subfolder of `out`, or of a scratch folder if `out` is not set.
    If `out` is set, the token ids for training are also written to its `sequences` subfolder.
    """
    output_dir = Location(spark, out) if out else create_scratch_folder(spark, "corpus")
    placements_df = stages.run_stages(STAGES, sf_dir, output_dir)
    if out:
        cleaned_df = spark.read.parquet(str(output_dir / STAGES[-2][0]))
        stages.build_training_sequences(cleaned_df, placements_df).write.parquet(
            str(output_dir / "sequences")
        )
    return placements_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack documents."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the output of each stage")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.tables, arguments.out)
