"""Job that loads the large CSV files in the raw folder into typed input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from matinee import schemas
from matinee.operators.ratings import rating_validation_status
from matinee.plans.deliveries import KEPT, QUARANTINE
from matinee.plans.workspace import Workspace
from matinee.session import run_concurrently
from matinee.settings import RatingSettings
from matinee.sources.datasets import DatasetVersion
from matinee.sources.files import Location
from matinee.sources.raw_folder import (
    find_raw_files,
    read_raw_table,
    verify_published_checksums,
)
from matinee.sources.tables import Tables


class LoadedTables(Tables):
    """Reader for the five tables of a raw load, used as input to the catalog and profile jobs."""

    def __init__(self, version: DatasetVersion) -> None:
        super().__init__(version.spark, version.folder)
        self._outputs = version.entry["outputs"]

    def _find(self, name: str) -> str | None:
        return (
            str(self.folder / self._outputs[name])
            if name in schemas.RAW_FILE_SCHEMAS
            else None
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.get_table_ddl(name)).parquet(
            self.paths(name)[name]
        )


def load_raw_folder(
    folder: Location, workspace: Workspace, settings: RatingSettings = RatingSettings()
) -> DatasetVersion:
    """Publish each table's valid records under its name and the rest to its quarantine table.

    Ratings are validated with the same rules as delivered ratings, and any record with an unclosed
    quote is quarantined. Quarantined rows include the raw `record` text so they can be repaired.
    Nothing is written unless all files exist, match their checksums and have the required columns.
    """
    files = find_raw_files(folder)
    verified_files = verify_published_checksums(folder)
    raw_dfs = run_concurrently(
        workspace.spark,
        [partial(read_raw_table, path, table) for table, path in files.items()],
    )
    draft = workspace.raw_tables.draft()

    def validate_and_write(table: str, df: DataFrame) -> None:
        status = rating_validation_status(settings) if table == "ratings" else lit(KEPT)
        validated_df = df.withColumn(
            "verdict", when(col("is_closed"), status).otherwise("unclosed_quote")
        )
        validated_df = validated_df.withColumn(
            "record", when(col("verdict") != KEPT, col("record"))
        )
        destination = when(col("verdict") == KEPT, KEPT).otherwise(QUARANTINE)
        outputs = {KEPT: table, QUARANTINE: quarantine_table_name(table)}
        draft.write_by(
            validated_df.drop("is_closed").withColumn("to", destination),
            "to",
            outputs,
            0,
            table,
        )

    run_concurrently(
        workspace.spark,
        [partial(validate_and_write, *pair) for pair in zip(files, raw_dfs)],
    )
    counts = {name: output["rows"] for name, output in draft.outputs.items()}
    parameters = {"ratings": settings, "verified_files": verified_files}
    return draft.commit(
        files, parameters, counts, row_count=sum(counts[table] for table in files)
    )


def quarantine_table_name(table: str) -> str:
    return f"{table}_{QUARANTINE}"
