"""Read input tables from Parquet or CSV files and conform them to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from matinee import schemas
from matinee.errors import InputError, require_columns
from matinee.functions.csv import BYTE_ORDER_MARK
from matinee.functions.numbers import parse_decimal, parse_whole_part
from matinee.session import run_concurrently, configure, get_stream_batch_bytes
from matinee.sources.files import Location

# Tables whose values can contain line breaks. Spark reads each multiline CSV file in a single task.
_FREE_TEXT_TABLES = {"movies", "movie_metadata", "movie_tags", "ingest_requests"}

# Column names and types vary in vector tables, so their loaders resolve the schema.
_VECTOR_TABLES = {"movie_embeddings", "user_snapshots"}

NUMBER_PARSERS = {"bigint": parse_whole_part, "double": parse_decimal}


class Tables:
    """Reads tables stored in a folder as `<name>.parquet` or `<name>.csv` files or subfolders."""

    def __init__(self, spark: SparkSession, folder: str | Location) -> None:
        self.spark = configure(spark)
        self.folder = Location(spark, folder)

    def paths(self, *names: str) -> dict[str, str]:
        """Return the path of each table. Raise `InputError` listing any missing tables."""
        table_paths = {name: self._find(name) for name in names}
        if missing := [name for name, path in table_paths.items() if path is None]:
            raise InputError(f"{self.folder} lacks the tables: {', '.join(missing)}")
        return table_paths

    def read(self, name: str) -> DataFrame:
        path = self.paths(name)[name]
        if path.endswith(".csv"):
            df = read_csv(self.spark, path, multi_line=name in _FREE_TEXT_TABLES)
        else:
            df = self.spark.read.parquet(path)
        return df if name in _VECTOR_TABLES else conform_to_schema(df, name)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables concurrently, after checking that all of them exist."""
        return run_concurrently(
            self.spark, [partial(self.read, name) for name in self.paths(*names)]
        )

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly added files."""
        table_path = Location(self.spark, self.paths(name)[name])
        reader = create_stream_reader(self.spark).schema(schemas.get_table_ddl(name))
        # The file source requires a directory or a glob, so pass a single file as a glob pattern.
        source = (
            table_path
            if table_path.is_folder()
            else self.folder / f"{{{table_path.name}}}"
        )
        return reader.parquet(str(source))

    def _find(self, name: str) -> str | None:
        candidates = (
            self.folder / file for file in (f"{name}.parquet", *get_csv_names(name))
        )
        return next((str(path) for path in candidates if path.exists()), None)


def get_csv_names(table: str) -> tuple[str, str]:
    """Return a table's possible CSV names. The publishers omit `movie_` for links and tags."""
    return f"{table}.csv", f"{table.removeprefix('movie_')}.csv"


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that splits a backlog into bounded micro-batches, limiting rework on restart.

    `maxFileAge` is raised because by default Spark skips files more than a week older than the
    newest one, such as files moved into the folder.
    """
    batch_bytes = get_stream_batch_bytes(spark)
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Recursively read the Parquet files at `path` and check that `required_columns` are present."""
    if not Location(spark, path).exists():
        raise InputError(f"{path} does not exist")
    df = spark.read.parquet(path, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    require_columns(df, required_columns, path)
    return df


def create_parquet_writer(df: DataFrame, rows_per_file: int = 0) -> DataFrameWriter:
    """Create a zstd Parquet writer with at most `rows_per_file` rows per file (0 for no limit)."""
    # Disable dictionary encoding for vector elements, where it takes a third of the write time.
    encoding_options = {
        f"parquet.enable.dictionary#{name}.list.element": False
        for name, dtype in df.dtypes
        if dtype in ("array<double>", "array<float>")
    }
    # Use larger pages for vector pairs: vectors repeat, and repeats only compress within a page.
    page_options = (
        {"parquet.page.size": 2**23}
        if len(encoding_options) > 1 and rows_per_file
        else {}
    )
    return df.write.format("parquet").options(
        compression="zstd",
        maxRecordsPerFile=rows_per_file,
        **encoding_options,
        **page_options,
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV files as string columns. All files must have the same header."""
    return spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` and cast them to their declared types.

    Name matching ignores case, surrounding whitespace and underscores, so `movieId` matches
    `movie_id`. Values that cannot be cast become null. Raises an error listing any missing columns.
    """
    source_columns = {
        normalize_header(name): (name, dtype) for name, dtype in reversed(df.dtypes)
    }
    aliases = schemas.HEADER_ALIASES.get(table, {})
    target_schema = schemas.TABLES[table]
    if df.dtypes == list(target_schema.items()):
        return df
    columns = []
    for name, dtype in target_schema.items():
        if source := source_columns.get(normalize_header(name)) or source_columns.get(
            aliases.get(name)
        ):
            columns.append(_cast_column(*source, dtype).alias(name))
        elif name in schemas.OPTIONAL_COLUMNS.get(table, ()):
            columns.append(lit(None).cast(dtype).alias(name))
    conformed_df = df.select(columns)
    require_columns(conformed_df, target_schema, table)
    return conformed_df


def normalize_header(name: str) -> str:
    return name.lstrip(BYTE_ORDER_MARK).strip().lower().replace("_", "")


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = col(f"`{name}`")
    if source_type == target_type:
        return column
    if source_type == "string" and target_type in NUMBER_PARSERS:
        return NUMBER_PARSERS[target_type](column)
    return column.try_cast(target_type)
