"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from matinee.functions.binding import evaluate_once


def named_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing any with the same name."""
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    nested_df = df.withColumn(temp_name, evaluate_once(struct))
    fields = nested_df.schema[temp_name].dataType.names
    return nested_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so that its columns cannot collide with `extra_columns`."""
    columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten rows nested by `pack_rows` and add `results`, replacing columns of the same name."""
    columns = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    columns |= {name: col("results")[name] for name in results}
    columns_by_name = {
        name.lower(): column.alias(name) for name, column in columns.items()
    }
    return df.select("row", named_struct(**results).alias("results")).select(
        *columns_by_name.values()
    )


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large literal of SQL `data_type`, sent to the JVM as JSON and parsed there once."""
    return from_json(lit(json.dumps(value)), data_type)
