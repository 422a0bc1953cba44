"""Headerless delimited exports and JSON record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "|",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Read a headerless delimited file with given column names and types.

    The exports are Latin-1; a separator inside double quotes stays part of the
    field. Rows that do not fit the schema keep nulls in the bad fields.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read JSON records: one object per line, or (``multiline``) whole-file arrays.

    A one-line top-level array also expands to one row per element.
    """
    return spark.read.schema(schema).option("multiLine", multiline).json(path)
