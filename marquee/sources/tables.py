"""The rating data as stored Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The declared schema fixes the types the jobs rely on (ids as bigint, dates
    as text); Parquet still prunes columns and pushes filters to the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
