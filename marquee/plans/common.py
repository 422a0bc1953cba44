"""Table access and output helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.operators.records import denormalise
from marquee.operators.triples import training_triples
from marquee.sources.tables import read_table
from marquee.workspace import run_dir

#: How JSON records are written. Their keys come again in every line, so gzip takes most of the size away;
#: a gzipped file is read by one task, hence the bound on its rows.
JSON_RECORDS = {"ignoreNullFields": "false", "compression": "gzip", "maxRecordsPerFile": "500000"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised 28-field rating records."""
    return denormalise(
        table(spark, data_dir, "film_ratings"),
        table(spark, data_dir, "viewers"),
        table(spark, data_dir, "films"),
    )


def triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (userId, movieId, rating) triples."""
    return training_triples(
        table(spark, data_dir, "film_ratings"),
        table(spark, data_dir, "viewers"),
        table(spark, data_dir, "films"),
    )


def write_parquet(df: DataFrame, spark: SparkSession, job: str, **opts) -> DataFrame:
    """Write ``df`` as a new Parquet table for ``job`` and return the table read back."""
    path = run_dir(spark, job)
    writer = df.write
    for k, v in opts.items():
        if k == "partitionBy":
            writer = writer.partitionBy(*v)
        else:
            writer = writer.option(k, v)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty table has no file to take it from


def write_json(df: DataFrame, spark: SparkSession, job: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as gzipped JSON lines (null fields written as null) and read it back typed."""
    path = run_dir(spark, job)
    df.write.options(**JSON_RECORDS).json(path)
    return spark.read.schema(schema).json(path)


def write_text(values: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write a ``value`` text column as lines and read it back."""
    path = run_dir(spark, job)
    values.write.text(path)
    return spark.read.text(path)
