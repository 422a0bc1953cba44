"""The rating topic, read in batch or as a stream.

A broker source (``format="kafka"`` and its options) is used when the connector
is on the class path; otherwise the topic's stored form, Parquet files with the
broker columns (offset, partition, timestamp, topic, value), is read from a folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee import schemas


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file path becomes (its folder, a glob for the file name); a folder stays as it is.

    Asks the path's own store, since a folder in a shared store may be named like a file.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(where) and store.getFileStatus(where).isFile():
        return posixpath.dirname(path) or ".", posixpath.basename(path)
    return path, None


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored topic messages."""
    return spark.read.schema(schemas.RATING_MESSAGES).parquet(path)


def stream_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming read of the topic.

    With ``kafka_options`` (bootstrap servers, ``subscribe``, and for example
    ``maxOffsetsPerTrigger``) the broker is read directly; otherwise ``path`` names
    a folder or a single Parquet file of stored messages.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select("offset", "partition", "timestamp", "topic", "value")
    if path is None:
        raise ValueError("either path or kafka_options is required")
    return stream_files(spark, path, schemas.RATING_MESSAGES, max_files_per_trigger)


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files, or of a single one."""
    folder, glob = _split(spark, path)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
