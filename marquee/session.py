"""Session settings the jobs are designed for.

Jobs never create or stop a session; they take one. This helper applies the
settings they rely on to a builder (or lists them for a cluster's defaults).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, max_partition_mb: int = 256, als_blocks: int | None = None) -> dict[str, str]:
    """Settings for large inputs.

    * AQE re-plans at run time: it coalesces small shuffle partitions, turns a
      sort-merge join into a broadcast join when a side turns out small, and
      splits skewed partitions (a guest account holding a large share of the
      ratings) in sort-merge joins.
    * ``shuffle_partitions`` is the starting shuffle width; pick it so one
      partition of the largest shuffle stays around 100-200 MB (AQE merges
      smaller ones), e.g. several thousand for tens of terabytes.
    * File splits of ``max_partition_mb`` keep scan tasks sized for executor memory.
    * ``als_blocks`` is the number of user and of item blocks that factor models are fitted in,
      one task each. By default it follows the number of ratings.
    * Times are UTC; jobs that print times in text convert explicitly anyway.
    """
    width = {} if als_blocks is None else {"spark.marquee.als.blocks": str(als_blocks)}
    return width | {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
    }


def configure(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Apply :func:`recommended_conf` to a session builder."""
    for key, value in recommended_conf(**kwargs).items():
        builder = builder.config(key, value)
    return builder
