"""Stable global numbering of records, pages, id lookups and request status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.workspace import shared_root

PAGE_SIZE = 10

# Record order of the paging service: all ascending, nulls first.
RECORD_ORDER = ["timestamp", "userId", "movieId", "rating"]


def number_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``position`` = 0, 1, 2, ... following ``order``, without a single-partition sort.

    The rows are range-partitioned and sorted within each partition; every row
    takes its partition id and index within the partition. The result is
    checkpointed to the shared checkpoint folder, which freezes that numbering
    and cuts the lineage. The per-partition row counts (one row per partition, a
    proven small size) give each partition its starting position, broadcast to
    all tasks.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)  # names the checkpoint folder
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        local.join(F.broadcast(starts), "_pid")
        .withColumn("position", (F.col("_start") + local_index).cast("long"))
        .drop("_pid", "_mid", "_start")
    )


def record_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in RECORD_ORDER]


def paginate(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every record with its page and position in the stable record order."""
    numbered = number_rows(records, record_order())
    return numbered.select(
        F.floor(F.col("position") / page_size).cast("long").alias("page"),
        "position",
        *schemas.RECORD_FIELDS,
    )


def requested_ids(lookup_requests: DataFrame, route: str) -> DataFrame:
    """Distinct non-null ``arg`` of the requests on one route, as ``id``."""
    return (
        lookup_requests.where((F.col("route") == route) & F.col("arg").isNotNull())
        .select(F.col("arg").alias("id"))
        .distinct()
    )


def records_of(records: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Records whose ``key`` is one of ``ids`` (semi join: repeats in ids count once)."""
    cols = records.columns
    return records.join(ids.withColumnRenamed("id", key), key, "left_semi").select(*cols)


def requested_pages(paged: DataFrame, lookup_requests: DataFrame) -> DataFrame:
    """Rows of the requested pages; negative or past-end pages match nothing."""
    pages = requested_ids(lookup_requests, "page").withColumnRenamed("id", "page")
    return paged.join(pages, "page", "left_semi").select(*paged.columns)


def page_count(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row: records and the number of pages (rounded up; 0 for no records)."""
    return records.agg(F.count("*").alias("records")).select(
        "records",
        (F.floor((F.col("records") + page_size - 1) / page_size)).cast("long").alias("pages"),
    )


def request_status(
    lookup_requests: DataFrame, records: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Per request: hits (records a user, movie or page request returns) and found.

    Only records of requested ids are counted (semi joins before the
    aggregation); page hits follow from the total record count alone.
    """
    user_hits = (
        records_of(records, requested_ids(lookup_requests, "user"), "userId")
        .groupBy("userId")
        .agg(F.count("*").alias("_uh"))
    )
    movie_hits = (
        records_of(records, requested_ids(lookup_requests, "movie"), "movieId")
        .groupBy("movieId")
        .agg(F.count("*").alias("_mh"))
    )
    total = records.select(F.count("*")).scalar()
    req = lookup_requests.select("request_id", "route", "arg")
    joined = req.join(
        user_hits, (F.col("route") == "user") & (F.col("arg") == F.col("userId")), "left"
    ).join(movie_hits, (F.col("route") == "movie") & (F.col("arg") == F.col("movieId")), "left")
    page_hits = F.when(
        # Comparing first keeps huge page numbers from overflowing in the product.
        (F.col("route") == "page") & (F.col("arg") >= 0) & (F.col("arg") <= total / page_size),
        F.least(F.lit(page_size), total - F.col("arg") * page_size),
    )
    hits = F.coalesce(F.col("_uh"), F.col("_mh"), page_hits, F.lit(0)).cast("long")
    return joined.select(
        "request_id", "route", "arg", hits.alias("hits"), (hits > 0).alias("found")
    )
