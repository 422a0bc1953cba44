"""A self-contained release of the rating data, with users and movies numbered from 1."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.paging import number_rows


def numbers(rows: DataFrame, id_col: str, number: str) -> DataFrame:
    """(id, number): 1, 2, 3, ... for the distinct ids of ``rows``, in id order."""
    numbered = number_rows(rows.select(id_col).distinct(), [F.col(id_col)])
    return numbered.select(id_col, (F.col("position") + 1).alias(number))


def renumbered(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rating rows with their ``numbers`` ``user_no`` and ``item_no`` in front; repeats are kept."""
    return ratings.join(users, "userId").join(items, "movieId").select("user_no", "item_no", *ratings.columns)


def shuffled(rows: DataFrame) -> DataFrame:
    """The rows in random order, dealt to tasks at random: unlike a global sort, this needs no sample of them first."""
    return rows.withColumn("_at", F.rand()).repartition("_at").sortWithinPartitions("_at").drop("_at")


def renamed(table: DataFrame, numbered: DataFrame, id_col: str, number: str) -> DataFrame:
    """Rows of ``table`` in the release, one per id, with the number from ``numbered`` in place of the id."""
    kept = table.dropDuplicates([id_col]).join(numbered, id_col)
    return kept.select(number, *(c for c in table.columns if c != id_col))


def totals(released: DataFrame) -> DataFrame:
    """One row: users, movies and ratings of the release. Numbers have no gaps, so the last one counts."""
    return released.agg(
        F.coalesce(F.max("user_no"), F.lit(0)).alias("users"), F.coalesce(F.max("item_no"), F.lit(0)).alias("movies"), F.count("*").alias("ratings")
    )
