"""Cheap approximate profiles of the ratings file for sizing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per movie, a HyperLogLog++ estimate of its distinct raters.

    Each partial aggregate is a fixed-size sketch (about 3 KB at rsd 0.02), so
    the shuffle carries sketches, not user ids.
    """
    return ratings.groupBy("movieId").agg(
        F.approx_count_distinct("userId", rsd).cast("long").alias("raters_est")
    )


def dataset_totals(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters, movies and (user, movie) pairs; exact row count.

    At rsd 0.01 each sketch has 2^14 registers (standard error about 0.8%);
    a pair enters the sketch as one 64-bit hash of (userId, movieId).
    """
    return ratings.agg(
        F.approx_count_distinct("userId", rsd).cast("long").alias("raters_est"),
        F.approx_count_distinct("movieId", rsd).cast("long").alias("items_est"),
        F.approx_count_distinct(F.xxhash64("userId", "movieId"), rsd).cast("long").alias("pairs_est"),
        F.count("*").alias("rows"),
    )


def popular_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all rows, with their share.

    Counts are combined map-side, so each task ships one row per movie it saw;
    the total is a scalar subquery. The shares reported are exact, well inside
    the tolerance the report needs.
    """
    total = ratings.select(F.count("*")).scalar()
    return (
        ratings.groupBy("movieId")
        .agg(F.count("*").alias("_n"))
        .select("movieId", (F.col("_n") / total).alias("share_est"))
        .where(F.col("share_est") >= min_share)
    )


def user_activity_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """q50/q90/q99 of rows per user (Greenwald-Khanna sketch), exact max and user count."""
    per_user = ratings.groupBy("userId").agg(F.count("*").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(q.alias("q"), F.max("n").alias("max_rows"), F.count("*").alias("users")).select(
        F.col("q")[0].cast("long").alias("q50"),
        F.col("q")[1].cast("long").alias("q90"),
        F.col("q")[2].cast("long").alias("q99"),
        "max_rows",
        "users",
    )
