"""Data-quality checks of the user file and the ratings file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import is_blank

DEMOGRAPHICS = ["age", "gender", "occupation", "zip"]


def check_ratings(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Every rating row with ``reason``: the first rule it breaks, or null when it passes.

    Rules in order: bad_rating (null or outside 1..5), bad_timestamp (null or not
    above 0), unknown_user, unknown_movie. The id checks are left joins against
    the unique id columns of the user and movie files.
    """
    users = viewers.select("userId", F.lit(True).alias("_user"))
    movies = films.select("movieId", F.lit(True).alias("_movie"))
    joined = ratings.join(users, "userId", "left").join(movies, "movieId", "left")
    reason = (
        F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "bad_rating")
        .when(F.col("timestamp").isNull() | (F.col("timestamp") <= 0), "bad_timestamp")
        .when(F.col("_user").isNull(), "unknown_user")
        .when(F.col("_movie").isNull(), "unknown_movie")
    )
    return joined.select("userId", "movieId", "rating", "timestamp", reason.alias("reason"))


def duplicate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(userId, movieId) pairs with two or more rows: rows, versions, distinct_ratings.

    Two aggregation levels, both combined map-side: first per
    (user, movie, rating, timestamp) version, then per pair, so a pair repeated
    millions of times (the guest account) never lands whole in one task.
    """
    versions = ratings.groupBy("userId", "movieId", "rating", "timestamp").agg(
        F.count("*").alias("_n")
    )
    return (
        versions.groupBy("userId", "movieId")
        .agg(
            F.sum("_n").alias("rows"),
            F.count("*").alias("versions"),
            F.count_distinct("rating").alias("distinct_ratings"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "userId",
            "movieId",
            F.col("rows").cast("long"),
            F.col("versions").cast("long"),
            F.col("distinct_ratings").cast("long"),
        )
    )


def incomplete_demographics(viewers: DataFrame) -> DataFrame:
    """Users lacking any of age, gender, occupation, zip, with the missing names in order."""
    missing = [
        F.when(F.col("age").isNull(), F.lit("age")),
        F.when(is_blank("gender"), F.lit("gender")),
        F.when(is_blank("occupation"), F.lit("occupation")),
        F.when(is_blank("zip"), F.lit("zip")),
    ]
    listed = F.filter(F.array(*missing), lambda x: x.isNotNull())
    return viewers.select("userId", listed.alias("missing")).where(F.size("missing") > 0)


def unknown_occupations(viewers: DataFrame, occupation_names: DataFrame) -> DataFrame:
    """Users whose occupation matches no dictionary name exactly (case and blanks count)."""
    names = occupation_names.select(F.col("name").alias("occupation"))
    return (
        viewers.where(F.col("occupation").isNotNull())
        .join(names, "occupation", "left_anti")
        .select("userId", "occupation")
    )


def complete_users(viewers: DataFrame) -> DataFrame:
    """Users whose four demographic fields are all present (text not blank; age 0 counts)."""
    cond = F.col("age").isNotNull()
    for c in ["gender", "occupation", "zip"]:
        cond = cond & ~is_blank(c)
    return viewers.where(cond).select("userId")


def active_user_ratings(
    ratings: DataFrame, viewers: DataFrame, films: DataFrame, min_movies: int = 20
) -> DataFrame:
    """Rating rows (1..5, known movie) of users with complete demographics who rated
    at least ``min_movies`` distinct movies; repeats kept."""
    good = ratings.where(F.col("rating").between(1, 5)).join(
        films.select("movieId"), "movieId", "left_semi"
    )
    active = (
        good.groupBy("userId")
        .agg(F.count_distinct("movieId").alias("_movies"))
        .where(F.col("_movies") >= min_movies)
        .join(complete_users(viewers), "userId", "left_semi")
        .select("userId")
    )
    return good.join(active, "userId", "left_semi").select(
        "userId", "movieId", "rating", "timestamp"
    )
