"""Training triples: one current rating per (user, movie), splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Share of triples held out for testing, in 1/10000 units of the hash space.
_BUCKETS = 10000


def timed_triples(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """Rows with rating 1..5 and a known user and movie, reduced per (userId, movieId)
    to the latest timestamp and its rating (null timestamps oldest; ties: higher rating).

    The latest row is found with one number per row, ``timestamp * 10 + rating``
    as an exact 38-digit decimal (ratings are 1..5, so the timestamp decides
    first and the rating breaks ties). ``max`` over it is a hash aggregate that
    Spark combines map-side; pairs whose timestamps are all null take their
    highest rating.

    Pairs are reduced before users and movies are looked up, so the shuffle is on
    both keys and one user with a large share of all ratings spreads over all tasks.
    """
    key = F.col("timestamp").cast("decimal(38,0)") * F.lit(10) + F.col("rating")
    latest = F.when(F.col("_k").isNull(), F.col("_r")).otherwise(F.pmod(F.col("_k"), F.lit(10)).cast("int"))
    time = F.floor((F.col("_k") - latest) / F.lit(10)).cast("long")
    current = (
        ratings.where(F.col("rating").between(1, 5))
        .groupBy("userId", "movieId")
        .agg(F.max(key).alias("_k"), F.max("rating").alias("_r"))
        .select("userId", "movieId", latest.alias("rating"), time.alias("timestamp"))
    )
    known = current.join(viewers.select("userId"), "userId", "left_semi").join(films.select("movieId"), "movieId", "left_semi")
    return known.select("userId", "movieId", "rating", "timestamp")


def training_triples(ratings: DataFrame, viewers: DataFrame, films: DataFrame) -> DataFrame:
    """The (userId, movieId, rating) of :func:`timed_triples`."""
    return timed_triples(ratings, viewers, films).select("userId", "movieId", "rating")


def hash_bucket(seed: int, *cols: str) -> F.Column:
    """A number in 0..9999 that depends only on the key columns and the seed, so a
    split is the same whatever the partitioning or row order."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(_BUCKETS))


def split_parts(triples: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``part`` = 'train' or 'test' by a seeded hash of (userId, movieId)."""
    cut = int(round(test_share * _BUCKETS))
    return triples.withColumn(
        "part",
        F.when(hash_bucket(seed, "userId", "movieId") < cut, "test").otherwise("train"),
    )


def add_folds(triples: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..folds-1 by a seeded hash of (userId, movieId)."""
    return triples.withColumn(
        "fold",
        F.pmod(F.xxhash64("userId", "movieId", F.lit(seed + 7919)), F.lit(folds)).cast("int"),
    )
