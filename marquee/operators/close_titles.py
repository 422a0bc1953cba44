"""The movies whose titles come closest to a title that finds none.

A title at most ``LIMIT`` typing errors away from another still has one of ``LIMIT`` + 1 equal parts
unchanged, moved by as many places at most. So movie titles are cut into parts, and a requested title looks up
all its stretches that could be one. Only titles that share a part are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIMIT = 3


def trimmed(title: str | Column) -> Column:
    """Without outer blanks (spaces and tabs)."""
    return F.regexp_replace(title, r"^[ \t]+|[ \t]+\z", "")


def plain(title: str | Column) -> Column:
    """Lower case, no outer blanks, one space for each run of inner ones."""
    return F.regexp_replace(F.lower(trimmed(title)), r"[ \t]+", " ")


def _start(length: Column, part: Column) -> Column:
    """Where a part of a title of this length begins, from 0."""
    return F.floor(length * part / (LIMIT + 1)).cast("int")


def failed_titles(requests: DataFrame, films: DataFrame) -> DataFrame:
    """(title, requests, plain): distinct requested titles that no movie has."""
    asked = requests.select(trimmed("title").alias("title")).where("title != ''").groupBy("title").agg(F.count("*").alias("requests"))
    return asked.join(films.select(F.col("movie_title").alias("title")), "title", "left_anti").withColumn("plain", plain("title"))


def close_titles(requests: DataFrame, films: DataFrame, k: int = 3) -> DataFrame:
    """(title, rank, requests, movieId, movie_title, distance): up to ``k`` movies at most LIMIT errors away."""
    failed = failed_titles(requests, films)
    part, length = F.explode(F.sequence(F.lit(0), F.lit(LIMIT))), F.length("plain")

    # Films of equal plain titles are compared once.
    named = films.where("movie_title is not null").select("movieId", "movie_title", plain("movie_title").alias("other"))
    own = named.select(F.col("other").alias("plain")).distinct().select(F.col("plain").alias("other"), length.alias("length"), part.alias("part"))
    begin, end = _start(F.col("length"), F.col("part")), _start(F.col("length"), F.col("part") + 1)
    parts = own.select("other", "length", "part", F.substring("other", begin + 1, end - begin).alias("text"))

    asked = failed.select("plain").distinct()
    looks = asked.select("plain", F.explode(F.sequence(F.greatest(length - LIMIT, F.lit(0)), length + LIMIT)).alias("length"))
    looks = looks.select("plain", "length", part.alias("part"))
    moved = F.explode(F.sequence(F.greatest(begin - LIMIT, F.lit(0)), begin + LIMIT))
    looks = looks.select("plain", "length", "part", (end - begin).alias("size"), moved.alias("at"))
    looks = looks.where(F.col("at") + F.col("size") <= F.length("plain"))
    looks = looks.select("plain", "length", "part", F.substring("plain", F.col("at") + 1, F.col("size")).alias("text")).distinct()

    pairs = looks.join(parts, ["length", "part", "text"]).select("plain", "other").distinct()
    near = pairs.withColumn("distance", F.levenshtein("plain", "other", LIMIT)).where("distance >= 0")
    order = Window.partitionBy("plain").orderBy("distance", "movieId")
    ranked = near.join(named, "other").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return failed.join(ranked, "plain").select("title", "rank", "requests", "movieId", "movie_title", F.col("distance").cast("int").alias("distance"))
