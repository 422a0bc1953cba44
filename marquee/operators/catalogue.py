"""The movie catalogue: typed rows, date problems, shared titles, unrated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import film_genres, is_blank, parse_dmy_date


def clean_films(films: DataFrame) -> DataFrame:
    """Movie file -> movieId, movie_title, release_date (date), genre (list), imdb_url."""
    return films.select(
        "movieId",
        "movie_title",
        parse_dmy_date("release_date").alias("release_date"),
        film_genres().alias("genre"),
        "imdb_url",
    )


def unparsable_release_dates(films: DataFrame) -> DataFrame:
    """Movies whose release-date text is present but not a valid d-MMM-yyyy date."""
    return films.where(
        F.col("release_date").isNotNull() & parse_dmy_date("release_date").isNull()
    ).select("movieId", "release_date")


def duplicate_titles(films: DataFrame) -> DataFrame:
    """Trimmed titles held by two or more movies, with their count and smallest movieId."""
    return (
        films.where(~is_blank("movie_title"))
        .groupBy(F.trim("movie_title").alias("movie_title"))
        .agg(F.count("*").alias("movies"), F.min("movieId").alias("first_movie_id"))
        .where(F.col("movies") >= 2)
    )


def unrated_films(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies no rating row refers to (anti join on movieId)."""
    return films.join(ratings.select("movieId").distinct(), "movieId", "left_anti").select(
        "movieId", "movie_title"
    )


def genre_round_trip(films: DataFrame) -> DataFrame:
    """Per movie: its genre list, the 19 flags rebuilt from it, and the genres whose flag differs.

    A null flag differs, and so does any value other than 0 and 1.
    """
    listed = films.withColumn("genre", film_genres())
    rebuilt = {f: F.array_contains("genre", schemas.FLAG_GENRE[f]).cast("int") for f in schemas.FILM_FLAGS}
    differs = [F.when(~F.col(f).eqNullSafe(flag), F.lit(schemas.FLAG_GENRE[f])) for f, flag in rebuilt.items()]
    out = listed.select("movieId", "genre", F.array(*rebuilt.values()).alias("flags"), F.array_compact(F.array(*differs)).alias("differs"))
    return out.withColumn("agree", F.size("differs") == 0)
