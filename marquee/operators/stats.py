"""Totals and per-user / per-movie / per-genre / per-month rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import unix_day


def _valid_rating():
    r = F.col("rating")
    return F.when(r.between(1, 5), r)


def dataset_totals(viewers: DataFrame, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: users, items, ratings, raters, rated_items.

    Each figure is a scalar subquery over its own table, so the three scans run
    as independent aggregations without a join.
    """
    r = ratings.agg(
        F.count("*").alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.count_distinct("movieId").alias("rated_items"),
    )
    return r.select(
        viewers.select(F.count("*")).scalar().alias("users"),
        films.select(F.count("*")).scalar().alias("items"),
        "ratings",
        F.col("raters").cast("long").alias("raters"),
        F.col("rated_items").cast("long").alias("rated_items"),
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: ratings (rows), distinct_movies, mean_rating (of ratings in 1..5)."""
    return ratings.groupBy("userId").agg(
        F.count("*").alias("ratings"),
        F.count_distinct("movieId").cast("long").alias("distinct_movies"),
        F.avg(_valid_rating()).alias("mean_rating"),
    )


def movie_rating_stats(triples: DataFrame, films: DataFrame) -> DataFrame:
    """Per movie of the file: triples count (0 when none) and mean (null when none)."""
    per_movie = triples.groupBy("movieId").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    return films.select("movieId", "movie_title").join(per_movie, "movieId", "left").select(
        "movieId",
        "movie_title",
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
        "mean_rating",
    )


def movie_rating_histogram(triples: DataFrame) -> DataFrame:
    """Per rated movie: r1..r5, the number of triples with each rating value."""
    return triples.groupBy("movieId").agg(
        *[F.count_if(F.col("rating") == v).alias(f"r{v}") for v in range(1, 6)]
    )


def most_rated_movies(triples: DataFrame, films: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with most triples (ties: smaller movieId), ranked 1..k.

    Counting is a partial aggregation; the global top-k is a sort + limit, which
    Spark runs as TakeOrderedAndProject (k rows per task, then k overall).
    """
    counts = triples.groupBy("movieId").agg(F.count("*").alias("ratings"))
    top = counts.orderBy(F.desc("ratings"), F.asc("movieId")).limit(k)
    w = Window.orderBy(F.desc("ratings"), F.asc("movieId"))
    return top.join(films.select("movieId", "movie_title"), "movieId").select(
        F.row_number().over(w).alias("rank"), "movieId", "movie_title", "ratings"
    )


def top_rated_movies(
    triples: DataFrame, films: DataFrame, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """The k best mean ratings among movies with at least ``min_ratings`` triples."""
    stats = (
        triples.groupBy("movieId")
        .agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("ratings"))
        .where(F.col("ratings") >= min_ratings)
    )
    order = [F.desc("mean_rating"), F.desc("ratings"), F.asc("movieId")]
    top = stats.orderBy(*order).limit(k)
    return top.join(films.select("movieId", "movie_title"), "movieId").select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "movieId",
        "movie_title",
        "mean_rating",
        "ratings",
    )


def movie_genres(films: DataFrame, genre_names: DataFrame | None = None) -> DataFrame:
    """(movieId, genre) for every flag equal to 1; flag j is genre id j.

    Names come from the genre dictionary when given (a fixed 20-row table,
    broadcast), else from the built-in list.
    """
    stacked = films.select(
        "movieId",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(j).alias("id"), F.col(f).alias("flag"))
                    for j, f in enumerate(schemas.FILM_FLAGS)
                ]
            )
        ).alias("g"),
    ).where(F.col("g.flag") == 1)
    if genre_names is None:
        names = F.create_map(
            *[x for j, f in enumerate(schemas.FILM_FLAGS) for x in (F.lit(j), F.lit(schemas.FLAG_GENRE[f]))]
        )
        return stacked.select("movieId", names[F.col("g.id")].alias("genre"))
    dictionary = genre_names.where(F.col("id").isNotNull()).select(F.col("id"), F.col("name").alias("genre"))
    return stacked.select("movieId", F.col("g.id").alias("id")).join(dictionary, "id").select(
        "movieId", "genre"
    )


def genre_rating_summary(triples: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: triples of movies having it, and their mean rating.

    Movies are first reduced to (movieId, count, sum) so the genre fan-out
    multiplies one row per movie, not one row per rating.
    """
    per_movie = triples.groupBy("movieId").agg(
        F.count("*").alias("_n"), F.sum("rating").alias("_s")
    )
    return (
        per_movie.join(genres, "movieId")
        .groupBy("genre")
        .agg(F.sum("_n").alias("ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating"))
        .select("genre", F.col("ratings").cast("long"), "mean_rating")
    )


def user_genre_preferences(triples: DataFrame, genres: DataFrame) -> DataFrame:
    """Per (userId, genre): number of the user's triples on movies of that genre, mean."""
    return (
        triples.join(genres, "movieId")
        .groupBy("userId", "genre")
        .agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    )


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of rows with timestamp > 0: rows, distinct users, mean."""
    month = F.trunc(unix_day("timestamp"), "month")
    return (
        ratings.where(F.col("timestamp") > 0)
        .groupBy(month.alias("month"))
        .agg(
            F.count("*").alias("ratings"),
            F.count_distinct("userId").cast("long").alias("users"),
            F.avg(_valid_rating()).alias("mean_rating"),
        )
    )


def baseline_rmse(triples: DataFrame) -> DataFrame:
    """RMSE of the global-mean, per-user-mean and per-movie-mean predictors.

    Uses sum of squared deviations per group = sum(r²) - sum(r)²/n from per-group
    (n, sum, sum of squares); these are partial aggregates, so neither a join back
    to the triples nor a window over a heavy user is needed.
    """
    def sse(keys):
        g = triples.groupBy(*keys) if keys else triples.groupBy()
        parts = g.agg(
            F.count("*").alias("n"),
            F.sum("rating").cast("double").alias("s"),
            F.sum(F.col("rating") * F.col("rating")).cast("double").alias("q"),
        )
        return parts.agg(
            F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")).alias("sse"),
            F.sum("n").alias("n"),
        )

    total = sse([])
    user = sse(["userId"])
    item = sse(["movieId"])
    return total.select(
        F.sqrt(F.col("sse") / F.col("n")).alias("global_rmse"),
        F.sqrt(user.select(F.col("sse") / F.col("n")).scalar()).alias("user_rmse"),
        F.sqrt(item.select(F.col("sse") / F.col("n")).scalar()).alias("item_rmse"),
    )
