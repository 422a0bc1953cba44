"""Declared schemas and fixed vocabularies of the rating data."""

from __future__ import annotations

from pyspark.sql import types as T

# Genre names in the order every genre list is written (the message schema order:
# alphabetical, with "unknown" last).
GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western", "unknown",
]

# Genre flag columns of the movie file, in file order; flag j is genre id j.
FILM_FLAGS = [
    "unknown", "action", "adventure", "animation", "childrens", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "war", "western",
]

# Movie-file flag column -> genre name (same id j on both sides).
FLAG_GENRE = dict(zip(FILM_FLAGS, ["unknown"] + GENRES[:-1]))

VIEWERS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])

FILMS = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("imdb_url", T.StringType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in FILM_FLAGS]
)

FILM_RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

RATING_MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

TITLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("route", T.StringType()),
    T.StructField("arg", T.LongType()),
])

GENRE_NAMES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.IntegerType()),
])

RAW_EXPORTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.BinaryType()),
])

OCCUPATION_NAMES = T.StructType([T.StructField("name", T.StringType())])

TABLES = {
    "viewers": VIEWERS,
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "rating_messages": RATING_MESSAGES,
    "title_requests": TITLE_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
    "raw_exports": RAW_EXPORTS,
    "genre_names": GENRE_NAMES,
    "occupation_names": OCCUPATION_NAMES,
}

# The denormalised rating record: 28 fields, in output order.
RECORD_FIELDS = (
    ["movieId", "movie_title", "release_date", "imdb_url"]
    + FILM_FLAGS
    + ["userId", "rating", "timestamp", "age", "gender"]
)

RECORD = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("imdb_url", T.StringType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in FILM_FLAGS]
    + [
        T.StructField("userId", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)

# Wire schema of a rating message: 28 JSON fields as the producer writes them.
MESSAGE = T.StructType(
    [T.StructField(g, T.IntegerType()) for g in GENRES]
    + [
        T.StructField("IMDb_URL", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("movieId", T.IntegerType()),
        T.StructField("movie_title", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("userId", T.IntegerType()),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]
