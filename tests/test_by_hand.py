"""Jobs on a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from marquee import schemas
from marquee.operators import messages, paging, quality, stats
from marquee.operators.triples import training_triples

RATINGS = "userId long, movieId long, rating int, timestamp long"
VIEWERS = "userId long, age int, gender string, occupation string, zip string"


def test_current_triples(spark):
    ratings = spark.createDataFrame(
        [
            (1, 10, 3, 100), (1, 10, 5, 200), (1, 10, 2, 150),  # the latest counts
            (1, 11, 2, 100), (1, 11, 4, 100),  # a tie: the higher rating
            (2, 10, 4, None), (2, 10, 1, -5),  # without a time it is the oldest
            (2, 11, 0, 100), (2, 11, None, 100), (2, 11, 6, 100),  # no valid rating
            (3, 10, 5, 100), (1, 12, 5, 100), (None, 10, 5, 100),  # unknown user or movie
        ],
        RATINGS,
    )
    users = spark.createDataFrame([(1,), (2,), (2,), (None,)], "userId long")
    movies = spark.createDataFrame([(10,), (11,)], "movieId long")
    got = sorted(tuple(r) for r in training_triples(ratings, users, movies).collect())
    assert got == [(1, 10, 5), (1, 11, 4), (2, 10, 1)]


def test_genre_summary(spark):
    triples = spark.createDataFrame([(1, 10, 5), (2, 10, 2), (1, 11, 4), (1, 12, 1)], "userId long, movieId long, rating int")
    genres = spark.createDataFrame([(10, "Drama"), (10, "War"), (11, "War")], "movieId long, genre string")
    got = {r.genre: (r.ratings, r.mean_rating) for r in stats.genre_rating_summary(triples, genres).collect()}
    assert got == {"Drama": (2, 3.5), "War": (3, 11 / 3)}


def test_active_users(spark):
    """User 1 rated two movies, 2 one movie twice, 3 has no postcode, 4 is aged 0."""
    rows = [(1, 10, 5, 1), (1, 11, 5, 1), (1, 11, 5, 1), (1, 10, 9, 1), (2, 10, 5, 1), (2, 10, 4, 2), (3, 10, 5, 1), (3, 11, 5, 1), (4, 10, 1, 1), (4, 11, 1, 1), (4, 99, 1, 1)]
    viewers = spark.createDataFrame([(1, 30, "F", "writer", "1"), (2, 30, "F", "writer", "1"), (3, 30, "F", "writer", " "), (4, 0, "M", "other", "2")], VIEWERS)
    movies = spark.createDataFrame([(10,), (11,)], "movieId long")
    got = quality.active_user_ratings(spark.createDataFrame(rows, RATINGS), viewers, movies, min_movies=2)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, 5, 1), (1, 11, 5, 1), (1, 11, 5, 1), (4, 10, 1, 1), (4, 11, 1, 1)]


def test_lookup_status(spark):
    """Thirteen records make two pages, the second of three records."""
    records = spark.createDataFrame([(1, 10)] * 12 + [(2, 11)], "userId long, movieId long")
    asked = {
        ("user", 1): 12, ("user", 3): 0, ("movie", 11): 1, ("movie", 1): 0, ("page", 0): 10, ("page", 1): 3,
        ("page", 2): 0, ("page", -1): 0, ("page", 10**18): 0, ("user", None): 0, ("other", 1): 0,
    }
    requests = spark.createDataFrame([(i, *k) for i, k in enumerate(asked)], "request_id long, route string, arg long")
    got = {(r.route, r.arg): (r.hits, r.found) for r in paging.request_status(requests, records).collect()}
    assert got == {k: (n, n > 0) for k, n in asked.items()}


def test_exported_message(spark):
    """One made-up message in the form it has on the topic, and the document made of it."""
    sent = dict.fromkeys(schemas.MESSAGE_FIELDS, 0) | {
        "userId": 7, "movieId": 10, "rating": 4, "timestamp": 880606923, "age": 31, "gender": "F",
        "movie_title": "Été \"1997\"", "release_date": "01-Jan-1997", "IMDb_URL": "http://x.example/1", "War": 1, "Comedy": 1,
    }
    now = datetime(2020, 1, 1, tzinfo=timezone.utc)
    bad = dict(sent, rating=None)
    rows = [{"offset": i, "partition": 0, "timestamp": now, "topic": "t", "value": bytearray(json.dumps(m).encode())} for i, m in enumerate((sent, bad))]
    topic = spark.createDataFrame([tuple(r[f] for f in schemas.RATING_MESSAGES.fieldNames()) for r in rows], schemas.RATING_MESSAGES)
    documents = [json.loads(r.value) for r in messages.message_json(messages.valid_messages(topic)).collect()]
    assert documents == [
        {
            "userId": 7, "movieId": 10, "rating": 4, "timestamp": "1997-11-27T05:02:03.000Z", "age": 31, "gender": "F",
            "release_date": "1997-01-01", "movie_title": "Été \"1997\"", "genre": ["Comedy", "War"],
        }
    ]
