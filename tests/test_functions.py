"""Column functions on small made-up rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import json

from marquee.functions.columns import message_fields
from marquee import schemas
from marquee.functions.columns import (
    dmy_text,
    film_genres,
    is_blank,
    parse_dmy_date,
    utc_iso_text,
)
from marquee.operators.messages import parse_messages, quarantine


def test_release_dates(spark):
    rows = [
        ("4-Feb-1971", dt.date(1971, 2, 4)),
        ("04-FEB-1971", dt.date(1971, 2, 4)),
        ("4-feb-1971", dt.date(1971, 2, 4)),
        ("29-Feb-2000", dt.date(2000, 2, 29)),
        ("31-Feb-1994", None),
        ("1995-03-01", None),
        ("TBA", None),
        ("", None),
        ("   ", None),
        ("004-Feb-1971", None),
        ("4-Feb-19710", None),
        (" 4-Feb-1971", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select("want", parse_dmy_date("s").alias("got")).collect()
    assert all(r.want == r.got for r in got), got
    text = spark.createDataFrame([(dt.date(1971, 2, 4),), (None,)], "d date").select(dmy_text("d")).collect()
    assert [r[0] for r in text] == ["04-02-1971", None]


def _film(**flags):
    row = {f: 0 for f in schemas.FILM_FLAGS}
    row.update(flags)
    return row


def test_genre_lists(spark):
    cases = [
        (_film(), []),
        (_film(action=None, war=1), ["War"]),
        (_film(sci_fi=1, action=1, unknown=1), ["Action", "Sci-Fi", "unknown"]),
        (_film(childrens=1, film_noir=1, sci_fi=1), ["Children's", "Film-Noir", "Sci-Fi"]),
        ({f: None for f in schemas.FILM_FLAGS}, []),
    ]
    schema = ", ".join(f"{f} int" for f in schemas.FILM_FLAGS)
    df = spark.createDataFrame([tuple(c[0][f] for f in schemas.FILM_FLAGS) for c in cases], schema)
    got = [r[0] for r in df.select(film_genres()).collect()]
    assert got == [c[1] for c in cases]


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(881250949,), (0,), (None,)], "s long")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out[zone] = [r[0] for r in df.select(utc_iso_text("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert out["UTC"] == ["1997-12-04T15:55:49.000Z", "1970-01-01T00:00:00.000Z", None]
    assert out["America/New_York"] == out["UTC"] == out["Asia/Kolkata"]


def test_blank(spark):
    df = spark.createDataFrame([("",), ("  ",), (None,), ("a",), (" a ",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, True, True, False, False]


def _message(**fields):
    """A complete made-up rating message, with overrides."""
    body = {g: 0 for g in schemas.GENRES}
    body.update({
        "Drama": 1, "IMDb_URL": "http://example.invalid/m/1", "age": 30, "gender": "F",
        "movieId": 7, "movie_title": "Made Up Film (1997)", "rating": 4,
        "release_date": "4-Feb-1997", "timestamp": 881250949, "userId": 3,
    })
    body.update(fields)
    return json.dumps(body)


def test_message_typing(spark):
    # Made-up messages, including broken ones, for the parser.
    values = [
        _message(),
        _message(rating="5"),
        _message(rating=1.5),
        _message(Action=None, War=1, Drama=0),
        _message(extra="ignored"),
        "nope",
        "{}",
        '{"movieId": 5, "movie_ti',
        "<html>not json</html>",
        None,
    ]
    rows = [(i, 0, dt.datetime(2025, 1, 1), "movie-ratings", None if v is None else v.encode())
            for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, schemas.RATING_MESSAGES)
    parsed = {r.offset: r for r in parse_messages(msgs).collect()}
    assert parsed[0].valid and parsed[0].genre == ["Drama"] and parsed[0].rating == 4
    assert parsed[0].release_date == dt.date(1997, 2, 4)
    assert parsed[0].event_time == dt.datetime(1997, 12, 4, 15, 55, 49)
    assert parsed[1].rating is None and parsed[1].movieId == 7 and not parsed[1].valid
    assert parsed[2].rating is None and not parsed[2].valid
    assert parsed[3].genre == ["War"] and not parsed[3].valid
    assert parsed[4].valid
    for off in range(5, 10):
        assert parsed[off].userId is None and parsed[off].movie_title is None and not parsed[off].valid
    q = {r.offset: r for r in quarantine(msgs).collect()}
    assert sorted(q) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert q[1].missing == 1 and q[3].missing == 1
    assert q[5].raw == "nope" and q[5].missing == 28
    assert q[9].raw is None and q[9].missing == 28


def test_only_one_json_object_is_a_message(spark):
    """Made-up texts around one valid object."""
    good = '{"userId": 1, "timestamp": 5}'
    texts = [good, good + " xyz", good + good, f"{good},{good}", "{'userId': 1}", "[1]", "", None, '{"userId": 1, "timestamp": 1700000000000000}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.u, r.s) for r in df.select("i", message_fields("t").alias("m")).selectExpr("i", "m.userId u", "m.timestamp s").collect()}
    assert got == {0: (1, 5)} | {i: (None, None) for i in range(1, 8)} | {8: (1, None)}
