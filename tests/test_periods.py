"""Histories, summaries, scheduled runs and joined streams against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest

from marquee.operators.audience import audience, monthly_summaries
from marquee.operators.close_titles import close_titles
from marquee.plans import batch
from marquee.plans.common import table
from marquee.streaming.followed import matches
from tests.conftest import data_dir


def test_audience_estimates_and_new_months(spark):
    folder, store = data_dir("sf0.01"), tempfile.mkdtemp(prefix="audience-")
    users: dict = {}
    for r in table(spark, folder, "film_ratings").where("timestamp > 0").select("userId", "timestamp").distinct().collect():
        day = dt.datetime.fromtimestamp(r.timestamp, dt.timezone.utc)
        users.setdefault(day.year * 12 + day.month - 1, set()).add(r.userId)
    got = {r.month.year * 12 + r.month.month - 1: r for r in batch.audience_by_period(spark, folder, store).collect()}
    assert set(got) == set(users)
    for month, row in got.items():
        for name, since in (("users_est", month), ("users_12m_est", month - 11), ("users_to_date_est", 0)):
            exact = len(set().union(*(u for m, u in users.items() if since <= m <= month)))
            assert abs(row[name] - exact) <= max(2, 0.03 * exact)
    assert batch.audience_by_period(spark, folder, store).count() == len(got)  # nothing new, nothing twice

    ratings = spark.createDataFrame([(1, 86400), (2, 86400 * 40), (3, 86400 * 500), (1, 86400 * 501), (4, 0), (5, None), (6, 10**17)], "userId long, timestamp long")
    first = monthly_summaries(ratings.where("userId = 1 and timestamp = 86400"))
    rows = audience(first.union(monthly_summaries(ratings, first))).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 1), (1, 2, 2), (2, 2, 3)]


def test_lookups_meet_only_ratings_of_their_days(spark):
    """The day is a key of the join, so a movie that is looked up and rated all year is no single group."""
    found = matches(*(table(spark, data_dir("sf0.001"), t) for t in ("lookup_requests", "rating_messages")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join \[route#\w+, arg#\w+, day#\w+\], \[key_route#\w+, (cast\()?key_arg.*?, key_day#\w+\]", plan), plan


def test_close_titles_by_hand(spark):
    films = spark.createDataFrame([(1, "Heat (1995)"), (2, "heat  (1995)"), (3, "Héat"), (4, None), (5, "Up"), (6, "It"), (7, "")], "movieId long, movie_title string")
    asked = spark.createDataFrame([(" HEAT (1995)\t",), ("Heat (1995)",), ("Haet (195)",), ("heat",), ("up",), ("  ",), (None,)], "title string")
    got = {(r.title, r.rank): (r.movieId, r.distance) for r in close_titles(asked, films).collect()}
    assert got[("HEAT (1995)", 1)] == (1, 0) and got[("HEAT (1995)", 2)] == (2, 0) and ("Heat (1995)", 1) not in got
    assert got[("Haet (195)", 1)] == (1, 3) and got[("heat", 1)] == (3, 1)
    assert [got[("up", k)] for k in (1, 2, 3)] == [(5, 0), (6, 2), (7, 2)]
