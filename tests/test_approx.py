"""Approximate profiles stay inside their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import batch
from marquee.plans.common import table
from tests.conftest import data_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_raters(spark, data):
    folder = data_dir(data)
    r = table(spark, folder, "film_ratings")
    exact = r.groupBy("movieId").agg(F.count_distinct("userId").alias("x"))
    est = batch.approx_distinct_raters_per_movie(spark, folder)
    rows = exact.join(est, "movieId", "full").collect()
    assert all(row.x is not None and row.raters_est is not None for row in rows)
    err = [abs(row.raters_est - row.x) for row in rows]
    close = sum(e <= 0.1 * row.x + 1 for e, row in zip(err, rows))
    assert close >= 0.95 * len(rows)
    assert all(e <= 0.25 * row.x + 1 for e, row in zip(err, rows))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_totals(spark, data):
    folder = data_dir(data)
    r = table(spark, folder, "film_ratings")
    exact = r.agg(
        F.count_distinct("userId").alias("raters_est"),
        F.count_distinct("movieId").alias("items_est"),
        F.count_distinct("userId", "movieId").alias("pairs_est"),
        F.count("*").alias("rows"),
    ).first()
    est = batch.approx_dataset_totals(spark, folder).first()
    assert est.rows == exact.rows
    for c in ["raters_est", "items_est", "pairs_est"]:
        x = exact[c]
        assert abs(est[c] - x) <= (2 if x < 100 else 0.03 * x), c


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_popular(spark, data):
    folder = data_dir(data)
    r = table(spark, folder, "film_ratings")
    n = r.count()
    share = {row.movieId: row.c / n for row in r.groupBy("movieId").agg(F.count("*").alias("c")).collect()}
    got = {row.movieId: row.share_est for row in batch.approx_popular_movies(spark, folder).collect()}
    assert {m for m, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[m] >= 0.009 and abs(got[m] - share[m]) <= 0.001 for m in got)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles(spark, data):
    folder = data_dir(data)
    counts = sorted(
        row.n for row in table(spark, folder, "film_ratings").groupBy("userId").agg(F.count("*").alias("n")).collect()
    )
    users = len(counts)
    got = batch.approx_user_activity_quantiles(spark, folder).first()
    assert got.users == users and got.max_rows == counts[-1]
    for p, v in [(0.5, got.q50), (0.9, got.q90), (0.99, got.q99)]:
        below = sum(c < v for c in counts) / users
        at_most = sum(c <= v for c in counts) / users
        assert below <= p + 0.01 and at_most >= p - 0.01
