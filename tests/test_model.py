"""ALS jobs checked against brute-force scoring of the saved factors.

The brute-force scorer joins every user factor with every item factor; that is
fine for the small test tables and is used only here, as the oracle.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import model as als
from marquee.plans.common import table

FOLDER = "sf0.001"


def _scores(users, items, u):
    return {m: float(users[u] @ f) for m, f in items.items()}


def _check_topk(rows, users, items, k, excluded=lambda u: set()):
    by_user = {}
    for r in rows:
        by_user.setdefault(r.userId, []).append(r)
    for u, recs in by_user.items():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        scores = {m: s for m, s in _scores(users, items, u).items() if m not in excluded(u)}
        assert len(recs) == min(k, len(scores))
        ids = [r.movieId for r in recs]
        assert len(set(ids)) == len(ids) and all(m in scores for m in ids)
        for a, b in zip(recs, recs[1:]):
            assert b.score <= a.score + 1e-4
        for r in recs:
            assert abs(r.score - scores[r.movieId]) <= 1e-4
        last = recs[-1].score
        assert all(s <= last + 1e-4 for m, s in scores.items() if m not in ids)
    return by_user


def test_low_rank_fixture_learns(spark):
    """Ratings made up from rank-2 factors are learned far better than user means.

    Scaling the product into 1..5 adds a constant, so the ratings have rank 3.
    """
    rng = np.random.default_rng(7)
    u = rng.normal(size=(40, 2))
    v = rng.normal(size=(30, 2))
    full = u @ v.T
    scaled = 1 + 4 * (full - full.min()) / (full.max() - full.min())
    rows = [(i, j, float(scaled[i, j])) for i in range(40) for j in range(30)]
    df = spark.createDataFrame(rows, "userId int, movieId int, rating double")
    train = df.where(F.pmod(F.xxhash64("userId", "movieId"), F.lit(5)) != 0)
    test = df.where(F.pmod(F.xxhash64("userId", "movieId"), F.lit(5)) == 0)
    model = als.AlsSettings(rank=3, max_iter=20, reg_param=0.01).estimator().fit(train)
    pred = model.transform(test)
    rmse = pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    means = train.groupBy("userId").agg(F.avg("rating").alias("prediction"))
    base = test.join(means, "userId").agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    assert rmse < 0.5 * base


def test_blocks_grow_slower_than_ratings(spark):
    """Every vector goes to each block that needs it; ten blocks serve up to 200 million ratings."""
    blocks = [als.AlsSettings().estimator(n).getNumItemBlocks() for n in (1_000, 40_000_000, 240_000_000)]
    assert blocks == [10, 10, 12]
