"""Rating histories and genre flags, on rows made up for the test."""

from __future__ import annotations

import json

from marquee import schemas
from marquee.operators.catalogue import genre_round_trip


def test_genre_round_trip(spark):
    def film(movie, **flags):
        return (movie, *(flags.get(f, 0) for f in schemas.FILM_FLAGS))

    columns = "movieId long, " + ", ".join(f"`{f}` int" for f in schemas.FILM_FLAGS)
    films = spark.createDataFrame([film(1, unknown=1, action=1), film(2, drama=None, war=2), film(3)], columns)
    got = {r.movieId: r for r in genre_round_trip(films).collect()}
    assert got[1].genre == ["Action", "unknown"] and got[1].flags == [1, 1] + [0] * 17 and got[1].agree
    assert got[2].genre == [] and got[2].differs == ["Drama", "War"] and not got[2].agree
    assert got[3].flags == [0] * 19 and got[3].agree
