"""Imported exports and released data sets."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from marquee.operators import release
from marquee.plans.common import table
from marquee.plans.exchange import delimited_exports_import, publish_rating_dataset
from marquee.sources.exports import FILES, import_lines
from tests.conftest import data_dir


def test_lines(spark):
    """Lines made up for the test, damaged ones among them."""
    flags = "|".join("0" * 19)
    lines = {
        1: ("users", "7|n/a| F ||0123"),
        2: ("users", "x|30|F|artist|0123"),
        3: ("users", "7|30|F|artist"),
        4: ("movies", f'8|"A ""B"" | C\\"|1-Jan-2000||http://x|{flags}'),
        5: ("movies", f"8|A | C|1-Jan-2000||http://x|{flags}"),
        6: ("ratings", "7\t8\t99999999999\t5"),
        7: ("ratings", "7\t\t4\t5"),
        8: ("ratings", ""),
        9: ("other", "7|30|F|artist|0123"),
        10: ("movies", f"8|Caf\xe9||||{flags}"),
    }
    rows = spark.createDataFrame([(i, f, bytearray(t, "latin-1")) for i, (f, t) in lines.items()], "line_id long, file string, line binary")
    got = {r.line_id: r for r in import_lines(rows).collect()}
    assert {i: r.valid for i, r in got.items()} == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True, 7: False, 10: True}
    assert (got[1].userId, got[1].age, got[1].gender, got[1].occupation, got[1].zip) == (7, None, " F ", None, "0123")
    assert got[2].gender is None and got[4].movie_title == 'A "B" | C\\' and got[4].western == 0
    assert (got[6].rating, got[6].timestamp) == (None, 5) and got[10].movie_title == "Caf\xe9"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_import_agrees_with_csv_reader(spark, tmp_path, tables):
    folder = str(tmp_path)
    got = delimited_exports_import(spark, data_dir(tables), folder).collect()
    raw = [r for r in table(spark, data_dir(tables), "raw_exports").collect() if r.line]
    assert len(got) == len(raw)
    by_id = {(r.line_id, r.file): r for r in got}
    for r in raw:
        sep, schema, ids = FILES[r.file]
        fields = next(csv.reader([r.line.decode("latin-1")], delimiter=sep))
        mine = by_id[r.line_id, r.file]
        assert mine.valid == (len(fields) == len(schema) and all(fields[schema.names.index(i)].isdigit() for i in ids))
        if mine.valid:
            known = {n: v for n, v in zip(schema.names, fields) if n != "video_release_date" and v != "n/a"}
            assert {n: "" if mine[n] is None else str(mine[n]) for n in known} == known
    n = {name: spark.read.parquet(f"{folder}/{name}").count() for name in (*FILES, "quarantine")}
    assert n == {f: sum(r.valid and r.file == f for r in got) for f in FILES} | {"quarantine": sum(not r.valid for r in got)}


def test_released_rows_are_shuffled_without_a_sample(spark):
    rows = spark.range(2000).union(spark.range(5)).coalesce(1)
    mixed = release.shuffled(rows)
    assert "rangepartitioning" not in mixed._jdf.queryExecution().toString()
    got = [r.id for r in mixed.collect()]
    assert sorted(got) == sorted([*range(2000), *range(5)])
    assert sum(a < b for a, b in zip(got, got[1:])) < 1200  # about half of the neighbours ascend


def test_ratings_are_cleaned_once(spark, tmp_path, monkeypatch):
    """The numberings read what was stored, not the ratings file again."""
    seen, numbers = [], release.numbers
    monkeypatch.setattr(release, "numbers", lambda rows, *names: seen.extend(rows.inputFiles()) or numbers(rows, *names))
    publish_rating_dataset(spark, data_dir("sf0.001"), str(tmp_path))
    assert seen and not any("film_ratings" in f for f in seen)


def test_release(spark, tmp_path):
    folder = str(tmp_path)
    rows = publish_rating_dataset(spark, data_dir("sf0.001"), folder)
    for number, old in (("user_no", "userId"), ("item_no", "movieId")):
        pairs = sorted(tuple(r) for r in rows.select(number, old).distinct().collect())
        assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1)) and len({o for _, o in pairs}) == len(pairs)
    total = spark.read.json(f"{folder}/totals").first()
    assert (total.ratings, total.users, total.movies) == tuple(rows.agg(F.count("*"), F.max("user_no"), F.max("item_no")).first())
    written = spark.read.csv(f"{folder}/ratings", sep="\t", schema="user_no long, item_no long, rating int, timestamp long")
    mine = rows.select(written.columns)
    assert written.exceptAll(mine).isEmpty() and mine.exceptAll(written).isEmpty()
    assert spark.read.csv(f"{folder}/users", sep="|").count() == total.users
    films = table(spark, data_dir("sf0.001"), "films").join(rows.select("movieId", "item_no").distinct(), "movieId")
    titles = spark.read.csv(f"{folder}/movies", sep="|", escape='"').select(F.col("_c0").cast("long"), "_c1")
    assert sorted(map(tuple, titles.collect())) == sorted(map(tuple, films.select("item_no", "movie_title").collect()))
