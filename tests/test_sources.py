"""Readers of the delimited exports and JSON record files, on made-up files."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from marquee import schemas
from marquee.sources import read_delimited, read_json_records

USERS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])


def _write(path: str, data: bytes) -> str:
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_pipe_file_latin1_quotes_and_zip_text(spark):
    folder = tempfile.mkdtemp(prefix="users-")
    # Made-up user rows; the second has a quoted field containing the separator.
    text = '1|24|M|technician|05201\n2|53|F|"q|x"|V3N4P\n3|33|F|caf\xe9 owner|\n'
    path = _write(os.path.join(folder, "u.user"), text.encode("latin-1"))
    rows = read_delimited(spark, path, USERS, sep="|").orderBy("userId").collect()
    assert [r.zip for r in rows] == ["05201", "V3N4P", None]
    assert rows[1].occupation == "q|x"
    assert rows[2].occupation == "café owner"


def test_tab_ratings(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    path = _write(os.path.join(folder, "u.data"), b"196\t242\t3\t881250949\n186\t302\t3\t891717742\n")
    rows = read_delimited(spark, path, schemas.FILM_RATINGS, sep="\t").collect()
    assert sorted((r.userId, r.movieId, r.rating, r.timestamp) for r in rows) == [
        (186, 302, 3, 891717742), (196, 242, 3, 881250949)
    ]


def test_json_array_one_line_and_pretty(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up records.
    records = [{"userId": 1, "movieId": 2, "rating": 5, "timestamp": 10}, {"userId": 3, "movieId": 4, "rating": None, "timestamp": 11}]
    one = _write(os.path.join(folder, "one.json"), json.dumps(records).encode())
    pretty_dir = os.path.join(folder, "pretty")
    os.makedirs(pretty_dir)
    pretty = _write(os.path.join(pretty_dir, "p.json"), json.dumps(records, indent=2).encode())
    got_one = read_json_records(spark, one, schemas.FILM_RATINGS).collect()
    got_pretty = read_json_records(spark, pretty, schemas.FILM_RATINGS, multiline=True).collect()
    want = sorted((r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in records)
    assert sorted(tuple(r) for r in got_one) == want
    assert sorted(tuple(r) for r in got_pretty) == want
