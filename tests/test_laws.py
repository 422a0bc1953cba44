"""Laws of the jobs that have no single right output: round trips, ranks, splits."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.paging import number_rows
from marquee.operators.triples import split_parts
from marquee.plans import batch
from marquee.plans.common import records, table, triples
from tests.conftest import data_dir


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_replay_job_round_trip(spark):
    folder = data_dir("sf0.001")
    out = batch.replay_records_as_messages(spark, folder)
    back = out.select(F.from_json("value", schemas.RECORD).alias("r")).select("r.*")
    assert _multiset(back, schemas.RECORD_FIELDS) == _multiset(records(spark, folder), schemas.RECORD_FIELDS)


def test_etl_and_validation_leave_named_results(spark):
    folder, work = data_dir("odd"), tempfile.mkdtemp(prefix="named-")
    batch.etl_denormalised_ratings(spark, folder, f"{work}/etl")
    assert _multiset(spark.read.json(f"{work}/etl/null_counts"), ["column", "nulls"]) == _multiset(batch.etl_null_profile(spark, folder), ["column", "nulls"])
    failing = batch.validate_ratings_file(spark, folder, f"{work}/checked")
    columns = ["userId", "movieId", "rating", "timestamp"]
    clean = spark.read.parquet(f"{work}/checked/clean_ratings")
    assert clean.columns == columns
    assert _multiset(clean, columns) + _multiset(failing, columns) == _multiset(table(spark, folder, "film_ratings"), columns)


def _stored(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def test_shuffle_ranks(spark):
    folder = data_dir("odd")
    out = batch.shuffle_records(spark, folder)
    ranks = [r.shuffle_rank for r in out.select("shuffle_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert _multiset(out, schemas.RECORD_FIELDS) == _multiset(records(spark, folder), schemas.RECORD_FIELDS)
    # Same seed, other row order, files and number of partitions: same rank for each record.
    dealt = tempfile.mkdtemp(prefix="dealt-anew-")
    for name in ("film_ratings", "viewers", "films"):
        table(spark, folder, name).orderBy(F.rand(7)).repartition(5).write.parquet(f"{dealt}/{name}.parquet")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = batch.shuffle_records(spark, dealt)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert _multiset(again, schemas.RECORD_FIELDS + ["shuffle_rank"]) == _multiset(
        out, schemas.RECORD_FIELDS + ["shuffle_rank"]
    )
    # Not the input order: ranks of consecutive file rows are not consecutive.
    first = out.orderBy("shuffle_rank").limit(20).select("userId").collect()
    assert len({r.userId for r in first}) > 3


def test_number_rows_small(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(25)], "a int, b int").repartition(5)
    out = number_rows(df, [F.col("a"), F.col("b")], partitions=4).collect()
    assert sorted(r.position for r in out) == list(range(25))
    by_pos = sorted(out, key=lambda r: r.position)
    assert [(r.a, r.b) for r in by_pos] == sorted((r.a, r.b) for r in out)
    pages = Counter(p // 10 for p in range(25))
    assert pages == {0: 10, 1: 10, 2: 5}


def test_split_is_repeatable_and_sized(spark):
    folder = data_dir("sf0.01")
    t = triples(spark, folder)
    a = split_parts(t, 0.2, 42)
    b = split_parts(t.repartition(13, "rating").orderBy(F.rand(3)), 0.2, 42)
    assert _multiset(a, ["userId", "movieId", "part"]) == _multiset(b, ["userId", "movieId", "part"])
    n = t.count()
    test_n = a.where("part = 'test'").count()
    assert abs(test_n / n - 0.2) <= 0.005 + 3 * (0.16 / n) ** 0.5
    out = batch.split_train_test(spark, folder)
    assert out.count() == n and out.select("userId", "movieId").distinct().count() == n
