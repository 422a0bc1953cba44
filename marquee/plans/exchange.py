"""Taking in other services' exports, and releasing the data to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import quality, release
from marquee.plans.common import table, write_parquet
from marquee.sources.exports import FIELDS, FILES, import_lines
from marquee.workspace import run_dir


def delimited_exports_import(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Import user, movie and ratings exports; returns what became of each line.

    Below ``folder`` (which must not hold them yet; a new one by default) stand the tables ``users``, ``movies`` and
    ``ratings`` with their declared types, and ``quarantine`` with the invalid lines as
    they came. Lines are parsed once, into ``lines``, from which the tables are taken.
    """
    folder = folder or run_dir(spark, "exports")
    parsed = import_lines(table(spark, data_dir, "raw_exports"))
    parsed.write.partitionBy("file", "valid").parquet(f"{folder}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{folder}/lines")
    for name, (_, schema, _) in FILES.items():
        own = lines.where((F.col("file") == name) & F.col("valid"))
        own.select([f for f in schema.names if f in FIELDS]).write.parquet(f"{folder}/{name}")
    lines.where(~F.col("valid")).select("line_id", "file", "line").write.parquet(f"{folder}/quarantine")
    return lines.select("line_id", "file", "valid", *FIELDS)


def publish_rating_dataset(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Release the ratings of active users with complete demographics, under new numbers.

    Below ``folder`` (which must not hold them yet; a new one by default) stand the headerless files ``ratings`` (tabs, in
    random order, without the old ids), ``users`` and ``movies`` (``|``), the ``totals`` as
    JSON, and ``numbered``, the rows returned, which link new numbers to old ids.
    """
    folder = folder or run_dir(spark, "release")
    viewers, films = table(spark, data_dir, "viewers"), table(spark, data_dir, "films")
    active = quality.active_user_ratings(table(spark, data_dir, "film_ratings"), viewers, films)
    active = write_parquet(active, spark, "active_user_ratings")  # read for each numbering and for the release
    users, items = release.numbers(active, "userId", "user_no"), release.numbers(active, "movieId", "item_no")
    rows = release.renumbered(active, users, items)
    rows.write.parquet(f"{folder}/numbered")
    released = spark.read.schema(rows.schema).parquet(f"{folder}/numbered")

    def write(df: DataFrame, name: str, sep: str) -> None:
        plain = {"sep": sep, "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        df.write.options(**plain).csv(f"{folder}/{name}")

    write(release.shuffled(released.select("user_no", "item_no", "rating", "timestamp")), "ratings", "\t")
    complete = viewers.join(quality.complete_users(viewers), "userId", "left_semi")
    write(release.renamed(complete, users, "userId", "user_no"), "users", "|")
    write(release.renamed(films, items, "movieId", "item_no"), "movies", "|")
    release.totals(released).write.json(f"{folder}/totals")
    return released
