"""All versions of each movie's record on the topic, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import newest

RECORD = ["movie_title", "release_date", "genre", "IMDb_URL"]


def record_history(parsed_valid: DataFrame) -> DataFrame:
    """(movieId, valid_from, valid_to, record) from valid parsed messages.

    Equal records in a row are first reduced within each day of a movie, then over all days, so the
    messages of a blockbuster spread over many tasks and only its changes, and one row a day, meet in one.
    """
    pick = newest(["arrival", "partition", "offset"], RECORD).alias("w")
    at = parsed_valid.groupBy("movieId", "event_time").agg(pick)
    rows = at.select("movieId", "event_time", F.struct(*(F.col("w").getField(c).alias(c) for c in RECORD)).alias("record"))

    def changes(rows: DataFrame, *within) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("event_time")
        before = F.lag("record").over(order)  # null only before the first row, as a record itself never is
        return rows.withColumn("before", before).where(~F.col("record").eqNullSafe(F.col("before"))).drop("before")

    versions = changes(changes(rows, "movieId", F.floor(F.unix_micros("event_time") / 86_400_000_000)), "movieId")
    until = F.lead("event_time").over(Window.partitionBy("movieId").orderBy("event_time"))
    return versions.select("movieId", F.col("event_time").alias("valid_from"), until.alias("valid_to"), "record.*")
