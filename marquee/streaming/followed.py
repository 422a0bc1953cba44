"""Ratings that follow a lookup of their user or movie, as a join of two streams.

Both sides carry watermarks, so a row is remembered only as long as a partner can still come. Matches are
appended to a table that skips batches it has already; how many ratings followed a lookup is counted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.messages import valid_messages
from marquee.streaming.store import AppendTable, query_id

#: How late a message may reach the broker, or a lookup its log.
LATE = "7 days"

MATCHES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])


def matches_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, MATCHES)


def matches(lookups: DataFrame, messages: DataFrame, hours: int = 24) -> DataFrame:
    """Each pair of a lookup and a rating of its user or movie less than ``hours`` after it."""
    valid = valid_messages(messages)
    in_time = F.abs(F.unix_micros("arrival") - F.unix_micros("event_time")) <= 7 * 86_400_000_000
    # Days are part of the key, so that a movie everyone looks up and rates is not one group for all time.
    day = lambda time: F.floor(F.unix_micros(time) / 86_400_000_000)
    days = F.sequence(day(F.col("requested_at")), day(F.col("requested_at") + F.expr(f"interval {hours} hours")))
    keys = F.array(F.struct(F.lit("user").alias("route"), F.col("userId").alias("arg")), F.struct(F.lit("movie").alias("route"), F.col("movieId").alias("arg")))
    ratings = valid.where(in_time).withWatermark("event_time", LATE).select("userId", "movieId", "event_time", day(F.col("event_time")).alias("key_day"), F.inline(keys).alias("key_route", "key_arg"))
    asked = lookups.where("arg is not null and route in ('user', 'movie')").withWatermark("requested_at", LATE).select("*", F.explode(days).alias("day"))
    same = (F.col("route") == F.col("key_route")) & (F.col("arg") == F.col("key_arg")) & (F.col("day") == F.col("key_day"))
    after = (F.col("event_time") >= F.col("requested_at")) & (F.col("event_time") < F.col("requested_at") + F.expr(f"interval {hours} hours"))
    return asked.join(ratings, same & after).select(*MATCHES.fieldNames())


def run_matches(lookups: DataFrame, messages: DataFrame, table: AppendTable, checkpoint: str, hours: int = 24) -> None:
    """Read both streams to their end and add their :func:`matches`."""
    found = matches(lookups, messages, hours)
    table.create()

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        table.append(rows, batch_id, query_id(rows.sparkSession, checkpoint))

    found.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def followed(lookups: DataFrame, matches: DataFrame) -> DataFrame:
    """Each lookup of a user or movie with its number of following ratings and the time of the first; re-sent messages count once."""
    counts = matches.distinct().groupBy("request_id").agg(F.count("*").alias("ratings"), F.min("event_time").alias("first_rating_at"))
    asked = lookups.where("arg is not null and route in ('user', 'movie')").select("request_id", "route", "arg")
    return asked.join(counts, "request_id", "left").select("request_id", "route", "arg", F.coalesce("ratings", F.lit(0)).alias("ratings"), "first_rating_at")
