"""Rating messages from the topic: typing, validity, quarantine, lateness, de-duplication.

The same functions run on a batch read of the topic and on each micro-batch of
a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.columns import genre_list, message_fields, newest, parse_dmy_date, utc_iso_text

def typed_messages(messages: DataFrame) -> DataFrame:
    """Broker columns + the 28 typed fields (``m``) + ``missing`` (null fields) + ``valid``.

    ``from_json`` with the declared schema types each field; a mistyped field
    (``"4"``, ``3.5``) is null, a null or non-object value leaves all 28 null.
    """
    # The parse sits in a one-element explode: a filter on the typed fields
    # (such as ``valid``) cannot be pushed below a generator, so Catalyst never
    # substitutes ``from_json`` into each field reference and every message is
    # parsed exactly once.
    parsed = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("raw"),
        F.explode(F.array(message_fields("value"))).alias("m"),
    )
    nulls = sum(
        (F.when(F.col("m").getField(f).isNull(), 1).otherwise(0) for f in schemas.MESSAGE_FIELDS),
        F.lit(0),
    )
    return parsed.withColumn("missing", nulls.cast("int")).withColumn("valid", F.col("missing") == 0)


def _typed_columns() -> list:
    m = F.col("m")
    return [
        m.getField("userId").alias("userId"),
        m.getField("movieId").alias("movieId"),
        m.getField("rating").alias("rating"),
        F.timestamp_seconds(m.getField("timestamp")).alias("event_time"),
        m.getField("age").alias("age"),
        m.getField("gender").alias("gender"),
        m.getField("movie_title").alias("movie_title"),
        parse_dmy_date(m.getField("release_date")).alias("release_date"),
        m.getField("IMDb_URL").alias("IMDb_URL"),
    ]


def genres_of_message():
    """Genre list of a typed message struct ``m``; a null flag counts as 0."""
    return genre_list([(F.col("m").getField(g), g) for g in schemas.GENRES])


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, typed fields, genre list, event_time, valid."""
    t = typed_messages(messages)
    return t.select(
        "partition",
        "offset",
        *[c for c in _typed_columns()],
        genres_of_message().alias("genre"),
        "valid",
        "arrival",
        F.col("m").getField("timestamp").alias("unix_ts"),
        F.col("m").getField("release_date").alias("release_text"),
        "raw",
        "missing",
    )


PARSED_OUTPUT = [
    "partition", "offset", "userId", "movieId", "rating", "event_time", "age", "gender",
    "movie_title", "release_date", "IMDb_URL", "genre", "valid",
]


def valid_messages(messages: DataFrame) -> DataFrame:
    """Parsed rows of the messages whose 28 fields are all present."""
    return parse_messages(messages).where("valid")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages failing the completeness check, with raw text and number of missing fields."""
    return parse_messages(messages).where(~F.col("valid")).select(
        "partition", "offset", "arrival", "raw", "missing"
    )



def latest_per_key(
    parsed: DataFrame, key: str, fields: list[str], by_event_time: bool = True
) -> DataFrame:
    """The current row per key: newest event time (ties: later arrival, higher
    partition, higher offset), or with ``by_event_time=False`` simply the last arrival.

    The pick is a ``max`` over a struct, combined map-side, so a key with
    millions of messages is reduced inside each task before the shuffle. The
    ordering columns are kept (``_order``) so later batches can be merged by the
    same rule.
    """
    order = (["event_time"] if by_event_time else []) + ["arrival", "partition", "offset"]
    agg = parsed.groupBy(key).agg(newest(order, [f for f in fields if f != key]).alias("_w"))
    return agg.select(
        key,
        *[F.col("_w").getField(f).alias(f) for f in fields if f != key],
        F.struct(*[F.col("_w").getField(f"_o{i}").alias(c) for i, c in enumerate(order)]).alias("_order"),
    )


def late_message_counts(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: valid messages, late over 1 h, over 1 day, early, max delay (s)."""
    v = valid_messages(messages)
    delay_us = F.unix_micros("arrival") - F.col("unix_ts") * F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrival") / F.lit(86_400_000_000)).cast("int"))
    return (
        v.select(day.alias("day"), delay_us.alias("d"))
        .groupBy("day")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("d") > 3_600_000_000).alias("late_1h"),
            F.count_if(F.col("d") > 86_400_000_000).alias("late_1d"),
            F.count_if(F.col("d") < 0).alias("early"),
            F.max("d").alias("_max"),
        )
        .select(
            "day", "messages", "late_1h", "late_1d", "early",
            F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        )
    )


def dedupe_ratings(messages: DataFrame) -> DataFrame:
    """One row per rating event (userId, movieId, event time) from its earliest arrival,
    with ``copies``, the number of valid messages of the event."""
    v = valid_messages(messages)
    fields = ["rating", "age", "gender", "release_date", "movie_title", "genre"]
    first = F.min(
        F.struct(
            F.col("arrival").alias("_a"), F.col("partition").alias("_p"), F.col("offset").alias("_o"),
            *[F.col(f) for f in fields],
        )
    )
    return (
        v.groupBy("userId", "movieId", F.col("event_time").alias("timestamp"))
        .agg(first.alias("_f"), F.count("*").alias("copies"))
        .select(
            "userId", "movieId", F.col("_f.rating").alias("rating"), "timestamp",
            *[F.col("_f").getField(f).alias(f) for f in fields[1:]],
            "copies",
        )
    )


def movie_version_conflicts(messages: DataFrame) -> DataFrame:
    """Movies whose valid messages carry two or more (title, date text, link) versions,
    with the title of the earliest and of the latest message."""
    v = valid_messages(messages)
    ordered = F.struct("event_time", "arrival", "partition", "offset", "movie_title")
    # Earliest: smallest (event, arrival, partition, offset); latest: largest of the same.
    versions = v.groupBy("movieId", "movie_title", "release_text", "IMDb_URL").agg(
        F.min(ordered).alias("_lo"), F.max(ordered).alias("_hi")
    )
    return (
        versions.groupBy("movieId")
        .agg(F.count("*").alias("versions"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        .where(F.col("versions") >= 2)
        .select(
            "movieId", "versions",
            F.col("_lo.movie_title").alias("first_title"),
            F.col("_hi.movie_title").alias("last_title"),
        )
    )


def message_json(parsed_valid: DataFrame) -> DataFrame:
    """Valid messages as the JSON documents the search store received: event time as
    UTC ISO text, release date as yyyy-MM-dd, genre list, nulls written."""
    doc = F.struct(
        "userId", "movieId", "rating",
        utc_iso_text("unix_ts").alias("timestamp"),
        "age", "gender",
        F.date_format("release_date", "yyyy-MM-dd").alias("release_date"),
        "movie_title", "genre",
    )
    return parsed_valid.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def live_pairs(messages: DataFrame) -> DataFrame:
    """Valid messages reduced to one per (userId, movieId): the latest event (ties: later arrival)."""
    v = valid_messages(messages)
    pick = newest(["event_time", "arrival", "partition", "offset"], ["rating"])
    return v.groupBy("userId", "movieId").agg(pick.alias("_w")).select(
        "userId", "movieId", F.col("_w.rating").alias("rating")
    )


def live_ratings(messages: DataFrame) -> DataFrame:
    """Like :func:`live_pairs`, from messages with a rating of 1 to 5 only."""
    v = valid_messages(messages).where(F.col("rating").between(1, 5))
    pick = newest(["event_time", "arrival", "partition", "offset"], ["rating"])
    return v.groupBy("userId", "movieId").agg(pick.alias("_w")).select("userId", "movieId", F.col("_w.rating").alias("rating"))


def messages_per_user(messages: DataFrame) -> DataFrame:
    """Valid messages per userId, re-sends counted."""
    return valid_messages(messages).groupBy("userId").agg(F.count("*").alias("messages"))
