"""Topic -> ratings (append), movies and users (keyed upsert), quarantine (append).

One streaming query reads and parses the topic once; each micro-batch is
persisted and written to the four targets from ``foreachBatch``. The query's
checkpoint keeps the source offsets, and every target keeps its own commit
log, so a batch run again after a failure or restart changes no target twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.messages import latest_per_key, parse_messages
from marquee.streaming.store import AppendTable, UpsertTable, query_id

RATINGS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("genre", T.ArrayType(T.StringType())),
])

EVENT_ORDER = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
ARRIVAL_ORDER = T.StructType(EVENT_ORDER.fields[1:])

MOVIE_FIELDS = [
    T.StructField("movieId", T.IntegerType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("genre", T.ArrayType(T.StringType())),
    T.StructField("IMDb_URL", T.StringType()),
]
USER_FIELDS = [
    T.StructField("userId", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
]

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("raw", T.StringType()),
    T.StructField("missing", T.IntegerType()),
])


def movies_schema(by_event_time: bool = True) -> T.StructType:
    order = EVENT_ORDER if by_event_time else ARRIVAL_ORDER
    return T.StructType(MOVIE_FIELDS + [T.StructField("_order", order)])


def users_schema() -> T.StructType:
    return T.StructType(USER_FIELDS + [T.StructField("_order", EVENT_ORDER)])


@dataclass
class IngestTargets:
    """The tables that the ingest job feeds; those left out are None."""

    ratings: AppendTable | None = None
    movies: UpsertTable | None = None
    users: UpsertTable | None = None
    quarantine: AppendTable | None = None
    movies_by_event_time: bool = True

    @classmethod
    def at(cls, spark: SparkSession, folder: str, movies_by_event_time: bool = True, buckets: int = 64):
        """All four tables below one folder."""
        return cls(
            ratings=AppendTable(spark, f"{folder}/ratings", RATINGS),
            movies=UpsertTable(spark, f"{folder}/movies", movies_schema(movies_by_event_time), "movieId", buckets),
            users=UpsertTable(spark, f"{folder}/users", users_schema(), "userId", buckets),
            quarantine=AppendTable(spark, f"{folder}/quarantine", QUARANTINE),
            movies_by_event_time=movies_by_event_time,
        )

    def create(self) -> None:
        for t in (self.ratings, self.movies, self.users, self.quarantine):
            if t:
                t.create()

    def write_batch(self, messages: DataFrame, batch_id: int, query: str = "") -> None:
        """Parse one micro-batch of ``query`` once and feed every target from it."""
        parsed = parse_messages(messages).persist()
        valid, bad = parsed.where("valid"), parsed.where(~F.col("valid"))
        ratings = valid.withColumn("timestamp", F.col("event_time")).select(*RATINGS.fieldNames())
        movies = latest_per_key(valid, "movieId", [f.name for f in MOVIE_FIELDS], by_event_time=self.movies_by_event_time)
        users = latest_per_key(valid, "userId", [f.name for f in USER_FIELDS])
        try:
            if self.ratings:
                self.ratings.append(ratings, batch_id, query)
            if self.movies:
                self.movies.upsert(movies, batch_id, query)
            if self.users:
                self.users.upsert(users, batch_id, query)
            if self.quarantine:
                self.quarantine.append(bad.select(*QUARANTINE.fieldNames()), batch_id, query)
        finally:
            parsed.unpersist()


def run_ingest(
    stream: DataFrame,
    targets: IngestTargets,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingest query; with ``available_now`` run until the source is drained."""
    targets.create()

    def each_batch(messages: DataFrame, batch_id: int) -> None:
        targets.write_batch(messages, batch_id, query_id(messages.sparkSession, checkpoint))

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def public_columns(df: DataFrame) -> DataFrame:
    """Drop bookkeeping columns (``_order``) from a target read."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])

