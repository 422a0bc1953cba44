"""Live per-movie rating count and mean over the topic (stateful streaming aggregation).

The running totals live in the streaming state store inside the query's
checkpoint; each micro-batch emits the movies whose totals changed (update
mode) and these rows replace the previous ones in a keyed table. A restart
resumes from the checkpointed state: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.messages import parse_messages
from marquee.streaming.store import UpsertTable, query_id

COUNTS = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("rating_sum", T.LongType()),
    T.StructField("mean_rating", T.DoubleType()),
    T.StructField("_order", T.StructType([T.StructField("batch", T.LongType())])),
])


def counts_table(spark: SparkSession, folder: str, buckets: int = 64) -> UpsertTable:
    return UpsertTable(spark, folder, COUNTS, "movieId", buckets)


def running_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per movieId the count and sum of valid ratings."""
    valid = parse_messages(stream).where("valid")
    return valid.groupBy("movieId").agg(
        F.count("*").alias("ratings"), F.sum("rating").cast("long").alias("rating_sum")
    )


def run_running_counts(stream: DataFrame, table: UpsertTable, checkpoint: str):
    """Run the live aggregation until the source is drained (available-now trigger).

    The totals live in the checkpoint, so a table goes with one checkpoint: another
    one would start counting at 0, and is refused.
    """
    table.create()

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        query = query_id(changed.sparkSession, checkpoint)
        if table.queries() - {query}:
            raise ValueError(f"{table.path} holds the totals of another checkpoint")
        rows = changed.select(
            "movieId", "ratings", "rating_sum",
            (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
            F.struct(F.lit(batch_id).cast("long").alias("batch")).alias("_order"),
        )
        table.upsert(rows, batch_id, query)

    query = (
        running_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
