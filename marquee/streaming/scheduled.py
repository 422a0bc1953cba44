"""Ingest in scheduled runs: each takes the messages that came since the last one, and reports what it added.

A run reads the topic as a stream between two times of arrival and fills the same tables as
an ingest that never stops. It has a checkpoint of its own and notes the tables' sizes before it starts, so
a run that broke off goes on where it was and still reports all it added. The log of runs says where the next one begins.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.streaming.ingest import IngestTargets, run_ingest
from marquee.streaming.store import AppendTable, Files

COUNTS = ("ratings", "rejected", "new_movies", "new_users")
RUNS = T.StructType([T.StructField(c, T.LongType()) for c in ("since", "until", "messages", *COUNTS)])


def runs_table(spark: SparkSession, folder: str) -> AppendTable:
    """The log: times of arrival in unix seconds (``since`` is null for the first run), and what each run added."""
    return AppendTable(spark, f"{folder}/runs", RUNS)


def _sizes(targets: IngestTargets) -> list[int]:
    """Rows of the tables in the order of COUNTS. Movies and users have one row per id ever seen, so growth means new ids."""
    return [t.read().count() for t in (targets.ratings, targets.quarantine, targets.movies, targets.users)]


def ingest_until(spark: SparkSession, topic: DataFrame, folder: str, until: int) -> None:
    """One run: the messages of the stream ``topic`` that arrived before ``until`` (unix seconds) and after the last run.

    Without new messages it changes nothing and leaves no entry in the log.
    """
    targets, runs, files = IngestTargets.at(spark, f"{folder}/tables"), runs_table(spark, folder), Files(spark)
    targets.create()
    runs.create()
    since = runs.read().agg(F.max("until")).first()[0]
    if since is not None and since >= until:
        return
    started = f"{folder}/started/{since}-{until}"
    if not files.exists(started):
        files.write_text(started, json.dumps(_sizes(targets)))
    own = F.col("timestamp") < F.timestamp_seconds(F.lit(until))
    if since is not None:
        own &= F.col("timestamp") >= F.timestamp_seconds(F.lit(since))
    run_ingest(topic.where(own), targets, f"{folder}/checkpoints/{since}-{until}")
    added = [now - before for now, before in zip(_sizes(targets), json.loads(files.read_text(started)))]
    if messages := added[0] + added[1]:
        runs.append(spark.createDataFrame([(since, until, messages, *added)], RUNS), 0, f"{since}-{until}")
