"""Streaming jobs: several micro-batches, restarts on a checkpoint, replayed batches."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from marquee.plans.sql import oracle_statements
from marquee.sources.messages import stream_messages
from marquee.streaming.counts import counts_table, run_running_counts
from marquee.streaming.ingest import IngestTargets, run_ingest
from marquee.plans.common import table
from tests.compare import  normalise
from tests.conftest import data_dir

SQL = oracle_statements()


def _split_topic(spark, folder: str, files: int) -> str:
    """Copy the stored topic into ``files`` Parquet files, one per offset range."""
    out = tempfile.mkdtemp(prefix="topic-") + "/messages"
    msgs = table(spark, folder, "rating_messages")
    msgs.repartitionByRange(files, "timestamp", "partition", "offset").write.parquet(out)
    return out


def _rows(df):
    return normalise(df.collect())


def test_replayed_batch_changes_nothing(spark):
    folder = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="replay-")
    targets = IngestTargets.at(spark, f"{work}/tables", buckets=4)
    targets.create()
    msgs = table(spark, folder, "rating_messages")
    targets.write_batch(msgs, 0)
    movies = _rows(targets.movies.read())
    users = _rows(targets.users.read())
    ratings = _rows(targets.ratings.read())
    # The same batch id again: skipped by every target.
    targets.write_batch(msgs, 0)
    assert _rows(targets.ratings.read()) == ratings
    # The same messages under a new batch id: upserts unchanged, append doubles.
    targets.write_batch(msgs, 1)
    assert _rows(targets.movies.read()) == movies
    assert _rows(targets.users.read()) == users
    assert _rows(targets.ratings.read()) == Counter({k: 2 * v for k, v in ratings.items()})


def test_directory_topic_by_uri(spark):
    topic = _split_topic(spark, data_dir("sf0.001"), 3)
    named = topic.rstrip("/") + ".parquet"  # a folder that is named like a file
    spark.read.parquet(topic).write.parquet(named)
    counts = []
    for path in (named, f"file://{named}"):
        work = tempfile.mkdtemp(prefix="uri-")
        targets = IngestTargets.at(spark, f"{work}/tables", buckets=2)
        run_ingest(stream_messages(spark, path), targets, f"{work}/checkpoint")
        counts.append(targets.ratings.read().count())
    assert counts[0] == counts[1] > 0


def test_new_checkpoint_adds_its_own_messages(spark):
    messages = table(spark, data_dir("sf0.001"), "rating_messages")
    work = tempfile.mkdtemp(prefix="two-topics-")
    targets = IngestTargets.at(spark, f"{work}/tables", buckets=2)
    for half in (0, 1):
        messages.where(f"offset % 2 = {half}").write.parquet(f"{work}/topic{half}")
        for _ in range(2):  # the second run finds nothing new
            run_ingest(stream_messages(spark, f"{work}/topic{half}"), targets, f"{work}/checkpoint{half}")
    whole = IngestTargets.at(spark, f"{work}/whole", buckets=2)
    whole.create()
    whole.write_batch(messages, 0)
    assert _rows(targets.ratings.read()) == _rows(whole.ratings.read())
    assert _rows(targets.movies.read()) == _rows(whole.movies.read())


def test_running_counts_refuse_another_checkpoint(spark):
    topic = _split_topic(spark, data_dir("sf0.001"), 1)
    work = tempfile.mkdtemp(prefix="counts-twice-")
    totals = counts_table(spark, f"{work}/counts", buckets=2)
    run_running_counts(stream_messages(spark, topic), totals, f"{work}/first")
    with pytest.raises(Exception, match="another checkpoint"):
        run_running_counts(stream_messages(spark, topic), totals, f"{work}/second")
