"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept,
and returns a DataFrame; ``run`` stores it as Parquet and reads it again for the next.
All stages but the last return the columns of ``docs``. The folder holds the tables
``labels`` and ``benchmark``.

Null texts count as empty: they pass the toxicity, contamination and identifier stages
unchanged, are copies of each other, and pack as a lone end id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import contamination, identifiers, near_copies, packing, toxicity
from marquee.llm.encoding import tokenizer_json
from marquee.llm.jobs import DECISION, SEQUENCE_TOKENS, table
from marquee.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is ``DECISION`` or more."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs, labels)
    return toxicity.score_toxicity(docs, model).where(F.col("score") < DECISION).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near copies, with the smallest id.

    Rows are told apart by number, as ids may be missing, repeated or stand for several texts.
    """
    rows = near_copies.numbered(docs)
    joined = near_copies.join_rows(rows.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text"), count_links=False)
    return rows.join(joined.where("not first").select("row"), "row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    found = contamination.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where(~contamination.contaminated(F.col("n_hit"), F.col("n_words"))).select(docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of each personal identifier in its place; ``n_chars`` follows the text."""
    found = identifiers.find_identifiers(docs)
    masked = found.withColumn("text", identifiers.redacted(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop contaminated documents", drop_contaminated),
    ("mask identifiers", mask_identifiers),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
