"""One function per job over a folder of tables (``documents``, ``labels``, ``benchmark``).

Each takes the session and the folder, applies one operator with its production
settings to whole tables, and returns one row per document or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import alignment, contamination, identifiers, manifest, near_copies, packing, quality_model, quality_rules, repeats, sharding, token_counts, token_files, toxicity
from marquee.llm.encoding import tokenizer_json
from marquee.llm.labelled import fold
from marquee.workspace import run_dir

#: Length of a training sequence in tokens.
SEQUENCE_TOKENS = 4096

#: Letters that an altered copy has in lower case.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Names of the shards that training jobs read.
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents placed in 4096-token sequences: one row per piece with its sequence and offset."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), limit=512)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 64 shards by id, and return where each one lies."""
    docs, path = table(spark, folder, "documents"), run_dir(spark, "shards")
    sharding.write_shards(docs, path, "doc_id", SHARDS)
    written = docs.schema.add("slot", "integer").add("shard", "string")
    return spark.read.schema(written).parquet(path).select("doc_id", "slot", "shard", F.octet_length("text").alias("n_bytes"))


def tokenize_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC in id order; place, length and checksum as read back."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_json("byte_bpe_50k.json"), end_id=2)
    rows = token_files.read_token_files(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items they repeat and whether that makes them contaminated."""
    found = contamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of each document: counts and checksum of strict matches, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = identifiers.find_identifiers(docs, keep_text=False)
    counts = [identifiers.count_kind(F.col("seeds"), k).alias(f"n_{k}") for k in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(identifiers.listed(F.col("seeds")), 256).alias("base_sha256"), identifiers.listed(F.col("spans")).alias("spans"))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, whether it fails the counting rules, and whether it is kept."""
    judged = quality_rules.judge(table(spark, folder, "documents"))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *base, "char_distance", "word_distance")


#: Scores from here on count as label 1.
DECISION = 0.3


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document from boosted trees; a fifth of the ids is held out of training."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_quality(table(spark, folder, "documents"), labels, held_out=fold("doc_id", 5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document from two language models; a quarter of the ids is held out of training."""
    docs, held_out = table(spark, folder, "documents"), fold("doc_id", 4) == 2
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("row.doc_id", "row.held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its class of near copies (five-word shingles, similarity 0.8) and number of links."""
    return near_copies.join_near_copies(table(spark, folder, "documents"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common the aligned pairs are in the corpus."""
    docs = table(spark, folder, "documents")
    found = alignment.align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), alignment.model_bytes("piece_bpe_32k.model"))
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, and whether a later copy still agrees with its root.

    The copy checked here has a fifth of the texts lower-cased, which the manifest has to notice.
    """
    text = F.col("text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate(text, LETTERS, LETTERS.lower())).otherwise(text)
    columns = ("doc_id", "source", "lang", "n_chars")
    built = manifest.build_manifest(
        table(spark, folder, "documents"), "source", "doc_id", manifest.row_digest(*columns, text), manifest.row_digest(*columns, altered)
    )
    return manifest.prove(built).withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", "doc_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 13 words or more that earlier documents hold: counts, and a digest of what is left."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
