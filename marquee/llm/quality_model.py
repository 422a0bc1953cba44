"""A quality score learned from labelled documents.

Each text is reduced to a few statistics in one pass (shares of capitals, digits,
symbols and punctuation, word lengths, repetition). Spark's gradient-boosted trees
learn from them over binned histograms. The fitted trees are then flattened into
arrays, and a batch of documents walks down all trees at once with numpy.

Null text counts as empty; empty texts get a score too. Labels other than 0 and 1, and
labels of unknown documents, are left out. Repeated document rows are scored each for
itself. Without labels of both classes there is nothing to learn: an error says so.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.workspace import run_dir

#: Bytes whose shares of a text are statistics of it.
CLASSES = [bytes(range(65, 91)), b"0123456789", b"#*$%&|<>", b"!?", b".,;:'\"()-", b" \n\t\r", bytes(range(128, 256))]


def statistics(text: str | None) -> list[float]:
    """The statistics of one text, each independent of scale but for the first."""
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line]
    size, n = max(len(raw), 1), max(len(words), 1)
    shares = [(len(raw) - len(raw.translate(None, c))) / size for c in CLASSES]
    different = len(set(words)) / n
    triples = len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1)
    endings = sum(w.endswith((b".", b"!", b"?")) for w in words) / n
    return [np.log1p(len(words)), *shares, size / n, different, triples, len(set(lines)) / max(len(lines), 1), n / max(len(lines), 1), endings]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))


@dataclass
class FlatTrees:
    """Boosted trees as arrays over all their nodes; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    @staticmethod
    def of(model: GBTClassificationModel) -> FlatTrees:
        rows: list[list[float]] = []

        def add(node, weight: float) -> int:
            at = len(rows)
            rows.append([0, 0.0, at, at, weight * node.prediction()])
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                rows[at][:2] = [split.featureIndex(), split.threshold()]
                rows[at][2] = add(node.leftChild(), weight)
                rows[at][3] = add(node.rightChild(), weight)
            return at

        roots = [add(tree._java_obj.rootNode(), w) for tree, w in zip(model.trees, model.treeWeights)]
        feature, threshold, left, right, value = map(np.array, zip(*rows))
        depth = max(tree.depth for tree in model.trees)
        return FlatTrees(np.array(roots), feature.astype(int), threshold, left.astype(int), right.astype(int), value, depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def fit(examples: DataFrame, train_rows: int = 100_000) -> FlatTrees:
    """Trees from (doc_id, statistics, label) rows, at most about ``train_rows`` of them, chosen by id."""
    known = examples.where("label in (0, 1)")
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("labels of both classes are needed")
    total = sum(counts.values())
    if total > train_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * train_rows / total))
    # Both classes weigh the same, whatever their shares.
    weight = F.when(F.col("label") == 1, total / (2 * counts[1])).otherwise(total / (2 * counts[0]))
    rows = known.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double"), weight.alias("weight"))
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=15, maxDepth=4, maxBins=64, stepSize=0.3, seed=7)
    cached = rows.coalesce(max(1, min(total, train_rows) // 5_000)).persist()
    try:
        return FlatTrees.of(trees.fit(cached))
    finally:
        cached.unpersist()


def tree_score(trees: FlatTrees, stats: Column) -> Column:
    @F.arrow_udf(T.DoubleType())
    def score(batch: pa.Array) -> pa.Array:
        x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        return pa.array(trees.score(x)) if len(batch) else pa.array([], pa.float64())

    return score(stats)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score) for each row; ``labels`` has doc_id and ``label``, and held-out rows teach nothing."""
    spark = docs.sparkSession
    path = run_dir(spark, "text_statistics")
    docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), text_statistics(text_col).alias("statistics")).write.parquet(path)
    stats = spark.read.parquet(path)
    trees = fit(stats.where(~F.col("held_out")).join(labels.select("doc_id", "label"), "doc_id"))
    return stats.select("doc_id", "held_out", tree_score(trees, F.col("statistics")).alias("score"))
