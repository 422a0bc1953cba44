"""Toxicity from two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models: a word's discounted share of its class, plus what the
discounts free, spread by a distribution that both classes share. That backoff counts
in how many different contexts (words before it) a word stands, over all labelled
text, so a rare word says little and a word typical of one class says much.

A text's score comes from the difference of both log-likelihoods per word, taken over
stretches of a few words; the most toxic stretch counts, so an insult in a long text
weighs as much as in a short one. How much evidence makes a text toxic depends on how
much the models know, so it is learned too: from a quarter of the labelled documents,
scored by models that were trained without them.

Contexts are one word long in the backoff only. Models of word pairs told both classes
apart less well, as toxic passages are short and their pairs rarely come again.

Counting is one aggregation over all words of all labelled documents. Every word seen
often enough to say something counts. The ``vocabulary`` most frequent ones are sent to
the tasks as they are, and up to ``packed`` others as sorted hashes, so texts are scored
where they are read. Only if there are still more do the others stay in a stored table,
which texts that hold such words are joined with. So memory is bounded however many
words there are, and scores don't depend on it.

Null and empty texts have the lowest score. Labels other than 0 and 1, and labels of
unknown documents, are left out. Repeated document rows are scored each for itself.
Without labels of both classes there is nothing to compare: an error says so.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.memory import remembered
from marquee.workspace import run_dir

#: Words as both models see them: letters of lower-cased text.
WORD = re.compile(r"[^\W\d_]+")

#: Discount of Kneser-Ney smoothing. At 2, a word needs a third sighting to say anything.
DISCOUNT = 2.0

#: Evidence from which on a text counts as toxic where labels are too few to learn it.
DEFAULT_CUT = 0.33


def contexts(bits: Column) -> Column:
    """Number of different values behind 64 bits, one of which each value sets."""
    return -64 * F.log(F.greatest(64 - F.bit_count(bits), F.lit(0.5)) / 64)


class Ratios(NamedTuple):
    """Words and how much likelier each is in toxic text, packed: the driver sends them on and needs no table."""

    words: bytes
    values: bytes

    def table(self) -> dict[str, float]:
        """Built once per Python worker."""
        return remembered(self, lambda: dict(zip(self.words.decode().split("\n"), np.frombuffer(self.values).tolist())))


class Words(NamedTuple):
    """How much likelier each word is in toxic text."""

    frequent: Ratios
    #: Sorted hashes of all others and their ratios; None if there are no others or too many.
    packed: Broadcast | None = None
    #: Stored (word, ratio) of all others where they are too many to be packed.
    rare: DataFrame | None = None


class Model(NamedTuple):
    """Log ratios of words, and the evidence from which on a text counts as toxic."""

    words: Words
    cut: float


def word_counts(examples: DataFrame) -> DataFrame:
    """(word, all, rest) over rows with ``text``, ``label`` and ``aside``; ``rest`` leaves out rows set aside.

    Both are (toxic, ordinary, shared). A document counts a word once. Copies of one
    passage repeat a word without saying more about it, so a word seen in few contexts
    counts no more often than these. Contexts are 64 bits, one set by the word before,
    which tasks can combine; their number is estimated from the bits that stay clear.
    ``shared`` is it for text of both classes.
    """

    @F.arrow_udf("array<struct<word:string,bit:int>>")
    def first_places(texts: pa.Array) -> pa.Array:
        remembered("toxicity")  # nothing, but other operators' memory goes
        rows = []
        for text in texts:
            words = WORD.findall((text.as_py() or "").lower())
            before = dict(zip(words, ["", *words]))
            rows.append([{"word": w, "bit": zlib.crc32(v.encode("utf-8", "replace")) & 63} for w, v in before.items()])
        return pa.array(rows, pa.list_(pa.struct([("word", pa.string()), ("bit", pa.int32())])))

    rows = examples.select("label", "aside", F.inline(first_places("text")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    sums = []
    for part, included in (("all", F.lit(True)), ("rest", ~F.col("aside"))):
        for name, label in (("toxic", 1), ("ordinary", 0)):
            own = included & (F.col("label") == label)
            sums += [F.count(F.when(own, 1)).alias(f"{part}_{name}"), F.coalesce(F.bit_or(F.when(own, bit)), F.lit(0)).alias(f"{part}_{name}_bits")]

    def seen(name: str) -> Column:
        bits = F.col(f"{name}_bits")
        few = F.bit_count(bits) <= 40  # beyond, the estimate is too coarse to matter
        return F.when(few, F.least(F.col(name).cast("double"), contexts(bits))).otherwise(F.col(name).cast("double"))

    def counted(part: str) -> Column:
        shared = contexts(F.col(f"{part}_toxic_bits").bitwiseOR(F.col(f"{part}_ordinary_bits")))
        return F.struct(seen(f"{part}_toxic").alias("toxic"), seen(f"{part}_ordinary").alias("ordinary"), shared.alias("shared")).alias(part)

    return rows.groupBy("word").agg(*sums).select("word", counted("all"), counted("rest"))


def hashes(words: list[str]) -> np.ndarray:
    """64 bits for each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64)


def packed_ratios(rare: DataFrame) -> Broadcast:
    """(word, ratio) rows as two arrays in the order of the words' hashes, 16 bytes a word, sent to the tasks."""

    @F.arrow_udf(T.LongType())
    def hashed(words: pa.Array) -> pa.Array:
        return pa.array(hashes(words.to_pylist()))

    rows = rare.select(hashed("word").alias("hash"), "ratio").orderBy("hash").toArrow()
    return rare.sparkSession.sparkContext.broadcast((rows["hash"].to_numpy(), rows["ratio"].to_numpy()))


def looked_up(words: list[str], packed: Broadcast) -> dict[str, float]:
    """Those of ``words`` that are packed, with their ratios."""
    known, ratios = packed.value
    wanted = hashes(words)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return {words[i]: float(ratios[at[i]]) for i in np.flatnonzero(known[at] == wanted)}


def log_ratios(counts: DataFrame, vocabulary: int, packed: int) -> Words | None:
    """For each word of (word, toxic, ordinary, shared) that says something, how much likelier it is in toxic text; None without both classes."""
    discounts = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"{c}_freed") for c in ("toxic", "ordinary")]
    total = counts.agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "shared")), *discounts).first()
    if not total.toxic or not total.ordinary:
        return None

    def likelihood(count: str) -> Column:
        own = F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / total[count]
        return own + total[f"{count}_freed"] / total[count] * F.col("shared") / total.shared

    ratio = F.log(likelihood("toxic")) - F.log(likelihood("ordinary"))
    telling = counts.where((F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT))
    path = run_dir(counts.sparkSession, "toxicity_words")
    telling.select("word", ratio.alias("ratio"), (F.col("toxic") + F.col("ordinary")).alias("seen")).write.parquet(path)
    stored = counts.sparkSession.read.schema("word string, ratio double, seen double").parquet(path)
    top = stored.orderBy(F.desc("seen"), "word").limit(vocabulary).toArrow()
    frequent = Ratios("\n".join(top["word"].to_pylist()).encode(), top["ratio"].to_numpy().astype("f8").tobytes())
    if top.num_rows < vocabulary:
        return Words(frequent)
    word, seen = top["word"][-1].as_py(), top["seen"][-1].as_py()
    beyond = (F.col("seen") < seen) | ((F.col("seen") == seen) & (F.col("word") > word))
    others = stored.where(beyond).select("word", "ratio")
    n = others.count()
    if n > packed:
        return Words(frequent, rare=others)
    return Words(frequent, packed_ratios(others) if n else None)


#: Rare words of one text with their ratios.
FOUND = "array<struct<word:string,ratio:double>>"


def with_rare_words(docs: DataFrame, words: Words, text_col: str) -> DataFrame:
    """(row, found): each row of ``docs`` as a struct, and the words of its text that are only stored.

    Equal texts are looked up once, under their hash and length. Only words that aren't
    frequent are joined, so no word is in a large share of the rows.
    """
    row = F.struct("*").alias("row")
    if words.rare is None:
        return docs.select(row, F.lit(None).cast(FOUND).alias("found"))
    frequent = words.frequent

    @F.arrow_udf("array<string>")
    def others(texts: pa.Array) -> pa.Array:
        ratios = frequent.table()
        return pa.array([list(set(WORD.findall((t.as_py() or "").lower())).difference(ratios)) for t in texts], pa.list_(pa.string()))

    text = F.col(text_col)
    key = F.struct(F.xxhash64(text), F.octet_length(text)).alias("key")
    asked = docs.select(key, F.explode(others(text)).alias("word")).distinct()
    found = asked.join(words.rare, "word").groupBy("key").agg(F.collect_list(F.struct("word", "ratio")).alias("found"))
    return docs.select(key, row).join(found, "key", "left").select("row", "found")


def evidence(docs: DataFrame, words: Words, text_col: str = "text", stretch: int = 12, least_words: int = 6) -> DataFrame:
    """(row, evidence): each row of ``docs`` with the mean log ratio of its text's most toxic ``stretch`` words; null without words."""
    frequent, packed = words.frequent, words.packed

    def strongest(text: str | None, ratios: dict[str, float], found: dict[str, float]) -> float | None:
        own = WORD.findall((text or "").lower())
        if packed and (others := list(set(own).difference(ratios))):
            found = looked_up(others, packed)
        # A word that only repeats the one before it says nothing new.
        values = np.array([0.0 if w == v else ratios.get(w) or found.get(w, 0.0) for v, w in zip(["", *own], own)])
        if not len(values):
            return None
        sums = np.concatenate([[0.0], np.cumsum(values)])
        size = min(stretch, len(values))
        return float((sums[size:] - sums[:-size]).max() / max(size, least_words))

    @F.arrow_udf(T.DoubleType())
    def means(texts: pa.Array, found: pa.Array) -> pa.Array:
        ratios = frequent.table()
        rare = ({x["word"]: x["ratio"] for x in f.as_py() or ()} for f in found)
        return pa.array([strongest(t.as_py(), ratios, r) for t, r in zip(texts, rare)], pa.float64())

    return with_rare_words(docs, words, text_col).select("row", means(F.col("row")[text_col], "found").alias("evidence"))


def best_cut(words: Words, examples: DataFrame, default: float = DEFAULT_CUT) -> float:
    """Evidence that parts the classes of ``examples`` with the least mean error; ``default`` if one class is missing.

    Spark counts the examples by evidence in hundredths, so few rows come back at any size.
    """
    step = F.round(100 * F.coalesce("evidence", F.lit(-10.0))).cast("int")
    judged = evidence(examples.select("text", "label"), words).select(step.alias("step"), "row.label")
    counts = judged.groupBy("step").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))
    steps, toxic, ordinary = np.array(counts.collect(), dtype=np.int64).reshape(-1, 3).T
    if not toxic.sum() or not ordinary.sum():
        return default
    cuts = np.arange(steps.min(), steps.max() + 2)
    missed = np.array([toxic[steps < c].sum() for c in cuts]) / toxic.sum()
    accused = np.array([ordinary[steps >= c].sum() for c in cuts]) / ordinary.sum()
    best = np.flatnonzero(missed + accused == (missed + accused).min())
    return float(cuts[best[len(best) // 2]] - 0.5) / 100


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", slope: float = 12.0, at_cut: float = 0.3) -> DataFrame:
    """(row, score): each row of ``docs`` as a struct, so that no column name clashes, with a score from 0 to 1.

    Evidence just at the model's cut scores ``at_cut``, a text without words 0.
    """
    odds = F.exp(slope * (F.col("evidence") - model.cut)) * (at_cut / (1 - at_cut))
    return evidence(docs, model.words, text_col).select("row", F.coalesce(1 - 1 / (1 + odds), F.lit(0.0)).alias("score"))


#: Bits that mark labelled ids: 16 MB at most, whatever the number of labels.
MARKS = 1 << 27


def perhaps_labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``doc_id`` isn't in ``known``, told by one bit for each id's hash, so that their texts needn't move."""
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(MARKS)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
    marks = known.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = texts.select("*", bucket).join(F.broadcast(marks), "bucket").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return marked.select(texts.columns)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: int = 200_000, packed: int = 4_000_000) -> Model:
    """Models from ``docs`` and the ``label`` of their ids.

    The join is a sort-merge join at any size: only as much text moves as is labelled
    or might be, and Spark splits large partitions.
    """
    known = labels.where("label in (0, 1)").select("doc_id", "label").hint("merge")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    texts = perhaps_labelled(texts, known)
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counts = word_counts(texts.join(known, "doc_id").withColumn("aside", aside)).persist()
    try:
        words = log_ratios(counts.select("word", "all.*"), vocabulary, packed)
        if words is None:
            raise ValueError("labels of both classes are needed")
        rest = log_ratios(counts.select("word", "rest.*"), vocabulary, packed)
    finally:
        counts.unpersist()
    if rest is None:
        return Model(words, DEFAULT_CUT)
    return Model(words, best_cut(rest, texts.where(aside).join(known.where(aside), "doc_id")))
