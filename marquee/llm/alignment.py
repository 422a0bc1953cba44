"""Aligning the tokens that two tokenizers cut a text into.

Both tokenizers see a blank and the text. Where a token of either ends at the same byte,
the text can be cut: the tokens between two such places are a group, the smallest parts that
both sides can be exchanged by. Tokens that share a byte are linked.

Groups are found by pointer jumping. Each token points to the token overlapping it that
reaches farthest right (itself if none does); replacing every pointer by its successor's,
again and again, leads each token to the last one of its group in a few vectorised steps.

Neither tokenizer joins text across a place where a word ends and a blank or line break
follows, so words are aligned apart, new ones many at a time, and remembered while there is room.

How common a link is follows from all documents: each pair of token ids counts in how many it
occurs. That table has at most one row for each pair of the two vocabularies, whatever the size
of the corpus. It meets the documents in blocks of at most ``BLOCK`` pairs, each broadcast.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give back byte by
byte. Repeated rows are documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.encoding import BLANK
from marquee.llm.memory import remembered
from marquee.workspace import run_dir

#: Bytes of remembered words in a Python worker (estimated), characters aligned in one go and sent to a tokenizer at once.
MEMORY_BYTES, BATCH_CHARS, TEXT_CHARS = 100_000_000, 1_500_000, 16_384

#: Pairs of token ids broadcast at a time.
BLOCK = 1_000_000

#: White space that both tokenizers may join to the word before it.
JOINING = BLANK.replace("\t-\r ", "\t\x0b-\r")
WORD = re.compile(f"[{BLANK}]*[^{BLANK}]+(?:[{JOINING}][{BLANK}]*[^{BLANK}]*)*|[{BLANK}]+")


def model_bytes(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: printable ones stand for themselves, the rest follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned words of a byte-level tokenizer (JSON text) and a sentencepiece model that adds a blank.

    ``words`` gives per word the numbers of tokens on both sides and of groups, the groups as
    text, and the links as bytes; None for a word that isn't given back byte by byte.
    """

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_str(tokenizer)
        self.left.encode_special_tokens = True  # their strings in a text are ordinary text
        self.left.no_truncation()
        self.left.no_padding()
        self.right = SentencePieceProcessor(model_proto=model)
        letters, n = byte_letters(), self.right.get_piece_size()
        pieces = [self.right.id_to_piece(i) for i in range(n)]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the sentencepiece model joins words, which can't be aligned apart")
        vocabulary = self.left.get_vocab()
        self.left_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, i in vocabulary.items():
            self.left_bytes[i] = bytes(letters.get(c, 63) for c in token)
        self.right_bytes = np.array([bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], object)
        self.lengths = [np.array(list(map(len, side))) for side in (self.left_bytes, self.right_bytes)]
        self.size = n
        self.ids = max(n, len(self.left_bytes))
        self.texts = np.array([f"{i}{after}" for after in ",|;" for i in range(self.ids)], object)  # what follows: the same side, the other, a new group
        self.known: dict[str, tuple | None] = {}
        self.held = 0

    def words(self, words: list[str]) -> list[tuple | None]:
        if self.held > MEMORY_BYTES:
            self.known, self.held = {}, 0
        new = [w for w in words if w not in self.known]
        groups, size = [[]], 0
        for word in new:
            if size > TEXT_CHARS:
                groups.append([])
                size = 0
            if word[-1].isspace():  # blanks at a text's end would join the next word
                groups.insert(0, [word])
            else:
                groups[-1].append(word)
                size += len(word)
        self._align([g for g in groups if g])
        return [self.known[w] for w in words]

    def _align(self, groups: list[list[str]]) -> None:
        # The dot makes the first word follow another one, as in a text.
        texts = [" ." + "".join(words) for words in groups]
        coded = self.left.encode_batch(texts, add_special_tokens=False)
        for words, text, left in zip(groups, texts, coded):
            left = np.array(left.ids)
            right = np.array(self.right.encode(text[1:], num_threads=1))  # adds the blank itself
            raw = text.encode()
            if all(b"".join(table[ids].tolist()) == raw for table, ids in ((self.left_bytes, left), (self.right_bytes, right))):
                self._keep(words, left, right)
            elif len(words) > 1:
                self._align([[w] for w in words])
            else:
                self.known[words[0]] = None

    def _keep(self, words: list[str], left: np.ndarray, right: np.ndarray) -> None:
        left_ends, right_ends = np.cumsum(self.lengths[0][left]), np.cumsum(self.lengths[1][right])
        last, n = groups_of(left_ends, right_ends), len(left)

        # All tokens by group, left ones first, each with what comes after it.
        order = np.argsort(last, kind="stable")
        other_group, other_side = (np.diff(x, append=-1) != 0 for x in (last[order], order >= n))
        after = np.where(other_group, 2, other_side)
        tokens = self.texts[after * self.ids + np.append(left, right)[order]].tolist()

        # Each left token is linked to the right tokens from the one at its first byte to the one at its last.
        low = np.searchsorted(right_ends, np.append(0, left_ends[:-1]), side="right")
        times = np.searchsorted(right_ends, left_ends) + 1 - low
        bounds = np.append(0, np.cumsum(times))
        partner = np.repeat(low - bounds[:-1], times) + np.arange(bounds[-1])
        links = (np.repeat(left, times) * self.size + right[partner]).astype(np.int64).tobytes()

        word_ends = np.cumsum([2] + [len(w.encode()) for w in words])
        a, b = (np.searchsorted(ends, word_ends, side="right") for ends in (left_ends, right_ends))
        groups = np.append(0, np.cumsum(other_group))[a + b]
        sizes = zip(np.diff(a).tolist(), np.diff(b).tolist(), np.diff(groups).tolist())
        cuts, link_cuts = (a + b).tolist(), (8 * bounds[a]).tolist()
        for word, size, i, j, x, y in zip(words, sizes, cuts, cuts[1:], link_cuts, link_cuts[1:]):
            self.known[word] = (*size, "".join(tokens[i:j])[:-1], links[x:y])
        self.held += 400 * len(words) + 2 * int(word_ends[-1]) + 8 * len(tokens) + len(links)


def groups_of(left_ends: np.ndarray, right_ends: np.ndarray) -> np.ndarray:
    """For each token, left ones first, the number of the last token in its group; tokens are given by where they end."""
    n = len(left_ends)
    to_left = np.searchsorted(left_ends, right_ends)
    farther = left_ends[to_left] > right_ends
    successor = np.append(n + np.searchsorted(right_ends, left_ends), np.where(farther, to_left, n + np.arange(len(right_ends))))
    while (jumped := successor[successor]).tobytes() != successor.tobytes():
        successor = jumped
    return successor


def aligner(tokenizer: str, model: bytes) -> Aligner:
    """One per Python worker; its memory lasts between tasks."""
    return remembered((tokenizer, model), lambda: Aligner(tokenizer, model))


FIELDS = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups": pa.string(), "links": pa.list_(pa.int64()), "times": pa.list_(pa.int64())}


def align_texts(texts: list[str | None], own: Aligner) -> pa.StructArray:
    """The FIELDS of each text: ``groups`` is the SHA-256 of all groups, ``links`` the different links and ``times`` how often each occurs."""
    split = [WORD.findall(" " + t) if t else [] for t in texts]
    numbers, different = pd.factorize(np.array([w for words in split for w in words], object))
    found = own.words(list(different))
    bad = np.array([f is None for f in found], bool)
    found = [f or (0, 0, 0, "", b"") for f in found]
    sizes = np.array([f[:3] for f in found], np.int64).reshape(-1, 3)
    groups = [f[3] for f in found]
    n_links = np.array([len(f[4]) // 8 for f in found], np.int64)
    links, starts = np.frombuffer(b"".join(f[4] for f in found), np.int64), np.cumsum(n_links) - n_links
    columns, at = {name: [] for name in FIELDS}, 0
    for words in split:
        mine = numbers[at : at + len(words)]
        at += len(words)
        if not len(mine) or bad[mine].any():
            mine = mine[:0]
        times = n_links[mine]
        places = np.repeat(starts[mine] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        own_links, repeats = np.unique(links[places], return_counts=True)
        digest = hashlib.sha256(";".join([groups[i] for i in mine.tolist()]).encode()).hexdigest() if len(mine) else ""
        for name, value in zip(FIELDS, (*sizes[mine].sum(axis=0).tolist(), int(times.sum()), digest, own_links, repeats)):
            columns[name].append(value)
    return pa.StructArray.from_arrays([pa.array(columns[name], kind) for name, kind in FIELDS.items()], list(FIELDS))


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each document.

    ``n_best`` counts the links whose pair is the most common one of its left token, ties
    included; ``count_sum`` adds up how common all links are.
    """
    spark = docs.sparkSession

    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = aligner(tokenizer, model)
        for batch in batches:
            parts, held, size = [], [], 0
            for text in batch:
                held.append(text.as_py())
                size += len(held[-1] or "")
                if size > BATCH_CHARS:
                    parts.append(align_texts(held, own))
                    held, size = [], 0
            yield pa.concat_arrays([*parts, align_texts(held, own)])

    def stored(df: DataFrame) -> DataFrame:
        path = run_dir(spark, "alignment")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    found = docs.select(F.col(id_col).alias("id"), aligned(text_col).alias("found"))
    found = stored(found.select("id", "found.*").withColumn("row", F.monotonically_increasing_id()))
    counts = found.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    same_left = Window.partitionBy(F.floor(F.col("link") / aligner(tokenizer, model).size))  # as many rows at most as the right vocabulary
    counts = stored(counts.select("link", "n", (F.col("n") == F.max("n").over(same_left)).cast("long").alias("best")))

    links = found.select("row", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    blocks, sums = counts.count() // BLOCK + 1, []
    for block in range(blocks):
        own = F.pmod(F.xxhash64("link"), F.lit(blocks)) == block
        pairs = links.where(own).join(F.broadcast(counts.where(own)), "link")
        sums.append(pairs.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    both = functools.reduce(DataFrame.unionByName, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    total = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.join(both, "row", "left").select("id", "n_a", "n_b", "n_groups", "n_links", *total, "groups")
