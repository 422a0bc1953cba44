"""Finding benchmark passages in documents.

Benchmark texts and documents are compared as words: A-Z lower-cased, ASCII other
than letters and digits taken as separators, everything else kept. Every run of
``window`` benchmark words (or a whole shorter item) is a pattern. All patterns go
into one Aho-Corasick automaton, which finds every occurrence in a single pass over
a document, however many patterns there are. Its alphabet is the benchmark's own
vocabulary, one symbol per word, so a match's place is a word number, which leads
back to character offsets of the original text.

The automaton is sent to all tasks, so its size is bounded: items are taken in
blocks of at most ``block_chars`` characters, and each block scans the documents once.
Benchmarks up to that size, the usual case, need one scan.

Null texts have no words and match nothing; an item without words has no pattern.
Rows that share an item id count as one item. The text of a row without an item id
counts towards the words hit, but adds no id to the items found. An empty benchmark leaves every
document clean. Repeated document rows are judged each for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maps each byte to the form in which texts are compared.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


class Passages:
    """Automaton over all windows of (item id, text) rows; each pattern carries its items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        import ahocorasick

        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(self.symbols.setdefault(w, chr(0x10000 + len(self.symbols))) for w in words(text))
            for i in range(max(1, len(line) - window + 1) if line else 0):
                owners.setdefault(line[i : i + window], set()).update([] if item is None else [item])
        self.machine = ahocorasick.Automaton()
        for pattern, own in owners.items():
            self.machine.add_word(pattern, (len(pattern), own))
        if owners:
            self.machine.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, set[str]]]]:
        """Number of words, and (first word, last word + 1, items) of each occurrence."""
        line = "".join([self.symbols.get(w, " ") for w in words(text)])
        if not line or not self.symbols:
            return len(line), []
        return len(line), [(end + 1 - n, end + 1, own) for end, (n, own) in self.machine.iter(line)]


def joined(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges in order, those that overlap or touch made one."""
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = -(-chars // block_chars) or 1
    for block in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block)
        yield [tuple(r) for r in part.collect()]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    block_chars: int = 2_000_000,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted ids of items found) and ``spans``.

    ``n_hit`` counts the words inside any occurrence; ``spans`` are the character
    ranges (start, end) of the text they cover, joined where they touch.
    """

    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(items: list[tuple[str | None, str]]) -> Column:
        built: list[Passages] = []

        @F.arrow_udf("n_words long, hits array<struct<start:int,end:int>>, items array<string>")
        def hits(texts: pa.Array) -> pa.Array:
            if not built:
                built.append(Passages(items, window))
            rows = []
            for text in texts:
                n, found = built[0].find(text.as_py())
                hit = [{"start": a, "end": b} for a, b in joined([f[:2] for f in found])]
                rows.append({"n_words": n, "hits": hit, "items": sorted(set().union(*(f[2] for f in found)))})
            return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", ranges), ("items", pa.list_(pa.string()))]))

        return hits(F.col(text_col))

    @F.arrow_udf("n_hit long, spans array<struct<start:int,end:int>>")
    def located(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, hits):
            merged = joined([(r["start"], r["end"]) for r in own.as_py() or []])
            at = [m.span() for m in WORD.finditer(text.as_py())] if merged else []
            rows.append({"n_hit": sum(b - a for a, b in merged), "spans": [{"start": at[a][0], "end": at[b - 1][1]} for a, b in merged]})
        return pa.array(rows, pa.struct([("n_hit", pa.int64()), ("spans", ranges)]))

    kept = docs.drop("n_words", "n_hit", "items", "spans")
    scans = [scan(items) for items in _blocks(benchmark, item_col, item_text_col, block_chars)]
    names = [f"_scan{i}" for i in range(len(scans))]
    found = kept.select("*", *(s.alias(n) for s, n in zip(scans, names)))
    hits = F.concat(*(F.col(f"{n}.hits") for n in names))
    items = F.array_sort(F.array_distinct(F.concat(*(F.col(f"{n}.items") for n in names))))
    text_if_hit = F.when(F.size(hits) > 0, F.col(text_col))  # clean texts need no second look
    found = found.select("*", located(text_if_hit, hits).alias("_at"), items.alias("items"))
    return found.select(*(F.col(f"`{c}`") for c in kept.columns), F.col("_scan0.n_words").alias("n_words"), "_at.n_hit", "items", "_at.spans")


def contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """True if some words are hit and they are at least one in ``one_in`` of all words."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)
