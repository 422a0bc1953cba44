"""Removing passages that an earlier document holds already.

A passage repeats if a run of ``window`` words also starts in a document with a smaller id.
Every run is looked up in a full-text index, but no index covers the whole corpus, and no
document is taken past all indexes. Each run of words names its shard itself: of the hashes of
its three-word grams, the least is its anchor, and equal runs have equal anchors. Neighbouring
runs mostly share an anchor and travel as one stretch of text.

A shard first drops stretches whose anchor only one document has, usually most. Over the others it
builds an FM-index: the words before each sorted suffix, in a wavelet tree of packed bits.
Backward search, for all places at once, finds how far the words up to each place match
further places, and gives the earliest document for each match of ``window`` words.

Runs that several documents of one batch share travel once, for the first of them; the others
are repeats whatever the shard says. So a passage that a third of all documents holds comes to its
shard once a batch. The number of shards follows the size of the corpus.

Words are runs of characters other than ASCII white space, compared exactly. Null texts have
none. Rows that share an id are one document and never repeat each other; rows without id come
last. Texts shorter than a window stay whole. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a gram whose hash can be an anchor. Shorter grams make longer stretches, of which more have to be indexed.
GRAM = 3

#: How hard stretches are compressed for their way to the shards.
LEVEL = 3

#: Characters cut in one go, and bytes of text for which there is a shard.
BATCH_CHARS, SHARD_BYTES = 6_000_000, 8_000_000

#: Id of rows without one.
LAST = 2**63 - 1


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, which is just what bytes are split at."""
    return (text or "").encode().split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(total) else 0):
        total = (total ^ words[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``window`` words, its least gram hash and where that gram is (the first of equal ones)."""
    grams = gram_hashes(words, min(GRAM, window))
    n, least = len(words) - window + 1, None
    for k in range(len(grams) - n + 1):
        own = grams[k : k + n]
        if least is None:
            least, at = own.copy(), np.arange(n)
        else:
            better = own < least
            least[better], at[better] = own[better], np.flatnonzero(better) + k
    return least, at


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run, from the marks where runs begin."""
    first = np.flatnonzero(begins)
    return first, np.append(first[1:], len(begins)) - 1


class WaveletTree:
    """Counts how often a symbol occurs before a place, from one packed row per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.rows, self.size = [], len(symbols)
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            zeros = len(ones) - int(ones.sum())
            self.rows.append((bit, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place leads if its symbol's bits are followed down the rows."""
        for bit, packed, before, zeros in self.rows:
            word = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            places = np.where((symbols >> bit) & 1 == 1, zeros + ones, places - ones)
        return places


class TextIndex:
    """FM-index of words, numbered from 1 on; each stretch begins with a 0. Suffixes are sorted by their first ``depth`` words at least."""

    def __init__(self, words: np.ndarray, depth: int):
        rank, done = words.astype(np.int64), 1
        order = np.argsort(rank, kind="stable") if depth == 1 else None
        while done < depth:  # sorted by so many words; now by twice as many
            later = np.append(rank[done:], np.zeros(min(done, len(rank)), np.int64))
            key = rank * (len(words) + int(words.max()) + 2) + later
            order = np.argsort(key, kind="stable")
            own = key[order]
            rank[order] = np.cumsum(np.append(0, own[1:] != own[:-1]))
            done *= 2
        self.order = order
        self.tree = WaveletTree(words[order - 1], int(words.max()).bit_length())
        self.starts = np.append(0, np.cumsum(np.bincount(words)))
        symbols = np.arange(len(self.starts) - 1)
        self.shift = self.starts[:-1] - self.tree.walk(symbols, np.zeros_like(symbols))

    def before(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first suffix that begins with each symbol and goes on like the suffix at its place."""
        return self.shift[symbols] + self.tree.walk(symbols, places)

    def match(self, words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``ends`` up to which ``length`` words occur more than once, and the suffixes (low, high) that begin with them."""
        low, high = self.starts[words[ends]], self.starts[words[ends] + 1]
        for k in range(1, length):
            many = high - low > 1  # one is the place itself
            ends, low, high = ends[many], low[many], high[many]
            symbols = words[ends - k]
            low, high = self.before(symbols, low), self.before(symbols, high)
        many = high - low > 1
        return ends[many], low[many], high[many]


def earliest_holders(words: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For stretches (each begins with a 0) and the smallest id that holds each: the end of every run of
    ``window`` words, and the smallest id of all stretches that have it."""
    index, places = TextIndex(words, window), np.arange(len(words))
    stretch_of = np.cumsum(words == 0) - 1
    ends = np.flatnonzero(places - np.maximum.accumulate(np.where(words == 0, places, -1)) >= window)
    earliest = ids[stretch_of[ends]]
    found, low, high = index.match(words, ends, window)
    if len(found):
        # Intervals of one length are equal or apart, so each suffix is looked at once.
        lows, which = np.unique(low, return_inverse=True)
        highs = np.zeros_like(lows)
        highs[which] = high
        holders = np.append(ids[stretch_of[index.order]], LAST)
        least = np.minimum.reduceat(holders, np.column_stack([lows, highs]).ravel())[::2]
        earliest[np.searchsorted(ends, found)] = least[which]
    return ends, earliest


SPANS = pa.schema([("id", pa.int64()), ("text_crc", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
STRETCHES = pa.schema([("shard", pa.int64()), ("places", pa.binary()), ("text", pa.binary()), ("n", pa.int32()), ("n_bytes", pa.int64())])


def _packed(ids: np.ndarray, crcs: np.ndarray, firsts: np.ndarray, others: np.ndarray) -> bytes:
    """Four columns of one length as compressed bytes; neighbours are alike, so differences are kept."""
    rows = np.stack([np.diff(ids, prepend=0), crcs, np.diff(firsts, prepend=0), others]).astype("<i8")
    return pa.compress(rows.tobytes(), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    rows = np.frombuffer(pa.decompress(raw, 32 * n, codec="zstd", asbytes=True), "<i8").reshape(4, n).copy()
    rows[0], rows[2] = np.cumsum(rows[0]), np.cumsum(rows[2])
    return rows


def cut(docs: list[tuple[int, str]], window: int, shards: int) -> Iterator[dict]:
    """Stretches of a batch of (id, text) by shard. Ranges known to repeat within the batch have no text."""
    docs = sorted(docs, key=lambda d: d[0])
    texts = [words_of(t) for _, t in docs]
    sizes = np.array([len(w) for w in texts])
    words = [w for own in texts for w in own]
    if len(words) < window:
        return
    ids = np.repeat(np.array([d[0] for d in docs], np.int64), sizes)
    crcs = np.repeat(np.array([zlib.crc32(t.encode("utf-8", "replace")) for _, t in docs], np.int64), sizes)
    row = np.repeat(np.arange(len(docs)), sizes)
    first = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    n = len(words) - window + 1
    whole = row[:n] == row[window - 1 :]
    least, at = anchors(hashes, window)

    # Of equal runs, those of the batch's first document are looked up; later documents repeat them.
    hashed = gram_hashes(hashes, window)
    order = np.flatnonzero(whole)
    order = order[np.argsort(hashed[order], kind="stable")]
    new = np.append(True, hashed[order][1:] != hashed[order][:-1])[: len(order)]
    holder = ids[order[new]][np.cumsum(new) - 1] if len(order) else ids[:0]
    known = np.zeros(n, bool)
    known[order] = ids[order] > holder
    if known.any():
        starts = np.flatnonzero(known)
        a, b = runs(np.append(True, (np.diff(starts) > 1) | (row[starts[1:]] != row[starts[:-1]])))
        a, b = starts[a], starts[b] + window
        yield {"shard": int(hashed[a[0]] % np.uint64(shards)), "places": _packed(ids[a], crcs[a], first[a], b - a), "text": None, "n": len(a), "n_bytes": 0}

    asked = np.flatnonzero(whole & ~known)
    if not len(asked):
        return
    a, b = runs(np.append(True, (np.diff(asked) > 1) | (at[asked[1:]] != at[asked[:-1]])))
    a, b = asked[a], asked[b] + window
    key = least[a]
    shard = (key >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        text = b"\n".join([b" ".join(words[i:j]) for i, j in zip(a[part].tolist(), b[part].tolist())])
        places = _packed(ids[a[part]], crcs[a[part]], first[a[part]], (key[part] & np.uint64(0xFFFFFFFF)).astype(np.int64))
        yield {"shard": int(shard[part[0]]), "places": places, "text": pa.Codec("zstd", LEVEL).compress(text, asbytes=True), "n": len(part), "n_bytes": len(text)}


def look_up(rows: Iterator[dict], window: int) -> pa.Table:
    """Word ranges (id, text_crc, first, end) of one shard's documents that repeat earlier ones."""
    found, lines, places = [], [], []
    for row in rows:
        own = _unpacked(row["places"], row["n"])
        if row["text"] is None:
            found.append((own[0], own[1], own[2], own[2] + own[3]))
        else:
            places.append(own)
            lines.append((row["text"], row["n_bytes"]))
    if places:
        ids, crcs, firsts, keys = np.concatenate(places, axis=1)
        # An anchor that a single document has can't match another one.
        order = np.lexsort((ids, keys))
        first, last = runs(np.append(True, keys[order][1:] != keys[order][:-1]))
        shared = np.zeros(len(ids), bool)
        shared[order] = np.repeat(ids[order][first] != ids[order][last], last - first + 1)
        texts, at = [], 0
        for (raw, size), own in zip(lines, places):
            part = pa.decompress(raw, size, codec="zstd", asbytes=True).split(b"\n")
            texts += [part[i] for i in np.flatnonzero(shared[at : at + len(part)])]
            at += own.shape[1]
        if texts:
            ids, crcs, firsts = ids[shared], crcs[shared], firsts[shared]
            # Equal stretches are indexed once, for the first document that has them.
            which, different = pd.factorize(np.array(texts, object))
            holders = np.full(len(different), LAST)
            np.minimum.at(holders, which, ids)
            split = b" \n ".join(different).split(b" ")
            numbers = pd.factorize(np.array([b"\n", *split], object))[0]  # the line break is 0
            ends, earliest = earliest_holders(numbers, holders, window)

            # Every stretch takes over what was found for its text, one row for each of its runs.
            begins = np.flatnonzero(numbers == 0)
            low, high = np.searchsorted(ends, begins), np.searchsorted(ends, np.append(begins[1:], len(numbers)))
            times = (high - low)[which]
            own = np.repeat(np.arange(len(which)), times)
            run = np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)
            repeated = earliest[low[which[own]] + run] < ids[own]
            own, run = own[repeated], run[repeated]
            if len(own):  # neighbouring runs are one range
                a, b = runs(np.append(True, (np.diff(run) != 1) | (np.diff(own) != 0)))
                own, start = own[a], firsts[own[a]] + run[a]
                found.append((ids[own], crcs[own], start, start + run[b] - run[a] + window))
    if not found:
        return SPANS.empty_table()
    return pa.Table.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), SPANS)], schema=SPANS)


def find_repeats(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", batch_chars: int = BATCH_CHARS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(id, text_crc, first, end): ranges of words that repeat documents with smaller ids; ranges may overlap."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.col(text_col).alias("text"))
    shards = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // shard_bytes + 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if text.is_valid:
                    held.append((doc_id.as_py(), text.as_py()))
                    size += len(held[-1][1])
                if size > batch_chars:
                    yield from packed(held)
                    held, size = [], 0
        yield from packed(held)

    def packed(held: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
        if rows := list(cut(held, window, shards)):
            yield pa.RecordBatch.from_pylist(rows, STRETCHES)

    def search(rows: pa.Table) -> pa.Table:
        return look_up((row for batch in rows.to_batches() for row in batch.to_pylist()), window)

    cuts = texts.where("text is not null").mapInArrow(stretches, "shard long, places binary, text binary, n int, n_bytes long")
    return cuts.groupBy("shard").applyInArrow(search, "id long, text_crc long, first int, end int")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", **sizes: int) -> DataFrame:
    """``docs`` with ``kept_text`` (the words left, joined by one space), ``n_words`` and ``n_removed``; ``sizes`` as for ``find_repeats``."""

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def shortened(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, ranges):
            words, kept, at, removed = words_of(text.as_py()), [], 0, 0
            for span in own.as_py() or ():
                first, end = max(at, span["first"]), span["end"]
                kept += words[at:first]
                removed += max(0, end - first)
                at = max(at, end)
            rows.append((len(words), removed, b" ".join(kept + words[at:]).decode()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept_text"])

    found = find_repeats(docs, window, id_col, text_col, **sizes)
    spans = found.groupBy("id", "text_crc").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("_ranges"))
    rows = docs.drop("n_words", "n_removed", "kept_text", "_ranges")
    same = (F.coalesce(rows[id_col].cast("long"), F.lit(LAST)) == spans["id"]) & (F.crc32(rows[text_col].cast("binary")) == spans["text_crc"])
    joined = rows.join(spans, same, "left").drop(spans["id"], spans["text_crc"])
    return joined.withColumn("_kept", shortened(text_col, "_ranges")).select(*(F.col(f"`{c}`") for c in rows.columns), "_kept.*")
