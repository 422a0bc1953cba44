"""Joining texts that share most of their five-word shingles.

Copies are taken together first: equal texts get one representative. Each
representative has MinHash signatures arranged as a forest: per tree, a label of eight
slots of eight bits. Sorted, the labels form a prefix trie; texts under a common prefix
are candidates. Matching starts with long prefixes, and the similarities found tell how
many links such prefixes miss; prefixes are shortened until the estimated recall is
reached. Every link is verified on the shingle sets themselves.

No group is expanded into all its pairs. Under each prefix, texts are first compared
with the one that shares most prefixes with others, usually what the rest was copied
from. What that links is one class from then on. Only texts that still stand apart from
their neighbours' class are compared with all of them, so that no link between classes
is missed. Where a class is a crowd, this is done in blocks of bounded size, on the shingle
sets of the whole class, and each text gives one row per block however many links it has.

Null text counts as empty; empty texts are copies of each other. Texts of fewer than five
words are one shingle. Repeated rows are copies; an id with several texts is joined text by text. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.memory import remembered
from marquee.workspace import run_dir

#: Trees of the forest and slots of a label, each slot one byte.
TREES, SLOTS = 20, 8

#: Standard error of ``likeness`` for texts about as similar as links must be.
ERROR = 0.03

#: Shingles signed in one go, or on one side of a block of comparisons.
BLOCK = 500_000

#: Texts on one side of a block of comparisons.
BLOCK_TEXTS = 2000

#: Possible links between two classes under a prefix from which on they are compared in blocks.
CROWD = 50

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2**32, TREES * SLOTS, dtype=np.uint32) | np.uint32(1)
SUMMANDS = _random.integers(0, 2**32, TREES * SLOTS, dtype=np.uint32)


class WordHashes(dict):
    """64-bit hashes of words, kept while there is room."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return value


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; none for a text without words."""
    hashes = remembered(WordHashes, WordHashes)
    words = np.array([hashes[w] for w in (text or "").split()], np.uint64)
    n = max(1, len(words) - size + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of TREES labels for each set, none of them empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    slots = np.empty((len(sets), TREES * SLOTS), np.uint8)
    for i, (a, b) in enumerate(zip(FACTORS, SUMMANDS)):
        least = np.minimum.reduceat(hashes * a + b, starts)
        slots[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return slots.view(">i8").astype(np.int64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``left`` shares with each set of ``right``."""
    values, places = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows, others = (np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right))
    columns, other_columns = places[: len(rows)], places[len(rows) :]
    holders = np.bincount(other_columns, minlength=len(values))

    # Rare members are joined one by one, frequent ones multiplied as matrices.
    rare = holders[columns] <= 32
    times = holders[columns[rare]]
    first = (np.cumsum(holders) - holders)[columns[rare]] - (np.cumsum(times) - times)
    met = others[np.argsort(other_columns, kind="stable")][np.repeat(first, times) + np.arange(times.sum())]
    shared = np.bincount(np.repeat(rows[rare], times) * len(right) + met, minlength=len(left) * len(right))
    shared = shared.reshape(len(left), len(right))
    frequent = np.flatnonzero(holders > 32)
    for at in range(0, len(frequent), 2000):
        part = frequent[at : at + 2000]
        number = np.full(len(values), -1)
        number[part] = np.arange(len(part))
        sides = []
        for own, cols, n in ((rows, columns, len(left)), (others, other_columns, len(right))):
            held = number[cols] >= 0
            side = np.zeros((n, len(part)), np.float32)
            side[own[held], number[cols[held]]] = 1
            sides.append(side)
        shared += (sides[0] @ sides[1].T).astype(np.int64)
    return shared


def sign(docs: DataFrame, size: int) -> DataFrame:
    """(row, copy, trees) for (row, text): ``copy`` is equal for equal texts; no trees without words."""
    schema = pa.schema([("row", pa.int64()), ("copy", pa.binary()), ("trees", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, sets, held = [], [], [], 0
            for row, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids.append(row.as_py())
                copies.append(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest())
                sets.append(shingles(text, size))
                held += len(sets[-1])
                if held > BLOCK:
                    yield rows(ids, copies, sets)
                    ids, copies, sets, held = [], [], [], 0
            if ids:
                yield rows(ids, copies, sets)

    def rows(ids: list, copies: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        signed = iter(signatures(full)) if full else iter(())
        trees = [next(signed) if len(s) else [] for s in sets]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((ids, copies, trees), schema)], schema=schema)

    return docs.mapInArrow(run, "row long, copy binary, trees array<long>")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two signatures: an estimate of the texts' similarity."""

    def differing(i: int) -> Column:
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(mask))
        return F.bit_count(x)

    return 1 - reduce(operator.add, map(differing, range(TREES))) / (TREES * SLOTS)


class Join:
    """State of one join: representatives with their classes, and the links found."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, size: int, least: float):
        self.spark, self.texts, self.size, self.least = texts.sparkSession, texts, size, least  # texts: (node, text)
        self.nodes = nodes  # (node, trees, class)
        self.links: DataFrame | None = None  # (a, b, similarity)
        self.sets: DataFrame | None = None  # (node, shingles, size) of the texts compared so far

    def stored(self, df: DataFrame) -> DataFrame:
        path = run_dir(self.spark, "near_copies")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def under_prefixes(self, depth: int) -> DataFrame:
        """(tree, prefix, node, class) where texts of several classes share a prefix."""
        labels = self.nodes.select("node", "class", F.posexplode("trees").alias("tree", "label"))
        return self.apart(labels.select("node", "class", "tree", F.shiftrightunsigned("label", 8 * (SLOTS - depth)).alias("prefix")))

    def apart(self, rows: DataFrame) -> DataFrame:
        """Of (tree, prefix, node, class) rows, those under prefixes that several classes share."""
        shared = rows.groupBy("tree", "prefix").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y")
        return self.stored(rows.join(shared.select("tree", "prefix"), ["tree", "prefix"]))

    def still_apart(self, rows: DataFrame) -> DataFrame:
        """What ``under_prefixes`` gives after a merge, from the rows it gave before: classes only grow together."""
        return self.apart(rows.drop("class").join(self.nodes.select("node", "class"), "node"))

    def shingled(self, nodes: DataFrame) -> DataFrame:
        """(node, shingles, size) of the texts in ``nodes``, each named once.

        Sets are kept, so that only texts not compared before are looked up among all texts.
        """
        size = self.size

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 200):
                    part = batch.slice(at, 200)
                    own = [np.unique(shingles(t.as_py(), size)).view(np.int64) for t in part.column(1)]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own, pa.list_(pa.int64()))], names=["node", "shingles"])

        nodes = self.stored(nodes)
        new = nodes if self.sets is None else self.stored(nodes.join(self.sets.select("node"), "node", "left_anti"))
        found = self.texts.join(new, "node", "left_semi").mapInArrow(sets, "node long, shingles array<long>")
        found = self.stored(found.withColumn("size", F.size("shingles")))
        self.sets = found if self.sets is None else self.sets.unionByName(found)
        return self.sets.join(nodes, "node", "left_semi")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Links among (a, b) pairs: those whose shingle sets are similar enough."""
        pairs = self.stored(pairs)
        found = self.shingled(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()).select("node", "shingles")
        both = pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
        common = F.size(F.array_intersect("x", "y"))
        links = both.select("a", "b", (common / (F.size("x") + F.size("y") - common)).alias("similarity"))
        return self.stored(links.where(F.col("similarity") >= self.least))

    def compare(self, near: DataFrame) -> DataFrame:
        """For distinct (node, class) rows: the links of each text to all others of that class.

        Gives (node, other, similarity, n_links) for each block in which a text has links:
        their number, and the most similar text.
        """
        least = self.least
        schema = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64()), ("n_links", pa.int64())])

        def block(rows: pa.Table) -> pa.Table:
            asks, nodes = rows["asks"].to_numpy(), rows["node"].to_numpy()
            sets = [s.values.to_numpy() for s in rows["shingles"]]
            if asks.all() or not asks.any():  # a part can be empty
                return schema.empty_table()
            x, y, sizes = np.flatnonzero(asks), np.flatnonzero(~asks), np.array([len(s) for s in sets])
            shared = overlaps([sets[k] for k in x], [sets[k] for k in y])
            similarity = shared / (sizes[x][:, None] + sizes[y] - shared)
            similarity[nodes[x][:, None] == nodes[y]] = -1
            n_links, best = (similarity >= least).sum(axis=1), similarity.argmax(axis=1)
            found = pa.table({"node": nodes[x], "other": nodes[y][best], "similarity": similarity.max(axis=1), "n_links": n_links}, schema)
            return found.filter(pa.array(n_links > 0))

        members = self.nodes.join(near.select("class").distinct(), "class", "left_semi").select("node", "class")
        sides = near.select("node", "class", F.lit(True).alias("asks")).unionByName(members.withColumn("asks", F.lit(False)))
        found = self.shingled(sides.select("node").distinct())
        rows = sides.join(found.select("node", "size"), "node")

        def parts(side: Column) -> Column:
            return F.ceil(F.greatest(F.sum(F.when(side, F.col("size"))) / BLOCK, F.count_if(side) / BLOCK_TEXTS)).cast("int")

        # Each part of the asking texts meets each part of the class in a block of its own.
        rows = rows.join(rows.groupBy("class").agg(parts(F.col("asks")).alias("m"), parts(~F.col("asks")).alias("n")), "class")
        own = [F.array(F.pmod(F.xxhash64("node"), F.col(c)).cast("int")) for c in ("m", "n")]
        every = [F.sequence(F.lit(0), F.col(c) - 1) for c in ("m", "n")]
        rows = rows.withColumn("i", F.explode(F.when(F.col("asks"), own[0]).otherwise(every[0])))
        rows = rows.withColumn("j", F.explode(F.when(F.col("asks"), every[1]).otherwise(own[1])))
        # The sets come last, and the blocks of a large class are to spread over all tasks.
        rows = rows.join(found.select("node", "shingles"), "node")
        blocks = rows.select("class", "i", "j", "asks", "node", "shingles").repartition("class", "i", "j").groupBy("class", "i", "j")
        return self.stored(blocks.applyInArrow(block, "node long, other long, similarity double, n_links long"))

    def merge(self, links: DataFrame) -> None:
        """Add links and give every node the smallest node of its class."""
        self.links = links if self.links is None else self.links.unionByName(links)
        classes = self.nodes.select("node", "class")
        ends = links.join(classes.toDF("a", "u"), "a").join(classes.toDF("b", "v"), "b").where("u != v")
        edges = self.stored(ends.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*").distinct())
        least = self.stored(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("to")))
        while True:
            near = edges.join(least.toDF("v", "to"), "v").groupBy("u").agg(F.min("to").alias("near"))
            moved = least.join(near, "u").select("u", F.least("to", "near").alias("next"), F.col("to").alias("was"))
            moved = self.stored(moved)
            jumped = moved.join(moved.select(F.col("u").alias("next"), F.col("next").alias("then")), "next")
            least_next = self.stored(jumped.select("u", F.col("then").alias("to"), (F.col("then") != F.col("was")).alias("changed")))
            least = least_next.select("u", "to")
            if least_next.where("changed").isEmpty():
                break
        renamed = self.nodes.join(least.toDF("class", "to"), "class", "left")
        self.nodes = self.stored(renamed.select("node", "trees", F.coalesce("to", "class").alias("class")))

    def link_with(self, rows: DataFrame, chosen: DataFrame) -> None:
        """Compare each text with the ``first`` one chosen for its prefix, unless they are of one class."""
        trees = self.nodes.select("node", "trees")
        stars = rows.join(chosen, ["tree", "prefix"]).where(F.col("class") != F.col("first.class"))
        stars = stars.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
        stars = stars.join(trees.toDF("a", "s"), "a").join(trees.toDF("b", "t"), "b").where(likeness(F.col("s"), F.col("t")) >= self.least - 3 * ERROR)
        self.merge(self.verify(stars.select("a", "b")))

    def match(self, depth: int) -> None:
        """Find the links under common prefixes of ``depth`` slots."""
        rows = self.under_prefixes(depth)
        central = rows.groupBy("node").agg(F.count("*").alias("n"))
        self.link_with(rows, rows.join(central, "node").groupBy("tree", "prefix").agg(F.max(F.struct("n", "node", "class")).alias("first")))

        # Many near copies are alike without being like the central one. Each tree names other
        # texts to compare with, so that such copies find their class among a few dozen.
        rows = self.still_apart(rows)
        named = [F.max(F.struct(F.xxhash64("node", "tree", F.lit(i)), "node", "class")) for i in range(3)]
        self.link_with(rows, rows.groupBy("tree", "prefix").agg(F.array(*named).alias("named")).select("tree", "prefix", F.explode("named").alias("first")))

        rows = self.still_apart(rows)
        place = ["tree", "prefix", "class"]
        sizes = rows.groupBy(place).agg(F.count("*").alias("size"))
        placed = rows.join(sizes, place)
        rows = placed.join(self.nodes.select("node", "trees"), "node")
        # The class of most texts under a prefix is not compared within itself.
        largest = rows.groupBy("tree", "prefix").agg(F.max(F.struct("size", "class")).alias("largest"))
        apart = rows.join(largest, ["tree", "prefix"]).where(F.col("class") != F.col("largest.class")).drop("largest")
        x, y = apart.alias("x"), rows.alias("y")
        few = F.col("x.size") * F.col("y.size") <= CROWD
        near = likeness(F.col("x.trees"), F.col("y.trees")) >= self.least - 3 * ERROR
        same = (F.col("x.tree") == F.col("y.tree")) & (F.col("x.prefix") == F.col("y.prefix")) & (F.col("x.class") != F.col("y.class"))
        # Texts that share prefixes in several trees meet in the first of these only.
        shared = F.zip_with("x.trees", "y.trees", lambda s, t: F.shiftrightunsigned(s.bitwiseXOR(t), 8 * (SLOTS - depth)) == 0)
        meet = F.array_position(shared, True) == F.col("x.tree") + 1
        pairs = x.join(y, same & few & near & meet).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        links = self.verify(pairs)

        # A text that faces a crowd may hang on a single link to any of its texts.
        crowds = sizes.where(F.col("size") ** 2 > CROWD).toDF("tree", "prefix", "crowd", "crowd_size")
        smaller = F.struct("size", "class") < F.struct(F.col("crowd_size").alias("size"), F.col("crowd").alias("class"))
        facing = placed.join(crowds, ["tree", "prefix"]).where(smaller & (F.col("size") * F.col("crowd_size") > CROWD))
        facing = self.stored(facing.select("node", F.col("crowd").alias("class")).distinct())
        if not facing.isEmpty():
            found = self.compare(facing)
            links = links.unionByName(found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), "similarity"))
        self.merge(links)

    def missed(self, depth: int) -> float:
        """Estimated share of links that prefixes of ``depth`` slots miss."""
        hit = 1 - F.pow(1 - F.pow("similarity", F.lit(depth)), F.lit(TREES))
        share = self.links.agg((F.sum(1 / hit - 1) / F.sum(1 / hit)).alias("missed")).first().missed
        return share or 0.0


def numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` with a number for each row in ``row``, the same at each reading."""
    path = run_dir(docs.sparkSession, "numbered")
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def join_rows(rows: DataFrame, size: int = 5, least: float = 0.8, recall: float = 0.998, count_links: bool = True) -> DataFrame:
    """For each of the ``numbered`` rows (row, doc_id, text): the columns of ``join_near_copies``, ``row`` and ``first``.

    ``first`` is true for one row of each class, one with the smallest id. Ids may be null or
    stand for several texts. Without ``count_links``, which takes a comparison of all texts within
    each class, ``n_links`` is null.
    """
    join = Join(rows.select(F.col("row").alias("node"), "text"), rows, size, least)
    signed = join.stored(sign(rows.select("row", "text"), size))
    named = join.stored(signed.select("row", "copy").join(rows.select("row", "doc_id"), "row"))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    copies = join.stored(named.groupBy("copy").agg(lowest.alias("own")).select("copy", "own", F.col("own.row").alias("node")))
    unique = signed.withColumnRenamed("row", "node").join(copies.select("node"), "node", "left_semi")
    join.nodes = join.stored(unique.select("node", "trees", F.col("node").alias("class")))
    depth = SLOTS - 1
    join.match(depth)
    while depth > 3 and join.missed(depth) > 1 - recall:
        depth = next((d for d in range(depth - 1, 3, -1) if join.missed(d) <= 1 - recall), 3)
        join.match(depth)
    nodes = join.nodes.select("node", "class")
    if count_links:  # all links of a text lie within its class, so they are counted there once classes are final
        several = nodes.groupBy("class").agg(F.count("*").alias("size")).where("size > 1")
        linked = join.compare(join.stored(nodes.join(several, "class", "left_semi")))
        nodes = nodes.join(linked.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
    else:
        nodes = nodes.withColumn("n_links", F.lit(None).cast("long"))
    known = copies.join(nodes, "node")
    known = known.join(known.groupBy("class").agg(F.min("own").alias("lowest")), "class")
    ids = [F.col("lowest.doc_id").alias("class_id"), F.col("own.doc_id").alias("text_id")]
    first = (F.col("row") == F.col("lowest.row")).alias("first")
    n_links = F.coalesce("n_links", F.lit(0)) if count_links else F.col("n_links")
    return named.join(known, "copy").select("row", "doc_id", *ids, n_links.alias("n_links"), first)


def join_near_copies(docs: DataFrame, size: int = 5, least: float = 0.8, recall: float = 0.998, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``class_id``, ``text_id`` and ``n_links``.

    ``class_id`` is the smallest id among all texts connected by links of similarity
    ``least`` or more, ``text_id`` the smallest id with exactly this text, and ``n_links`` the
    number of different texts this one is linked to. Rows without an id can't be referred to
    and are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return join_rows(numbered(texts), size, least, recall).select("doc_id", "class_id", "text_id", "n_links")
