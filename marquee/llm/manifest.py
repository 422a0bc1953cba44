"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of one hash tree per source, in the order of their ids; the roots of
all sources, in order, are the leaves of one more tree. Sixteen nodes in a row become the
digest of their texts, level by level, until one is left. With the siblings on its way up,
any row can be checked against the root alone.

Trees of any size are cut into aligned subtrees of 4096 leaves. Each is one row of the
manifest, its nodes in van Emde Boas order: the upper half of the levels first, then the
lower subtrees, each laid out alike. A node and its siblings so lie close together at any
block size, and places follow from arithmetic alone. The roots of the subtrees are the
leaves of the next round, until each tree has one root; proofs go the same way down.

A source with a large share of all rows is many subtrees, built by as many tasks. Rows are
numbered by a parallel sort and one count per source and partition.

Null values have a digest text of their own. A null source is a source, and comes first; so
does a row without id. Rows that share an id follow each other by digest. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.workspace import run_dir

#: Nodes that become one, and levels of nodes in a subtree.
ARITY, LEVELS = 16, 4

#: Leaves of a whole subtree.
SPAN = ARITY ** (LEVELS - 1)

BLOCKS = "tree string, block long, size long, levels int, nodes binary, ids array<long>, claims array<binary>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (binary) over the values in order: each its byte count, a colon and its text, or '-' if null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


@functools.cache
def addresses(levels: int) -> list[np.ndarray]:
    """Van Emde Boas places of a full subtree's nodes, by level from the leaves up."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top, bottom = addresses(levels - levels // 2), addresses(levels // 2)
    trees = ARITY ** len(top)
    starts = sum(map(len, top)) + sum(map(len, bottom)) * np.arange(trees)
    return [np.add.outer(starts, own).ravel() for own in bottom] + top


@functools.lru_cache(maxsize=64)
def layout(leaves: int, levels: int) -> list[np.ndarray]:
    """The same for a subtree with fewer leaves: the nodes it has, in the same order without gaps."""
    counts = [-(-leaves // ARITY**k) for k in range(levels)]
    at = np.concatenate([own[:n] for own, n in zip(addresses(levels), counts)])
    places = np.empty(len(at), np.int64)
    places[np.argsort(at)] = np.arange(len(at))
    return np.split(places, np.cumsum(counts)[:-1])


def build(leaves: bytes, levels: int) -> bytes:
    """All nodes of a subtree over 32-byte ``leaves``, as they are stored; the root comes first."""
    rows = [leaves]
    for _ in range(levels - 1):
        text, run = rows[-1].hex().encode(), 64 * ARITY
        rows.append(b"".join(hashlib.sha256(text[i : i + run]).digest() for i in range(0, len(text), run)))
    nodes = np.empty(sum(map(len, rows)) // 32, "V32")
    for places, row in zip(layout(len(leaves) // 32, levels), rows):
        nodes[places] = np.frombuffer(row, "V32")
    return nodes.tobytes()


def sibling_paths(nodes: bytes, leaves: int, levels: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """For each leaf, level by level, the digest texts of its siblings before and after it."""
    stored = np.frombuffer(nodes, "V32")
    texts = [stored[places].tobytes().hex().encode() for places in layout(leaves, levels)[:-1]]
    run = 64 * ARITY
    for leaf in range(leaves):
        path = []
        for k, text in enumerate(texts):
            above, at = divmod(leaf // ARITY**k, ARITY)
            own = text[run * above : run * (above + 1)]
            path.append((own[: 64 * at], own[64 * (at + 1) :]))
        yield path


class Manifest(NamedTuple):
    """Rounds of stored subtrees: of the sources' trees, and of the tree over the sources (tree, rank, subroot)."""

    rounds: list[DataFrame]
    sources: DataFrame
    top: list[DataFrame]


def _stored(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree`` by ``order``, from 0, and the tree's ``size``."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = _stored(ordered.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    parts = numbered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    starts = parts.select("tree", "part", before.alias("shift"), F.sum("n").over(tree).alias("size"))
    return numbered.join(starts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Subtrees over (tree, rank, size, id, digest, claim), round by round."""

    def subtree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        size, n, levels = rows["size"][0].as_py(), len(rows), LEVELS
        while size <= SPAN and levels > 1 and ARITY ** (levels - 2) >= n:  # a tree ends where one node is left
            levels -= 1
        nodes = build(b"".join(rows["digest"].to_pylist()), levels)
        one = {"tree": rows["tree"][0].as_py(), "block": rows["block"][0].as_py(), "size": size, "levels": levels, "nodes": nodes}
        return pa.Table.from_pylist([one | {"ids": rows["id"].to_pylist(), "claims": rows["claim"].to_pylist()}], schema)

    ids, claims = pa.list_(pa.int64()), pa.list_(pa.binary())
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("levels", pa.int32()), ("nodes", pa.binary()), ("ids", ids), ("claims", claims)])
    rounds = []
    while True:
        rows = leaves.withColumn("block", F.floor(F.col("rank") / SPAN))
        blocks = _stored(rows.groupBy("tree", "block").applyInArrow(subtree, BLOCKS))
        rounds.append(blocks)
        larger = blocks.where(F.col("size") > SPAN)
        if larger.isEmpty():
            return rounds
        size, root = F.ceil(F.col("size") / SPAN), F.substring("nodes", 1, 32)
        leaves = larger.select("tree", F.col("block").alias("rank"), size.alias("size"), F.col("block").alias("id"), root.alias("digest"), F.lit(None).cast("binary").alias("claim"))


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree."""
    ends = [blocks.where(F.col("size") <= SPAN).select("tree", F.substring("nodes", 1, 32).alias("digest")) for blocks in rounds]
    return functools.reduce(DataFrame.unionByName, ends)


def build_manifest(rows: DataFrame, source: str, row_id: str, digest: Column, claim: Column | None = None) -> Manifest:
    """The manifest of ``rows``: ``digest`` is each row's leaf.

    ``claim`` is the digest of a copy of the row that is to be checked later; the row's own by default.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null before all others
    claim = digest if claim is None else claim
    leaves = rows.select(tree.alias("tree"), F.col(row_id).cast("long").alias("id"), digest.alias("digest"), claim.alias("claim"))
    rounds = _grow(ranked(leaves, "id", "digest"))
    roots = _roots(rounds).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _stored(ranked(roots, "source"))
    above = sources.select("tree", "rank", "size", F.col("rank").alias("id"), "digest", F.lit(None).cast("binary").alias("claim"))
    return Manifest(rounds, sources.select(F.col("source").alias("tree"), "rank", F.col("digest").alias("subroot")), _grow(above))


def _one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows of a batch, only one at a time as Python objects: a subtree has thousands of leaves."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


PATH = "array<struct<before:binary,after:binary>>"


def _paths(blocks: DataFrame) -> DataFrame:
    """(tree, id, path, root) of each leaf, for blocks with the ``path`` and ``root`` above them."""
    path = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
    schema = pa.schema([("tree", pa.string()), ("id", pa.int64()), ("path", path), ("root", pa.binary()), ("subroot", pa.binary())])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                own = sibling_paths(row["nodes"], len(row["ids"]), row["levels"])
                found = [[{"before": a, "after": b} for a, b in steps] + row["path"] for steps in own]
                same = {k: [row[k]] * len(found) for k in ("tree", "root", "subroot")}
                yield pa.RecordBatch.from_pydict(same | {"id": row["ids"], "path": found}, schema)

    return blocks.select("tree", "ids", "levels", "nodes", "path", "root", "subroot").mapInArrow(walk, f"tree string, id long, path {PATH}, root binary, subroot binary")


def _descend(rounds: list[DataFrame], start: DataFrame) -> DataFrame:
    """The first round's blocks with what lies above them; ``start``: (tree, path, root, subroot) above each tree."""
    above = None
    for k in reversed(range(len(rounds))):
        blocks = rounds[k].where(F.col("size") <= SPAN).join(start, "tree")
        if above is not None:
            lower = rounds[k].where(F.col("size") > SPAN).join(above.withColumnRenamed("id", "block"), ["tree", "block"])
            blocks = blocks.unionByName(lower)
        if k:
            above = _stored(_paths(blocks))
    return blocks


def prove(manifest: Manifest) -> DataFrame:
    """For each row: (id, leaf, subroot, root, proof_sha256, folded_root), digests as lowercase hex.

    ``proof_sha256`` is over the siblings from the leaf to the root; ``folded_root`` is the
    root that the row's claim and these siblings lead to.
    """
    nothing = F.array().cast(PATH)
    root = _roots(manifest.top).select("tree", nothing.alias("path"), F.col("digest").alias("root"), F.lit(None).cast("binary").alias("subroot"))
    over_sources = _paths(_descend(manifest.top, root)).select(F.col("id").alias("rank"), "path", "root")
    blocks = _descend(manifest.rounds, manifest.sources.join(over_sources, "rank").drop("rank"))
    schema = pa.schema([("id", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root"))])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                above = [(s["before"], s["after"]) for s in row["path"]]
                shared = b"".join(a + b for a, b in above)
                leaves = np.frombuffer(row["nodes"], "V32")[layout(len(row["ids"]), row["levels"])[0]].tobytes().hex()
                proofs, folded = [], []
                for path, claim in zip(sibling_paths(row["nodes"], len(row["ids"]), row["levels"]), row["claims"]):
                    proofs.append(hashlib.sha256(b"".join(a + b for a, b in path) + shared).hexdigest())
                    node = claim.hex()
                    for before, after in path + above:
                        node = hashlib.sha256(before + node.encode() + after).hexdigest()
                    folded.append(node)
                same = {k: [row[k].hex()] * len(folded) for k in ("subroot", "root")}
                own = {"id": row["ids"], "leaf": [leaves[i : i + 64] for i in range(0, len(leaves), 64)]}
                yield pa.RecordBatch.from_pydict(own | same | {"proof_sha256": proofs, "folded_root": folded}, schema)

    columns = blocks.select("ids", "claims", "levels", "nodes", "path", "root", "subroot")
    return columns.mapInArrow(check, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
