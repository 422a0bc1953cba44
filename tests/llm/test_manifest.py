"""The manifest against a plain recursive hash tree, on small invented rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf from its run up to the root."""
    proofs, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for leaf, at in enumerate(place):
            run = at - at % 16
            proofs[leaf] += leaves[run:at] + leaves[at + 1 : run + 16]
        leaves = [h(*leaves[i : i + 16]) for i in range(0, len(leaves), 16)]
        place = [at // 16 for at in place]
    return leaves[0], proofs


def text_of(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_keep_subtrees_together(levels):
    own = manifest.addresses(levels)
    assert sorted(np.concatenate(own)) == list(range(sum(16**k for k in range(levels))))
    assert own[-1][0] == 0
    if levels == 4:  # each lower subtree, sixteen leaves and their parent, is one stretch
        assert all(np.ptp(np.append(own[0][16 * i : 16 * i + 16], own[1][i])) == 16 for i in range(256))


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 1, "": 3, "b": 17, "a": 4096, "é": 5000}  # lone leaves, last runs of one, two rounds
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 20011, None if i % 10 == 3 else f"Text é {i}", source, "extra"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, digest string").repartition(5)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    built = manifest.build_manifest(df, "source", "doc_id", manifest.row_digest("doc_id", "text"), manifest.row_digest("doc_id", changed))
    got = {r.id: r for r in manifest.prove(built).collect()}
    assert len(got) == len(rows)

    by_source = {s: sorted(r for r in rows if r[2] == s) if s is not None else [r for r in rows if r[2] is None] for s in sizes}
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([h(text_of(r[0]), text_of(r[1])) for r in by_source[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    for s, upper in zip(order, above):
        for (doc_id, text, *_), proof in zip(by_source[s], trees[s][1]):
            row = got[doc_id]
            assert (row.leaf, row.subroot, row.root) == (h(text_of(doc_id), text_of(text)), trees[s][0], root)
            assert row.proof_sha256 == h(*proof, *upper)
            assert (row.folded_root == root) == (doc_id % 5 != 0 or text is None)


def test_small_and_repeated_rows(spark):
    one = spark.createDataFrame([(None, "x", "s")], "doc_id long, text string, source string")
    row = manifest.prove(manifest.build_manifest(one, "source", "doc_id", manifest.row_digest("text"))).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:x") and row.proof_sha256 == h()
    twice = manifest.prove(manifest.build_manifest(one.union(one), "source", "doc_id", manifest.row_digest("text"))).collect()
    assert [r.root for r in twice] == [h(h("1:x"), h("1:x"))] * 2
    assert manifest.prove(manifest.build_manifest(one.limit(0), "source", "doc_id", manifest.row_digest("text"))).count() == 0
