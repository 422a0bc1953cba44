"""Token alignment against a plain search over all pairs of tokens, on texts made up for the test."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import alignment
from marquee.llm.encoding import tokenizer_json

TEXTS = [
    None, "", " ", "one", "one two  three\n\n four\t", "x<|endoftext|> y </s>", "a \x1cb !\x1c!\r\n  it's\n \n we'll ", "ΑΣ é é ́ İ x　 y",
    "naïve café \U0001f600 漢字かな交じり文", "has▁the mark", "word " * 300, "z" * 900, "}\r\n\r\n\t);\r", "one two  three", "one two  three", "\n\nline\n", "  \x00 \x85 a\xa0 b",
]


def plain(text: str | None, own: alignment.Aligner) -> tuple[list, list] | None:
    """Tokens as (id, start, end) on both sides."""
    if not text:
        return None
    sides, raw = [], (" " + text).encode()
    for ids, table in ((own.left.encode(" " + text, add_special_tokens=False).ids, own.left_bytes), (own.right.encode(text), own.right_bytes)):
        if b"".join(table[i] for i in ids) != raw:
            return None
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    return sides[0], sides[1]


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_alignment_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    tokenizer, model = tokenizer_json("byte_bpe_50k.json"), alignment.model_bytes("piece_bpe_32k.model")
    own = alignment.Aligner(tokenizer, model)
    links, groups = [], []
    for text in TEXTS:
        left, right = plain(text, own) or ([], [])
        links.append([(a, b) for a, i, j in left for b, k, m in right if i < m and k < j])
        cuts = sorted({t[2] for t in left} & {t[2] for t in right})
        parts = [[",".join(str(t[0]) for t in side if i < t[2] <= j) for side in (left, right)] for i, j in zip([0, *cuts], cuts)]
        groups.append(["|".join(p) for p in parts])
    counts = Counter(pair for own_links in links for pair in set(own_links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}

    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string").repartition(3)
    got = {r.id: r for r in alignment.align_tokens(df, tokenizer, model).collect()}
    for i, text in enumerate(TEXTS):
        left, right = plain(text, own) or ([], [])
        want = (len(left), len(right), len(groups[i]), len(links[i]), sum(counts[p] == best[p[0]] for p in links[i]), sum(counts[p] for p in links[i]))
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].n_best, got[i].count_sum) == want, text
        assert got[i].groups == (hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "")
    assert got[9].n_a == 0 and got[8].n_groups > 3  # the mark stands for a blank and isn't given back
    assert alignment.align_tokens(df.limit(0), tokenizer, model).count() == 0


def test_groups_of_chained_tokens():
    # Ends 2 4 6 8 against 3 5 7 8: every token overlaps the next one, so all are one group.
    assert set(alignment.groups_of(np.array([2, 4, 6, 8]), np.array([3, 5, 7, 8]))) == {7}
    assert alignment.groups_of(np.array([2, 5]), np.array([2, 3, 5])).tolist() == [2, 4, 2, 4, 4]
