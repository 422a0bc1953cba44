"""Removal of repeated passages against a search through all pairs of places, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from marquee.llm import repeats


def plain(rows: list[tuple], window: int) -> dict:
    """(words, removed words, kept text) by row number, by definition."""
    first: dict[tuple, int] = {}
    texts = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    ids = [repeats.LAST if i is None else i for i, _ in rows]
    for i, words in zip(ids, texts):
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(first.get(run, repeats.LAST), i)
    result = {}
    for n, (i, words) in enumerate(zip(ids, texts)):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone |= set(range(k, k + window))
        result[n] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def made_texts(seed: int) -> list[tuple]:
    """Invented rows of few different words, so that runs repeat often and in many contexts."""
    rng = random.Random(seed)
    shared = [[rng.choice("abcde") for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [rng.choice("abcdeé\x1c") for _ in range(rng.randint(1, 30))]
        rows.append((i * 37 % 1009, rng.choice([" ", "  ", "\n", "\t"]).join(words)))
    return rows + [(None, rows[5][1]), (None, rows[5][1]), (3, None), (4, ""), (rows[7][0], rows[8][1]), (rows[7][0], rows[7][1]), (2000, "x " * 3000), (2001, "x " * 50)]


def test_index_finds_the_earliest_holder_of_every_run():
    rng = np.random.default_rng(1)
    words = np.append(0, rng.integers(0, 4, 3000))
    stretch = np.cumsum(words == 0) - 1
    ids = rng.integers(0, 50, stretch[-1] + 1)
    earliest: dict[tuple, int] = {}
    runs = [(e, tuple(words[e - 4 : e + 1])) for e in range(5, len(words)) if (words[e - 4 : e + 1] > 0).all()]
    for e, run in runs:
        earliest[run] = min(earliest.get(run, 99), ids[stretch[e]])
    ends, found = repeats.earliest_holders(words, ids, 5)
    assert list(zip(ends, found)) == [(e, earliest[run]) for e, run in runs]


@pytest.mark.parametrize("window, sizes", [(13, {}), (13, {"batch_chars": 500, "shard_bytes": 3000}), (3, {"batch_chars": 200, "shard_bytes": 5000})])
def test_removal_equals_the_definition(spark, window, sizes):
    rows = made_texts(window)
    df = spark.createDataFrame([(i, t, n, "old") for n, (i, t) in enumerate(rows)], "doc_id long, text string, row int, n_words string").repartition(3)
    got = {r.row: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(df, window, **sizes).collect()}
    assert got == plain(rows, window)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
