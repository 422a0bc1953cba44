"""Token jobs against the tokenizer itself, on small invented texts."""

from __future__ import annotations

import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import packing, sharding, token_counts, token_files
from marquee.llm.encoding import PieceEncoder, tokenizer_json

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [
    None, "", "  ", "one", "one two  three\n\n four\t", "x<|endoftext|> y <|endoftext|>", "a \x1cb !\x1c!", "it's we'll",
    "ΑΣ é é ́ İ x　", "naïve café \U0001f600", "word " * 3000, "z" * 5000,
    "end. a.b$. c,,\nd.$x! ²; x_. 3.14.\n", "e\u0301. (f), \u0915\u094d. g'll. 's, <|endoftext|>. h.<|endoftext|>", ".,; " * 40 + "a." * 500,
]


def plain_ids(coder: PieceEncoder, text: str | None) -> list[int]:
    return coder.tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name, monkeypatch):
    coder = PieceEncoder(tokenizer_json(name))
    monkeypatch.setattr("marquee.llm.encoding.SLICE_CHARS", 100)
    for text in TEXTS * 2:
        ids = plain_ids(coder, text)
        assert coder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert list(coder.encode_all(TEXTS * 2)) == [coder.encode(text) for text in TEXTS * 2]


@pytest.mark.parametrize("name", FILES)
def test_first_words_stay_known_when_memory_is_full(name, monkeypatch):
    monkeypatch.setattr("marquee.llm.encoding.MEMORY_BYTES", 20_000)
    coder = PieceEncoder(tokenizer_json(name))
    common = "we met these words first"
    coder.encode(common)
    for i in range(60):  # words made up for the test
        text = " ".join("x" + chr(97 + i % 26) * (i // 26 + 1) + chr(97 + j) for j in range(20))
        assert coder.encode(text) == b"".join(t.to_bytes(4, "little") for t in plain_ids(coder, text))
    assert set(common.split()[1:]) <= set(coder.known)
    assert len(coder.known) < 300


def test_counts(spark, docs):
    source = tokenizer_json(FILES[0])
    coder = PieceEncoder(source)
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, source, limit=512).collect()}
    for i, text in enumerate(TEXTS):
        n = len(plain_ids(coder, text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert token_counts.count_tokens(docs.limit(0), source, 512).count() == 0


def test_token_files_round_trip(spark, docs):
    source, path = tokenizer_json(FILES[0]), tempfile.mkdtemp(prefix="ids-") + "/orc"
    coder = PieceEncoder(source)
    token_files.write_token_files(docs, path, source, end_id=2)
    rows = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32("ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*plain_ids(coder, text), 2]
        assert (row.start, row.n_tokens, row.ids, row.crc) == (start, len(ids), ids, crc(ids))
        start += len(ids)


def test_packing_fills_sequences_without_gaps(spark, docs):
    source = tokenizer_json(FILES[1])
    coder = PieceEncoder(source)
    rows = packing.pack_documents(docs, source, 256, end_id=1).collect()
    by_sequence: dict[int, list] = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append(row)
        ids = [*plain_ids(coder, TEXTS[row.doc_id]), 1][row.start : row.start + row.length]
        assert (row.start, row.ids_crc32) == (256 * row.piece, crc(ids))
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 256
    total = sum(r.length for r in rows)
    assert total == sum(len(plain_ids(coder, t)) + 1 for t in TEXTS)
    assert len(by_sequence) <= total // 256 + 2
    assert packing.pack_documents(docs.limit(0), source, 256, end_id=1).count() == 0


def test_best_fit_closes_the_fullest():
    # Sequences of 10 with two open: 6 and 7 are open, 8 closes the one with 7.
    assert packing.best_fit([6, 7, 8, 3, 2], 10, open_limit=2) == ([0, 1, 2, 0, 2], [0, 0, 0, 6, 8])


def test_shards_are_even_stable_and_complete(spark):
    names = [f"s{i}" for i in range(8)]
    table, fewer = sharding.lookup_table(names, 4099), sharding.lookup_table(names[:-1], 4099)
    assert max(map(table.count, range(8))) - min(map(table.count, range(8))) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != 7)
    assert moved < 0.1 * len(table)
    df = spark.range(1000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    sharding.write_shards(df, path, "doc_id", names, 4099)
    back = spark.read.parquet(path)
    assert back.count() == 1000 and back.where("doc_id is null").select("shard").distinct().count() == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 4100)
