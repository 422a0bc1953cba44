"""Text operators on small invented documents, against answers known beforehand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import contamination, identifiers, near_copies, quality_model, quality_rules, toxicity


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")


def test_identifiers(spark):
    """All identifiers are made up."""
    texts = [
        None, "", "mail ann.b@x.example.org, or a@b", "from 10.0.0.255 not 10.0.0.256 nor 1.2.3", "card 4111 1111 1111 1111 ok",
        "card 4111 1111 1111 1112 no", "call +1 (234) 555-0199.", "\u0001 é\U0001f600 a@b.c@d.e", "a." * 3000 + "@", "9" * 3000,
    ]
    got = {r.doc_id: r.s for r in identifiers.find_identifiers(frame(spark, texts)).select("doc_id", identifiers.listed(F.col("seeds")).alias("s")).collect()}
    expected = {2: "email:5:24", 3: "ip:5:15", 4: "card:5:24", 6: "phone:5:22", 7: "email:5:10"}
    assert got == {i: expected.get(i, "") for i in range(len(texts))}
    assert identifiers.find_identifiers(frame(spark, texts).limit(0)).count() == 0


def test_contexts_reveal_unlisted_identifiers_and_masking(spark):
    """Made-up card numbers: the last one fails its check digit but stands where cards stand."""
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "4111111111111112"]
    texts = [f"paid with card {c} today" for c in cards] + ["version 2.0 of it"]
    found = identifiers.find_identifiers(frame(spark, texts)).withColumn("masked", identifiers.redacted(F.col("text"), F.col("spans")))
    masked = [r.masked for r in found.orderBy("doc_id").collect()]
    assert masked == ["paid with card <card> today"] * 5 + ["version 2.0 of it"]


def test_quality_rules(spark):
    texts = [None, "", "a b c d e a b c d e x", "one\none\n\n \none two", "#a $b |c| " * 5, "w " * 2000]
    rows = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts, None)).collect()}
    got = {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for i, r in rows.items()}
    assert got == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (11, 11, 0, 0, 10), 3: (4, 12, 0, 1, 0), 4: (15, 35, 20, 0, 15), 5: (2000, 2000, 0, 0, 2000)}
    assert all(r.base_failed and not r.kept for r in rows.values())


@pytest.mark.parametrize("lang", ["en", "fi", None])
def test_odd_language_is_dropped(spark, lang):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(["the", "of", "and", "house", "garden", "river", "stone", "walks", "slowly"]) for _ in range(80)) for _ in range(30)]
    table = " ".join(f"{rng.randint(0, 10**6)}|" for _ in range(80))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(frame(spark, [*prose, table], lang)).collect() if not r.base_failed}
    assert not kept.pop(30) and all(kept.values())
    assert quality_rules.judge(frame(spark, prose, lang).limit(0)).isEmpty()


def test_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = frame(spark, [None, "", f"Intro: {item.upper()}!", "w0 w1 w2", "so short ANSWER, yes", "w1 " * 30])
    items = [(1, item), (2, "Short answer"), (2, "short answer"), (3, None), (4, "?!")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for block_chars in (10**6, 20):  # one automaton, and several
        found = contamination.find_passages(docs, benchmark, block_chars=block_chars)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found.collect()}
        clean = {0: (0, 0, [], []), 1: (0, 0, [], []), 3: (3, 0, [], []), 5: (30, 0, [], [])}
        assert got == clean | {2: (16, 15, ["1"], [(7, 7 + len(item))]), 4: (4, 2, ["2"], [(3, 15)])}
    assert contamination.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"v{i}" for i in range(500)]
    texts: list[str | None] = [None, "", "few words", "few words"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))

    def shingles(text):
        own = (text or "").split()
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    linked: list[set[str]] = [set() for _ in texts]
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] | sets[j])
            if (texts[i] or "") == (texts[j] or "") or both and len(sets[i] & sets[j]) / both >= 0.8:
                if (texts[i] or "") != (texts[j] or ""):
                    linked[i].add(texts[j])
                    linked[j].add(texts[i])
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.join_near_copies(frame(spark, texts)).collect()}
    assert got == {i: (group[i], len(linked[i])) for i in range(len(texts))}


def test_benchmark_text_without_an_id_counts(spark):
    docs = frame(spark, ["so short ANSWER, yes", "nothing here"])
    benchmark = spark.createDataFrame([(None, "short answer")], "item_id int, text string")
    found = contamination.find_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(2, []), (0, [])]


def test_repeated_rows_and_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (1, "d e f"), (3, "g h i"), (3, "g h i"), (None, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in near_copies.join_near_copies(docs).collect())
    assert got == [(1, 1, 1, 0)] * 3 + [(2, 1, 1, 0)] + [(3, 3, 3, 0)] * 2
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a b c"), (1, "d e f"), (3, "g h i")]


def test_compared_texts_are_not_read_again(spark):
    texts = spark.createDataFrame([(1, "a b c"), (2, None), (3, "d e f")], "node long, text string")
    join = near_copies.Join(texts, texts, 5, 0.8)
    before = {r.node: r.shingles for r in join.shingled(texts.where("node < 3").select("node")).collect()}
    join.texts = texts.where("node = 3")
    after = {r.node: r.shingles for r in join.shingled(texts.select("node")).collect()}
    assert sorted(after) == [1, 2, 3] and before == {k: after[k] for k in (1, 2)}
    assert [len(after[k]) for k in (1, 2, 3)] == [1, 0, 1]


def test_prefixes_after_a_merge(spark):
    """Texts 1 and 2 become one class; only the prefix that 3 shares with them still has two."""
    nodes = spark.createDataFrame([(1, [8, 9], 1), (2, [8, 9], 2), (3, [7, 9], 3), (4, [], 4)], "node long, trees array<long>, class long")
    join = near_copies.Join(nodes, nodes, 5, 0.8)
    rows = join.under_prefixes(near_copies.SLOTS)
    join.nodes = nodes.withColumn("class", F.when(F.col("node") == 2, 1).otherwise(F.col("class")))
    left = sorted((r.tree, r.prefix, r.node, r["class"]) for r in join.still_apart(rows).collect())
    assert left == [(1, 9, 1, 1), (1, 9, 2, 1), (1, 9, 3, 3)]
    assert left == sorted((r.tree, r.prefix, r.node, r["class"]) for r in join.under_prefixes(near_copies.SLOTS).collect())


def test_single_links_to_a_crowd_are_found(spark):
    """Each of the last 40 texts is just similar enough to one text of a large class, and to no other."""
    base = [f"v{i}" for i in range(400)]

    def changed(words, places, name):
        return [f"{name}x{i}" if i in places else w for i, w in enumerate(words)]

    crowd = [changed(base, {20 + i % 180, 210 + i % 170}, f"c{i}") for i in range(300)]
    # Of 396 shingles 353 stay, which makes a similarity of 0.804.
    single = [changed(crowd[i], {2, *range(100, 148, 6)}, f"s{i}") for i in range(40)]
    texts = [" ".join(t) for t in crowd + single]
    assert {r.class_id for r in near_copies.join_near_copies(frame(spark, texts)).collect()} == {0}


def test_quality_model_holds_on_held_out_rows(spark):
    rng = random.Random(5)
    good = ["The " + " ".join(rng.choice(["river", "stone", "walks", "slowly", "home"]) for _ in range(30)) + "." for _ in range(150)]
    bad = [" | ".join("$" + str(rng.randint(0, 99)) for _ in range(30)) for _ in range(150)]
    docs = frame(spark, [*good, *bad, None, ""])
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") < 150).cast("int").alias("label"))
    scored = quality_model.score_quality(docs, labels, held_out=F.col("doc_id") % 5 == 0).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 300]
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score > 0.5) == (r.doc_id < 150) for r in held)
    with pytest.raises(ValueError):
        quality_model.score_quality(docs, labels.where("label = 1"), held_out=F.lit(False))


def test_texts_without_label_do_not_move(spark):
    docs = spark.range(3000).selectExpr("nullif(id, 7) doc_id", "'a' text")
    known = spark.range(0, 3000, 100).selectExpr("cast(id as int) doc_id")
    left = {r.doc_id for r in toxicity.perhaps_labelled(docs, known).collect()}
    assert left >= set(range(0, 3000, 100)) and len(left) < 40
    assert toxicity.perhaps_labelled(docs, known.limit(0)).isEmpty()


def test_toxicity_finds_insults_in_long_texts(spark, capsys):
    """Mild made-up insults among neutral words."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("ora", "ile", "unt", "esk")]

    def text(n, insults):
        own = [rng.choice(words) for _ in range(n)]
        for _ in range(insults):
            own.insert(rng.randrange(n), rng.choice(["dimwit", "fool"]))
        return " ".join(own)

    docs = frame(spark, [text(40, 4 * (i % 4 == 0)) for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.train(docs, labels)
    ratios = model.words.frequent.table()
    assert min(ratios["dimwit"], ratios["fool"]) > 2 > max(v for w, v in ratios.items() if w in words)
    odd = frame(spark, [None, "", text(2000, 0), text(2000, 0) + " you dimwit fool " + text(2000, 0)])
    odd = odd.union(odd).withColumn("score", F.lit("own"))

    def scores(m):
        return sorted((r.row.doc_id, round(r.score, 9), r.row.score) for r in toxicity.score_toxicity(odd, m).collect())

    got = scores(model)
    assert [s for _, s, _ in got[:4]] == [0.0] * 4 and got[4][1] < 0.3 < got[6][1] and {own for _, _, own in got} == {"own"}
    # With room for five words in the tasks, the hashes of all others are sent, and no text moves to be scored.
    assert model.words.rare is None and scores(toxicity.train(docs, labels, vocabulary=5)) == got
    toxicity.score_toxicity(odd, toxicity.train(docs, labels, vocabulary=5)).explain()
    assert "Join" not in capsys.readouterr().out
    # Without room for these, they come from the stored table.
    stored = toxicity.train(docs, labels, vocabulary=5, packed=0)
    assert stored.words.rare is not None and scores(stored) == got
    assert toxicity.score_toxicity(odd.limit(0), model).isEmpty()
    with pytest.raises(ValueError):
        toxicity.train(docs, labels.where("label = 0"))
