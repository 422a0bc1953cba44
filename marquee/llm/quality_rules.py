"""Rules for dropping documents that don't read like prose.

Counting rules catch short and repetitive texts. What passes them is compared with
its language: a text's histogram of character classes and of very common words is
held against the average of all texts in that language, by Jensen-Shannon distance.
Tables, symbol-ridden or all-capital text and word lists stand far from it. Texts
below a minimum length have unreliable histograms and are not judged that way.

Texts are read once; references come from the stored counts (some twenty numbers
per document). Null text counts as empty and fails the length rule. Documents without
language, or in one with few texts, are held against the average of all texts; where there
is no word list, only the character classes are compared. Repeated rows are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.workspace import run_dir

BLANKS = r"[\x20\x09-\x0D]+"

#: Very common words of some languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "das", "von", "den", "ist", "mit"],
    "fr": ["le", "la", "les", "de", "et", "des", "un", "que"],
    "es": ["el", "la", "de", "que", "y", "en", "los", "se"],
}
WORDS_EACH = 8

#: Regular expressions for all characters outside a class.
OUTSIDE = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "mark": r"[^\p{P}\p{S}]+"}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it in a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = 5) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the same text.

    Each window becomes one number: its hash with the low bits replaced by its place.
    Sorted, equal windows are neighbours, so the work grows with n log n.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashes,
        lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size)))),
    )

    def covered(w: Column) -> Column:
        bits = F.char_length(F.bin(F.size(w)))

        def group(key: Column) -> Column:
            return F.call_function("shiftright", key, bits)

        keyed = F.transform(w, lambda h, i: F.call_function("shiftleft", group(h), bits).bitwiseOR(i.cast("long")))

        def places(s: Column) -> Column:
            def place(key: Column, i: Column) -> Column:
                twin = (group(F.get(s, i - 1)) == group(key)) | (group(F.get(s, i + 1)) == group(key))
                return F.when(twin, key - F.call_function("shiftleft", group(key), bits))

            return F.sort_array(F.filter(F.transform(s, place), lambda p: p.isNotNull()))

        def add(a: Column, p: Column) -> Column:
            return F.struct((a.n + F.least(F.lit(size), p + size - a.end)).alias("n"), (p + size).alias("end"))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(let(F.sort_array(keyed), places), start, add, lambda a: a.n)

    distinct = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) > size, distinct).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def common_word_counts(words: Column, lang: Column) -> Column:
    """How often each common word of the text's language occurs; all 0 without a word list."""
    lists = F.create_map(*(F.lit(x) for item in COMMON_WORDS.items() for x in item))
    listed = F.coalesce(F.try_element_at(lists, lang), F.array_repeat(F.lit(""), F.lit(WORDS_EACH)))
    short = F.transform(F.filter(words, lambda w: F.octet_length(w) <= 4), lambda w: F.lower(w))
    return let(short, lambda c: F.transform(listed, lambda w: F.size(F.filter(c, lambda x: x == w)).cast("double")))


def text_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """Per row: the ``keep`` columns, the rule counts and both histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(*keep, text.alias("_text"), F.filter(F.split(text, BLANKS), lambda w: w != "").alias("_words"))
    text, words = F.col("_text"), F.col("_words")
    # Everything but small letters and blanks: little of a text, and all that the classes need.
    marks = F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")
    base = base.select("*", marks.alias("_marks"))
    marks = F.col("_marks")
    counted = base.select(
        *keep,
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.char_length(w)).alias("word_chars"),
        F.char_length(F.regexp_replace(marks, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.array(*(F.char_length(F.regexp_replace(marks, r, "")).cast("double") for r in OUTSIDE.values())).alias("marked"),
        common_word_counts(words, F.col("lang")).alias("common"),
    )

    def with_rest(counts: str, total: str) -> Column:
        """Shares of each class and, last, of everything else."""
        own = F.concat(F.col(counts), F.array(F.col(total) - F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)))
        return F.transform(own, lambda x: F.greatest(x, F.lit(0.0)) / F.greatest(F.col(total), F.lit(1)))

    shares = {"chars": with_rest("marked", "word_chars"), "common": with_rest("common", "n_words")}
    return counted.withColumns(shares).drop("marked")


def fails_counts(least_words: int = 10, most_repeated: int = 20) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def references(counts: DataFrame, least_words: int) -> tuple[DataFrame, list[float] | None]:
    """Mean histograms of sound texts: by language, stored, and the character classes of all; None without any such text."""
    spark, path = counts.sparkSession, run_dir(counts.sparkSession, "text_references")
    sound = counts.where(~fails_counts() & (F.col("n_words") >= least_words))
    sizes = {"chars": len(OUTSIDE) + 1, "common": WORDS_EACH + 1}
    means = [F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(n))).alias(f"{name}_reference") for name, n in sizes.items()]
    sound.groupBy("lang").agg(F.count("*").alias("texts"), *means).write.parquet(path)
    by_lang = spark.read.schema("lang string, texts long, chars_reference array<double>, common_reference array<double>").parquet(path)
    weighted = (F.sum(F.col("texts") * F.get("chars_reference", F.lit(i))) / F.sum("texts") for i in range(sizes["chars"]))
    overall = by_lang.agg(F.array(*weighted)).first()[0]
    return by_lang, None if None in overall else overall


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(
    docs: DataFrame, text_col: str = "text", least_words: int = 40, most_char_distance: float = 0.14, most_word_distance: float = 0.25, least_texts: int = 20
) -> DataFrame:
    """Counts, ``base_failed``, both distances and ``kept`` for each row of ``docs``.

    A language has its own reference from ``least_texts`` sound texts on.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "text_counts")
    counts = text_counts(docs, text_col)
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    by_lang, overall = references(counts, least_words)
    # Stored, so Spark knows how small it is before it chooses the join.
    judged = counts.join(by_lang.where(F.col("texts") >= least_texts).drop("texts"), "lang", "left").withColumns(
        {
            "base_failed": fails_counts(),
            "char_distance": distance(F.col("chars"), F.coalesce("chars_reference", F.lit(overall).cast("array<double>"))),
            "word_distance": distance(F.col("common"), F.col("common_reference")),
        }
    )
    far = (F.col("char_distance") > most_char_distance) | (F.col("word_distance") > most_word_distance)
    verdict = ~F.col("base_failed") & ((F.col("n_words") < least_words) | ~F.coalesce(far, F.lit(False)))
    return judged.withColumn("kept", verdict).drop("chars", "common", "chars_reference", "common_reference")
