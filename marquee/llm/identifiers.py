"""Personal identifiers in texts: strict patterns first, then their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked (octets, check digit, number of digits). These are the seeds.
Each occurrence has lexical patterns: the one and two words before it together with
the identifier's shape. Other tokens with digits are candidates. Seeds give their
patterns a score, the share of a pattern's instances that are believed to be of that
kind; patterns pass it on to their other instances, and so on for a few rounds over
the pattern-instance graph. Candidates that end with a high score are identifiers
that no strict pattern describes, such as a card number with a mistyped digit.

Everything runs as DataFrame expressions. Texts are read once; the graph holds only
identifier-like tokens, aggregated before each join.

Null texts have no spans. Repeated rows get the same spans each. An empty table
gives an empty result. Offsets are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.workspace import run_dir

#: Kinds in report order. Possessive quantifiers and the look-behinds keep the search
#: linear on long runs of matching characters; they don't change what is found.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

#: Any token that holds a digit.
CANDIDATE = r"(?<![^\s])[^\s0-9]*+[0-9][^\s]*+"

#: Parts of a text taken in one go.
PARTS = 500

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def occurrences(text: Column, pattern: str, kind: str) -> Column:
    """All matches as (kind, start, end, value, before); ``before`` is some text in front.

    Matches are put between marks and the text is split there, so every second part
    is a match and the lengths of the parts add up to offsets. Parts are taken in blocks, as
    adding a match copies those of its block: a text may be a table of many thousand numbers.
    """
    parts = F.split(F.regexp_replace(text, f"({pattern})", "\u0001$1\u0001"), "\u0001")

    def step(a: Column, part: Column) -> Column:
        end = a.at + F.char_length(part)
        match = F.struct(F.lit(kind).alias("kind"), a.at.alias("start"), end.alias("end"), part.alias("value"), a.before.alias("before"))
        return F.struct(
            end.alias("at"),
            (~a.inside).alias("inside"),
            F.right(part, F.lit(60)).alias("before"),
            F.when(a.inside, F.concat(a.found, F.array(match))).otherwise(a.found).alias("found"),
        )

    def matches(parts: Column) -> Column:
        def block(a: Column, i: Column) -> Column:
            first = F.struct(a.at.alias("at"), a.inside.alias("inside"), a.before.alias("before"), F.array().cast(SPAN).alias("found"))
            own = F.slice(parts, i * PARTS + 1, F.lit(PARTS))
            return F.aggregate(own, first, step, lambda b: F.struct(b.at.alias("at"), b.inside.alias("inside"), b.before.alias("before"), F.concat(a.found, F.array(b.found)).alias("found")))

        start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / PARTS).cast("int")), start, block, lambda a: F.flatten(a.found))

    return F.transform(F.array(parts), matches)[0]  # splits once, however often the parts are used


def n_digits(value: Column) -> Column:
    return F.char_length(F.regexp_replace(value, "[^0-9]", ""))


def passes_luhn(value: Column) -> Column:
    """Check digit of payment cards: from the right, every second digit doubled, digit sum a multiple of ten."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")

    def weigh(digit: Column, i: Column) -> Column:
        d = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, d: a + d) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda v: n_digits(v).between(16, 19) & passes_luhn(v),
    "phone": lambda v: n_digits(v).between(8, 15),
}


def checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: CHECKS[kind](s.value))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``seeds`` (checked matches by kind, then start) and ``candidates``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The mark itself may stand in a text; another control character takes its place.
    text = F.when(F.contains(text, F.lit("\u0001")), F.regexp_replace(text, "\u0001", "\u0002")).otherwise(text)
    found = [checked(occurrences(text, PATTERNS[k], k), k) for k in KINDS]
    worth = text.rlike("[0-9@]")
    none = F.array().cast(SPAN)
    seeded = docs.drop("seeds", "candidates").withColumn("seeds", F.when(worth, F.concat(*found)).otherwise(none))
    others = F.when(text.rlike("[0-9]"), occurrences(text, CANDIDATE, "candidate")).otherwise(none)
    return seeded.withColumn("candidates", others)


def free_candidates(candidates: Column, seeds: Column) -> Column:
    """Candidates that no seed overlaps."""
    return F.filter(candidates, lambda c: ~F.exists(seeds, lambda s: (s.start < c.end) & (c.start < s.end)))


def patterns(span: Column) -> Column:
    """The words before an identifier with its shape: digits as 9, letters as a."""
    shape = F.regexp_replace(span.value, r"(?<![0-9])[0-9]{1,3}(?![0-9])", "9")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(shape, "[.,;:!?\"')]+$", ""), "[0-9]", "9"), r"\p{L}+", "a")
    last = F.lower(F.regexp_extract(span.before, r"(\S+)\s*$", 1))
    two = F.lower(F.regexp_extract(span.before, r"(\S+\s+\S+)\s*$", 1))
    return F.array(F.concat_ws("\u0001", last, shape), F.concat_ws("\u0001", two, shape))


def learn(scanned: DataFrame, rounds: int = 2, least: float = 0.5, least_instances: int = 3) -> DataFrame:
    """(value, kind, score) of candidate values that their contexts show to be identifiers.

    A pattern counts once ``least_instances`` different values stand in it; values with a
    score of ``least`` or more are returned.
    """
    spark = scanned.sparkSession
    spans = scanned.select(F.explode(F.concat("seeds", free_candidates(F.col("candidates"), F.col("seeds")))).alias("s"))
    edges = spans.select(F.col("s.value").alias("value"), F.col("s.kind").alias("kind"), F.explode(patterns(F.col("s"))).alias("pattern"))
    path = run_dir(spark, "identifier_graph")
    edges.distinct().write.parquet(path)
    edges = spark.read.schema("value string, kind string, pattern string").parquet(path)

    seeds = edges.where("kind != 'candidate'").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    links = edges.select("value", "pattern").distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= least_instances)
    scores = seeds
    for _ in range(rounds):
        believed = links.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("total"))
        strength = believed.join(sizes, "pattern").select("pattern", "kind", (F.col("total") / (F.col("n") + 1)).alias("score"))
        reached = links.join(strength, "pattern").groupBy("value", "kind").agg(F.max("score").alias("score"))
        scores = reached.unionByName(seeds).groupBy("value", "kind").agg(F.max("score").alias("score"))
        path = run_dir(spark, "identifier_scores")
        scores.write.parquet(path)
        scores = spark.read.schema("value string, kind string, score double").parquet(path)
    best = scores.where(F.col("score") >= least).groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.join(seeds, "value", "left_anti").select("value", "best.kind", "best.score")


def find_identifiers(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``seeds`` and ``spans``: all identifiers as (kind, start, end), by kind, then start.

    ``keep_text=False`` leaves the text out, so that it needn't be stored meanwhile.
    """
    spark = docs.sparkSession
    scanned = scan(docs, text_col)
    if not keep_text:
        scanned = scanned.drop(text_col)
    scanned = scanned.withColumn("_row", F.monotonically_increasing_id())
    path = run_dir(spark, "identifiers")
    scanned.write.parquet(path)
    scanned = spark.read.schema(scanned.schema).parquet(path)

    known = learn(scanned)
    free = free_candidates(F.col("candidates"), F.col("seeds"))
    more = scanned.select("_row", F.explode(free).alias("s")).select("_row", "s.*").drop("kind").join(known, "value")
    more = more.groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    bare = F.transform("seeds", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))

    # Only rows with candidates take part in the join; all others pass by it.
    some, none = F.size("candidates") > 0, F.size("candidates") == 0
    joined = scanned.where(some).join(more, "_row", "left")
    order = F.array(*map(F.lit, KINDS))

    def by_kind(a: Column, b: Column) -> Column:
        x, y = (F.struct(F.array_position(order, s.kind), s.start, s.end) for s in (a, b))
        return F.when(x < y, -1).when(x > y, 1).otherwise(0)

    both = F.when(F.col("more").isNull(), bare).otherwise(F.array_sort(F.concat(bare, F.col("more")), by_kind))
    joined = joined.withColumn("spans", both).drop("more")
    return joined.unionByName(scanned.where(none).withColumn("spans", bare)).drop("_row", "candidates")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each identifier replaced by its kind in angle brackets."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        ahead = F.concat(a.out, F.substring(text, a.at + 1, s.start - a.at), F.lit("<"), s.kind, F.lit(">"))
        return F.struct(F.when(s.start >= a.at, ahead).otherwise(a.out).alias("out"), F.greatest(a.at, s.end).alias("at"))

    ordered = F.array_sort(spans, lambda a, b: F.when(a.start != b.start, F.sign(a.start - b.start).cast("int")).otherwise(F.sign(b.end - a.end).cast("int")))
    rest = lambda a: F.concat(a.out, F.substring(text, a.at + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
