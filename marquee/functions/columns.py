"""Column expressions: all built-in Spark functions, so they stay JVM-side and
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas

# d-MMM-yyyy: one or two day digits, a three-letter month, a four-digit year.
_DMY_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


# Unix seconds of the first and last second of the years 0001 to 9999.
UNIX_RANGE = (-62_135_596_800, 253_402_300_799)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_date(text: str | Column) -> Column:
    """``d-MMM-yyyy`` text to a date; anything else (bad shape, impossible day) is null.

    The month abbreviation matches in any letter case (Spark parses text fields
    case-insensitively); ``try_to_date`` never raises under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(_DMY_SHAPE), F.try_to_date(t, "d-MMM-yyyy"))


def dmy_text(d: str | Column) -> Column:
    """A date as ``dd-MM-yyyy`` text (null stays null)."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def genre_list(flags: Sequence[tuple[str | Column, str]]) -> Column:
    """Names of the flags equal to 1, in the given order; null flags count as 0.

    ``flags`` pairs each flag column with its genre name.
    """
    items = [F.when(_col(c) == 1, F.lit(name)) for c, name in flags]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def film_genres() -> Column:
    """Genre list of a movie-file row (flag columns named as in the file)."""
    by_genre = {g: f for f, g in schemas.FLAG_GENRE.items()}
    return genre_list([(by_genre[g], g) for g in schemas.GENRES])


def utc_iso_text(unix_seconds: str | Column) -> Column:
    """Unix seconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session time zone.

    The instant is built as a zone-less timestamp from the epoch, so no session
    zone or daylight-saving rule takes part.
    """
    secs = _col(unix_seconds).cast("long")
    ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)")
    )
    return F.date_format(ntz, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def unix_day(unix_seconds: str | Column) -> Column:
    """UTC calendar date of an instant given in unix seconds."""
    return F.date_from_unix_date(F.floor(_col(unix_seconds) / 86400).cast("int"))


def is_blank(text: str | Column) -> Column:
    """True for null text or text that is empty after removing blanks."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == "")


def message_fields(value: str | Column) -> Column:
    """Message bytes or text -> struct of the 28 typed fields.

    A wrongly typed field is null, and so is a time outside the years 0001 to 9999.
    A value that is not exactly one JSON object gives a null struct, so every field
    reads as null. To tell, the text is parsed as the only element of an array; the
    one-element ``transform`` parses it once, however often the result is used.
    """
    text = F.concat(F.lit("["), _col(value).cast("string"), F.lit("]"))
    parsed = F.from_json(text, T.ArrayType(schemas.MESSAGE), {"allowSingleQuotes": "false"})

    def only(found: Column) -> Column:
        time = found[0].getField("timestamp")
        in_range = F.when(time.between(*UNIX_RANGE), time)
        return F.when(F.size(found) == 1, found[0].withField("timestamp", in_range))

    return F.transform(F.array(parsed), only)[0]


def newest(order: Sequence[str | Column], fields: Sequence[str]) -> Column:
    """Aggregate: the ``fields`` of the row that is greatest by ``order``.

    ``max`` over a struct is an algebraic aggregate, so Spark combines it
    map-side before the shuffle: a key holding millions of rows sends one
    partial row per task, never a whole group to one task.
    """
    keys = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    vals = [F.col(f).alias(f) for f in fields]
    return F.max(F.struct(*keys, *vals))
