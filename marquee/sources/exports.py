"""Import of delimited exports that arrive as lines of bytes.

An export has three headerless Latin-1 files: users and movies with ``|`` between
fields, ratings with tabs. A field that starts with a double quote runs to its closing
quote; separators inside are text and a doubled quote is one quote. Blanks and
backslashes are kept as they are.

Lines of a file reader would do as well, but bad lines are to be kept with their
number, so the fields are taken from each line by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas

#: File name -> separator, fields in file order, and the ids that a line must have.
FILES = {
    "users": ("|", schemas.VIEWERS, ["userId"]),
    "movies": ("|", schemas.FILMS, ["movieId"]),
    "ratings": ("\t", schemas.FILM_RATINGS, ["userId", "movieId"]),
}

#: Fields of all files; the unused video date is left out.
FIELDS = {f.name: f.dataType for _, schema, _ in FILES.values() for f in schema if f.name != "video_release_date"}


def split_fields(line: Column, sep: str) -> Column:
    """The fields of a delimited line, without the quotes around them."""
    s = "\\" + sep if sep == "|" else sep
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f'{s}("(?:[^"]|"")*+"[^{s}]*|[^{s}]*)'), F.lit(1))
    quoted = '^"((?:[^"]|"")*+)"(.*)$'

    def bare(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(quoted), F.concat(inside, F.regexp_extract(field, quoted, 2))).otherwise(field)

    return F.transform(fields, bare)


def typed(field: Column, kind: T.DataType) -> Column:
    """An empty field is null, and so is a number field without a whole number in range."""
    if isinstance(kind, T.StringType):
        return F.nullif(field, F.lit(""))
    return F.when(field.rlike("^[+-]?[0-9]+$"), field).try_cast(kind)


def import_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file, valid, all fields, line) for (line_id, file, line) with lines as bytes.

    A line is valid if it has exactly the fields of its file and no id is null; all fields
    of an invalid line are null. Null and empty lines, and those of other files, give no row.
    """
    text = F.decode("line", "ISO-8859-1")
    split = F.when(F.col("file") == "ratings", split_fields(text, "\t")).otherwise(split_fields(text, "|"))
    known = lines.where(F.col("file").isin(*FILES) & (F.octet_length("line") > 0)).withColumn("_fields", split)

    def record(schema: T.StructType, ids: list[str]) -> Column:
        values = {f.name: typed(F.get("_fields", F.lit(i)), f.dataType) for i, f in enumerate(schema)}
        whole = F.size("_fields") == len(schema)
        for name in ids:
            whole = whole & values[name].isNotNull()
        fields = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in FIELDS.items()]
        return F.when(whole, F.struct(*fields))

    one = F.coalesce(*(F.when(F.col("file") == name, record(schema, ids)) for name, (_, schema, ids) in FILES.items()))
    parsed = known.select("line_id", "file", "line", one.alias("_record"))
    return parsed.select("line_id", "file", F.col("_record").isNotNull().alias("valid"), "_record.*", "line")
