"""Distinct raters of any period from one stored summary per month.

A summary is a sketch of the month's users. Sketches of several months combine into that of the
whole period, in which a user counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import UNIX_RANGE, unix_day

#: Binary logarithm of a sketch's size; 15 gives a standard error of 0.5 % in some 30 kB.
SKETCH = 15


def monthly_summaries(ratings: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """(month, users): a sketch per calendar month (UTC) with ratings; only months later than all in ``after``."""
    rows = ratings.where((F.col("timestamp") > 0) & (F.col("timestamp") <= UNIX_RANGE[1]))
    last = after.agg(F.max("month")).first()[0] if after is not None else None
    if last is not None:
        following = F.unix_date(F.add_months(F.lit(last), 1)).cast("long") * 86400
        rows = rows.where(F.col("timestamp") >= following)  # reaches the scan
    return rows.groupBy(F.trunc(unix_day("timestamp"), "month").alias("month")).agg(F.hll_sketch_agg("userId", SKETCH).alias("users"))


def audience(summaries: DataFrame) -> DataFrame:
    """Estimated raters of each month, of the twelve months up to it and of all up to it."""
    earlier = summaries.select(F.col("month").alias("other"), "users")
    pairs = summaries.select("month").join(earlier, F.col("other") <= F.col("month"))  # months, whatever the number of ratings
    own = {"users_est": F.col("other") == F.col("month"), "users_12m_est": F.col("other") > F.add_months("month", -12), "users_to_date_est": F.lit(True)}
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(part, F.col("users")))).alias(name) for name, part in own.items()]
    return pairs.groupBy("month").agg(*counts)
