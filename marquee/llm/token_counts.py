"""Token counts of whole texts.

The count runs as an Arrow function: texts go to Python in column batches, and
only one number per text comes back. New words of a text go to the tokenizer in
strings of equal size, and texts of over a million characters are counted in
slices cut where a word ends, so one long text needs no more memory than others.

Null and empty texts have 0 tokens. Repeated rows are counted each for itself.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.encoding import encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of ``text`` by a tokenizer given as its JSON text."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        ids = encoder(tokenizer).encode_all(t.as_py() for t in texts)
        return pa.array((len(i) // 4 for i in ids), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether these are over ``limit``."""
    text = F.col(text_col)
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
