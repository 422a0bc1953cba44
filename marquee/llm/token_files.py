"""Token ids as ORC files in id order.

Documents are range-partitioned and sorted by id, encoded, and written as ORC:
integer run-length encoding packs the ids, stripes can be read in parallel, and
row indexes and a Bloom filter on the document id let a reader skip stripes that
don't hold the documents it asks for. Each file row also says where its ids start
among those of its partition; adding the totals of the partitions before it gives
its place in the whole corpus without any global sort or running window.

Null text counts as empty: such a document has only the end id. Rows that share
an id follow each other in the order of their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.encoding import encoder

#: Token ids held in Python before they are handed to the writer.
BATCH_IDS = 1_000_000


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", stripe_mb: int = 64
) -> None:
    """Write (id, part, start_in_part, n_tokens, ids) rows as ORC below ``path``."""
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []

        def packed(start: int) -> pa.RecordBatch:
            sizes = np.array([len(ids) // 4 for _, ids in held], np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.frombuffer(b"".join(ids for _, ids in held), "<i4")
            columns = [
                pa.array([i for i, _ in held], pa.int64()),
                pa.array(np.full(len(held), part, np.int32)),
                pa.array(start + bounds[:-1]),
                pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
            ]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        waiting = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), coder.encode_all(t.as_py() for t in batch.column(1))):
                ids += end
                held.append((doc_id.as_py(), ids))
                waiting += len(ids) // 4
                if waiting >= BATCH_IDS:
                    yield packed(start)
                    start, waiting, held = start + waiting, 0, []
        if held:
            yield packed(start)

    (
        ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>")
        .write.option("orc.stripe.size", stripe_mb << 20)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("compression", "zstd")
        .orc(path)
    )


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    values, bounds = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before this one."""
    rows = spark.read.schema("doc_id long, part int, start_in_part long, n_tokens long, ids array<int>").orc(path)
    # One row per file partition, whatever the number of documents.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = totals.select("part", before.alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
