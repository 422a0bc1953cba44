"""Packing documents into training sequences of a fixed length.

``token_pieces`` encodes each document, adds the end id, and cuts only what is
longer than a sequence. ``pack`` places pieces by bounded-space best fit: each
piece goes to the open sequence with the least room that still holds it. Open
sequences are found by a bit set keyed by free space, so a placement takes a few
machine operations. At most ``open_limit`` stay open; the fullest closes first.

Pieces are dealt evenly to groups of about ``group_size``, which are packed side
by side, longest piece first. Only a group's last sequences stay part empty, so
the number of sequences is within a fraction of a percent of total / capacity at
any input size, and no task sees more than its group.

Null and empty texts give one piece that holds just the end id. Repeated rows are
packed each for itself. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.encoding import encoder
from marquee.workspace import run_dir


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32 and, if asked for, ids) per piece of at most ``capacity`` tokens."""
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), coder.encode_all(t.as_py() for t in part.column(1))):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        row = (doc_id, n, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append(row + (np.frombuffer(own, "<i4"),) * with_ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    names = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, names)


def best_fit(lengths: list[int], capacity: int, open_limit: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each length, in the order given."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free space
    rooms = 0  # bit r is set if an open sequence has r tokens free
    n_open = 0
    made = 0
    sequences, offsets = [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            if n_open == open_limit:
                fullest = (rooms & -rooms).bit_length() - 1
                with_room[fullest].pop()
                if not with_room[fullest]:
                    rooms ^= 1 << fullest
                n_open -= 1
            room, sequence = capacity, made
            made += 1
            n_open += 1
        sequences.append(sequence)
        offsets.append(capacity - room)
        left = room - length
        if left:
            if not with_room[left]:
                rooms |= 1 << left
            with_room[left].append(sequence)
        else:
            n_open -= 1
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int, n_pieces: int, group_size: int = 50_000, open_limit: int = 16_384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``n_pieces`` is the number of rows, from which the number of groups follows.
    """
    kept = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-n_pieces // group_size))
    dealt = kept.repartition(groups).sortWithinPartitions(F.desc("length"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)  # one group: about group_size rows
        if not held:
            return
        rows = pa.Table.from_batches(held)
        sequences, offsets = best_fit(rows["length"].to_pylist(), capacity, open_limit)
        first = TaskContext.get().partitionId() << 32
        rows = rows.append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first))
        yield from rows.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    schema = kept.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``docs`` cut into pieces and packed: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, tokenizer, capacity, end_id, with_ids=False)
    pieces.write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    return pack(stored, capacity, stored.count())
