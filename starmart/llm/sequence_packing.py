"""Packing token ids into sequences of equal length: concatenate all documents, then cut.

Two passes of prefix sums give each document its place among all tokens. The first runs in
every partition as it encodes its texts. The second runs over the partitions' totals, one
row for each. After that, the sequences are fixed windows over the token places. Each document
is cut at their borders on its own, so no rows move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .token_pieces import batch_encoder

TEXTS = 500  # encoded at once
PIECES = 5_000  # returned at once


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids; only the last one is shorter.

    Each text of ``docs`` (``doc_id, text``) is encoded whole and followed by ``end_id``. Returns
    a row for each piece: ``doc_id``; ``start``, the ids of its document before it;
    ``doc_tokens``, all ids of its document; ``sequence_id``, from 0; ``offset``, its place in the
    sequence; and ``ids``, little-endian unsigned 32-bit integers. Null and empty texts
    have the end id alone. Every row of ``docs`` is a document of its own, even if its
    ``doc_id`` is null or repeats. Other columns are ignored, and no documents give no pieces.
    """
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_json, end_id), f"part int, doc_id {id_type}, before long, n long, ids binary"
    ).checkpoint()  # encoded once; both the totals and the pieces come from these rows
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # ``bases`` has one row for each partition.
    placed = encoded.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("at"), "ids")
    schema = f"doc_id {id_type}, start long, doc_tokens long, sequence_id long, offset int, ids binary"
    return placed.mapInArrow(_cut(length, batch_dtype(tokenizer_json)), schema)


def batch_dtype(tokenizer_json: str) -> str:
    """How ids are kept between the passes: 16 bits wide if the vocabulary allows it."""
    return np.dtype(batch_encoder(tokenizer_json).dtype).newbyteorder("<").str


def _encoded(tokenizer_json: str, end_id: int):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(tokenizer_json)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                ids, n = encoder.encode(some.column(1))
                ids = np.insert(ids, np.cumsum(n), end_id)
                ends = np.cumsum(n + 1)
                cuts = np.append(0, ends * ids.itemsize).astype(np.int64)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                columns = [np.full(len(n), part, np.int32), some.column(0), before + ends - n - 1, n + 1, data.cast(pa.binary())]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "doc_id", "before", "n", "ids"])

    return encoded


def _cut(length: int, dtype: str):
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, id_type = [], batch.schema.field(0).type
            for doc_id, at, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = np.frombuffer(data.as_buffer(), dtype).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, length)
                    end = min(len(ids), start + length - offset)
                    rows.append((doc_id, start, len(ids), sequence, offset, ids[start:end].tobytes()))
                    start = end
                    if len(rows) == PIECES:
                        yield table(rows, id_type)
                        rows = []
            if rows:
                yield table(rows, id_type)

    return cut


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id, ids, doc_ids, ends``.

    ``ids`` are little-endian unsigned 32-bit integers. ``ends`` says where in the sequence the
    piece of each of ``doc_ids`` ends, exclusive.
    """
    piece = F.struct("offset", "doc_id", "ids")
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("p"))
    return parts.select(
        "sequence_id",
        F.expr("aggregate(p.ids, X'', (done, ids) -> concat(done, ids))").alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
        F.expr("transform(p, x -> x.offset + octet_length(x.ids) div 4)").alias("ends"),
    )
