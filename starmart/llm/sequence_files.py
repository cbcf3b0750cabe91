"""Token files: Arrow files whose batches hold fixed-size lists.

The ids of all documents, each followed by an end id, are cut into sequences of equal length.
A batch has up to BATCH sequences in these columns:

* ``tokens``: fixed-size list of the ids, 16 bits wide if the vocabulary allows it;
* ``mask``: fixed-size list of booleans, false for the padding after a file's last id;
* ``doc_ids`` and ``ends``: the documents that end in the sequence and where, exclusive.

As all lists of a column have one length, a memory-mapped file gives any sequence or mask as
a view of its bytes (``SequenceFile``). Every Spark task writes one file, in ascending order
of ``doc_id`` within and across files.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import shuffle_partitions

BATCH = 256
CACHE = 600_000  # known pieces of text; a full cache starts anew


class PieceEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering pieces of text.

    The tokenizer never joins a space and the word after it to the word before, so a text may
    be cut before every single space between two words, and equal pieces have equal ids. New
    pieces are encoded together: among their tokens, each piece starts at one with a space.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.uint16 if max(vocabulary.values()) < 2**16 else np.uint32
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("\u0120")]] = True
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        new = [piece for piece in dict.fromkeys(rest) if piece not in self.pieces]
        if not all(map(self._is_word, [first, *new])):
            # Cut only where single spaces stand between words.
            return b"".join(self._ids(piece).tobytes() for piece in re.split(r"(?<=\S)(?= \S)", text))
        if new:
            if len(self.pieces) > CACHE:
                self.pieces.clear()
                new = list(dict.fromkeys(rest))
            ids = self._ids(" " + " ".join(new))
            starts = np.flatnonzero(self.spaced[ids]).tolist()
            for piece, start, end in zip(new, starts, [*starts[1:], len(ids)], strict=True):
                self.pieces[piece] = ids[start:end].tobytes()
        return self._ids(first).tobytes() + b"".join([self.pieces[piece] for piece in rest])

    @staticmethod
    def _is_word(piece: str) -> bool:
        """Whether the piece neither is empty nor begins or ends with white space."""
        return piece != "" and not piece[0].isspace() and not piece[-1].isspace()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One for each worker process, so that tasks share what is known."""
    return PieceEncoder(tokenizer_json)


def write_sequences(
    docs: DataFrame, folder: str, tokenizer_json: str, length: int = 2048, end_id: int = 0
) -> list[str]:
    """Write the ids of every text of ``docs`` (``doc_id``, an integer, and ``text``) to ``folder``.

    Returns the files in order. Null texts are empty; documents with a null ``doc_id`` come
    first, and those that share one come by text. Each file has an own name for each
    attempt at it, and only files of finished tasks are returned, so lost executors do no
    harm. No documents give no files. Other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part = TaskContext.get().partitionId()
        texts = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1)))
        ids = ((doc_id, encoder.encode(text.as_py() or "")) for doc_id, text in texts)
        if (first := next(ids, None)) is None:
            return
        place, path = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid4().hex}.arrow"
        place.create_dir(path, recursive=True)
        with place.open_output_stream(f"{path}/{name}") as out:
            _write_file(out, chain([first], ids), length, end_id, encoder.dtype)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([f"{folder}/{name}"])], ["part", "file"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
    written = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "part long, file string")
    return [row.file for row in sorted(written.collect())]  # one row for each file


def _write_file(out, docs: Iterator[tuple[int | None, bytes]], length: int, end_id: int, dtype: type) -> None:
    schema = pa.schema([
        ("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())),
    ])
    end = np.array([end_id], dtype).tobytes()
    room = BATCH * length * len(end)

    with pa.ipc.new_file(out, schema) as file:

        def flush(data: bytes, ended: list[tuple[int | None, int]]) -> None:
            ids = np.frombuffer(data, dtype)
            rows = -(-len(ids) // length)
            tokens = np.zeros(rows * length, dtype)
            tokens[: len(ids)] = ids
            last = np.array([place - 1 for _, place in ended], np.int64)
            cuts = pa.array(np.searchsorted(last, np.arange(rows + 1) * length).astype(np.int32))
            file.write(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < len(ids)), length),
                pa.ListArray.from_arrays(cuts, pa.array([doc_id for doc_id, _ in ended], pa.int64())),
                pa.ListArray.from_arrays(cuts, pa.array((last % length + 1).astype(np.int32))),
            ], schema=schema))

        data, ended = bytearray(), []
        for doc_id, ids in docs:
            data += ids + end
            while len(data) > room:
                flush(bytes(data[:room]), ended)
                del data[:room]
                ended = []
            ended.append((doc_id, len(data) // len(end)))
        flush(bytes(data), ended)


class SequenceFile:
    """Random access to the sequences of one local file, without copies."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        self.batches = [self.file.get_batch(i) for i in range(self.file.num_record_batches)]
        self.starts = [0, *accumulate(b.num_rows for b in self.batches)]

    def __len__(self) -> int:
        return self.starts[-1]

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of sequence ``i``; both are views of the file."""
        batch = np.searchsorted(self.starts, i, side="right") - 1
        row = i - self.starts[batch]
        tokens, mask = (self.batches[batch].column(c)[row].values for c in (0, 1))
        return tokens.to_numpy(), mask


def read_documents(spark: SparkSession, files: list[str]) -> DataFrame:
    """What the files hold of each document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, in all files; ``n_tokens`` has the
    end id; the checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, name in zip(*(c.to_pylist() for c in batch.columns)):
                place, path = fs.FileSystem.from_uri(name)
                with place.open_input_file(path) as source:
                    rows = list(_documents(pa.ipc.open_file(source)))
                arrays = [pa.array(c, pa.int64()) for c in zip(*rows)]
                numbers = pa.array(np.full(len(rows), number))
                yield pa.RecordBatch.from_arrays([numbers, *arrays], ["file", "doc_id", "start", "n_tokens", "ids_crc32"])

    names = spark.createDataFrame(list(enumerate(files)), "file long, name string").repartition(max(1, len(files)), "file")
    found = names.mapInArrow(read, "file long, doc_id long, start long, n_tokens long, ids_crc32 long").checkpoint()
    sizes = dict(found.groupBy("file").agg(F.sum("n_tokens")).collect())  # one row for each file
    before = list(accumulate((sizes[i] for i in range(len(files))), initial=0))[:-1]
    offsets = spark.createDataFrame(list(enumerate(before)), "file long, before long")
    return found.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def _documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int | None, int, int, int]]:
    done, size, crc = 0, 0, 0
    for i in range(file.num_record_batches):
        batch = file.get_batch(i)
        length = batch.schema.field("tokens").type.list_size
        tokens = batch.column("tokens").values.to_numpy()
        tokens = tokens[: batch.column("mask").values.true_count]
        doc_ids, ends = batch.column("doc_ids"), batch.column("ends")
        rows = np.repeat(np.arange(batch.num_rows), np.diff(ends.offsets.to_numpy()))
        at = 0
        for doc_id, end in zip(doc_ids.values.to_pylist(), (rows * length + ends.values.to_numpy()).tolist()):
            crc = zlib.crc32(tokens[at:end].astype("<u4"), crc)
            size += end - at
            yield doc_id, done, size, crc
            done, size, crc, at = done + size, 0, 0, end
        crc = zlib.crc32(tokens[at:].astype("<u4"), crc)
        size += len(tokens) - at
