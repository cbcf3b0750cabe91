"""Benchmark passages in training documents, found with a positional inverted index.

Documents are cut into segments of some million words. For every segment and word, the
index has a posting list: the places of the word, counted through the segment. Test items
are cut into windows of consecutive words. A window occurs where the posting lists of its
words, each moved back by the word's offset in the window, have a place in common. The lists
are intersected from the shortest on, so frequent words are only looked up at the few places
that rare ones leave. A window whose words all stand within ``slop`` places of theirs is a
proximity match.

Segments are searched in parallel. Test items are passed to them in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_dir

WINDOW = 10
SEGMENT_WORDS = 2_000_000
BLOCK_WORDS = 2_000_000
GAP = 64  # free places between two documents, more than a window and its slop can span

#: A-Z become a-z; other ASCII characters than letters and digits become spaces.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
#: No text has this word; its posting list holds the places where the documents start.
_START = b""


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


def index_documents(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``docs`` to ``folder``.

    Returns the documents, ``segment, first, doc_id, n_words``, where ``first`` is the place
    of the first word, and the posting lists, ``segment, word, places``. Null texts have no
    words. Every row of ``docs`` is a document of its own, even if its ``doc_id`` is null or
    repeats.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"kind string, segment long, doc_id {id_type}, first int, n_words int, word binary, places array<int>"

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, lengths, words = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                words += (found := words_of(text.as_py()))
                lengths.append(len(found))
                if len(words) >= SEGMENT_WORDS:
                    yield from _segment(segment, ids, lengths, words, batch.schema.field(0).type)
                    segment += 1
                    ids, lengths, words = [], [], []
        if ids:
            yield from _segment(segment, ids, lengths, words, batch.schema.field(0).type)

    rows = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(indexed, schema)
    rows.write.partitionBy("kind").parquet(folder)
    found = docs.sparkSession.read.schema(schema).parquet(folder)
    return (
        found.where("kind = 'document'").select("segment", "first", "doc_id", "n_words"),
        found.where("kind = 'word'").select("segment", "word", "places"),
    )


def _segment(segment: int, ids: list, lengths: list[int], words: list[bytes], id_type) -> Iterator[pa.RecordBatch]:
    n = np.array(lengths)
    first = np.cumsum(n + GAP) - n - GAP
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    word = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    places = (np.arange(len(words)) + np.repeat(np.arange(len(n)) * GAP, n)).astype(np.int32)
    places = places[np.argsort(word, kind="stable")]
    ends = np.append(0, np.cumsum(np.bincount(word, minlength=len(numbers)))).astype(np.int32)
    names = ["kind", "segment", "doc_id", "first", "n_words", "word", "places"]

    def batch(kind: str, size: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        kinds = {"doc_id": id_type, "first": pa.int32(), "n_words": pa.int32(), "word": pa.binary(), "places": pa.list_(pa.int32())}
        columns |= {"kind": pa.array([kind] * size), "segment": pa.array(np.full(size, segment))}
        return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(size, kinds[c]) for c in names], names)

    yield batch("document", len(ids), {"doc_id": pa.array(ids, id_type), "first": pa.array(first.astype(np.int32)), "n_words": pa.array(n.astype(np.int32))})
    terms = list(numbers)
    yield batch("word", 1, {"word": pa.array([_START]), "places": pa.array([first.tolist()], pa.list_(pa.int32()))})
    for at in range(0, len(terms), 50_000):
        some = terms[at : at + 50_000]
        cut = ends[at : at + len(some) + 1]
        lists = pa.ListArray.from_arrays(pa.array(cut - cut[0]), pa.array(places[cut[0] : cut[-1]]))
        yield batch("word", len(some), {"word": pa.array(some, pa.binary()), "places": lists})


class Windows:
    """The windows of a block of test items, with their words as numbers."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        numbers = {_START: 0}
        rows, self.items, self.offsets = [], [], []
        for item, words in items:
            own = [numbers.setdefault(w, len(numbers)) for w in words]
            for at in range(max(1, len(own) - WINDOW + 1)):
                part = own[at : at + WINDOW]
                rows.append(part + [-1] * (WINDOW - len(part)))
                self.items.append(item)
        self.numbers = numbers
        self.words = np.array(rows, np.int64).reshape(-1, WINDOW)


def find_windows(windows: Windows, postings: dict[int, np.ndarray], slop: int) -> Iterator[tuple]:
    """(first place of the document, item, start in it, number of words, whether exact) of each window found.

    ``postings``: the sorted places of each word in a segment, by its number.
    """
    starts = postings[0]
    lengths = np.zeros(len(windows.numbers) + 1, np.int64)
    for number, places in postings.items():
        lengths[number] = len(places)
    lengths[-1] = np.iinfo(np.int64).max  # where a short item has no word
    frequency = lengths[windows.words]
    for row in np.flatnonzero((frequency > 0).all(axis=1)).tolist():
        words = windows.words[row]
        n = int((words >= 0).sum())
        order = np.argsort(frequency[row], kind="stable")[:n]
        start = postings[words[order[0]]] - order[0]
        drift = np.zeros(len(start), np.int64)
        for offset in order[1:]:
            places = postings[words[offset]] - offset
            after = np.searchsorted(places, start)
            off = np.minimum(
                np.abs(places[np.minimum(after, len(places) - 1)] - start),
                np.abs(places[np.maximum(after - 1, 0)] - start),
            )
            start, drift = start[off <= slop], np.maximum(drift, off)[off <= slop]
            if not len(start):
                break
        first = starts[np.searchsorted(starts, start + order[0], side="right") - 1]
        for f, s, d in zip(first.tolist(), start.tolist(), drift.tolist()):
            yield f, windows.items[row], s - f, n, d == 0


def find_passages(postings: DataFrame, items: DataFrame, slop: int = 2) -> DataFrame:
    """Where the windows of ``items`` (``item_id, text``) occur in an index.

    Returns ``segment, first, item_id, start, length, exact``: the document's key in the
    index, the item's id as text, and the place of the window, counted from the document's
    first word. Proximity matches are not exact. Items without words match nothing.
    """
    spark = postings.sparkSession
    found = spark.createDataFrame([], "segment long, first int, item_id string, start int, length int, exact boolean")
    for windows in _blocks(items):
        words = spark.createDataFrame([(bytearray(w), n) for w, n in windows.numbers.items()], "word binary, number int")
        # A block has BLOCK_WORDS words and one item more at most.
        wanted = postings.join(F.broadcast(words), "word").select("segment", "number", "places")
        search = _search(spark.sparkContext.broadcast(windows), slop)
        found = found.union(wanted.groupBy("segment").applyInArrow(search, found.schema).checkpoint())
    return found


def _search(windows: Broadcast, slop: int):
    def search(postings: pa.Table) -> pa.Table:
        lists = (x.values.to_numpy() for x in postings.column("places").combine_chunks())
        by_word = dict(zip(postings.column("number").to_pylist(), lists))
        segment = postings.column("segment")[0].as_py()
        rows = [(segment, *row) for row in find_windows(windows.value, by_word, slop)]
        names = ["segment", "first", "item_id", "start", "length", "exact"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.bool_()]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return search


def _blocks(items: DataFrame) -> Iterator[Windows]:
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        if words := words_of(bytes(text or b"")):
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Windows(block)
            block, size = [], 0
    if block:
        yield Windows(block)


def benchmark_overlap(docs: DataFrame, items: DataFrame, slop: int = 2) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``doc_id, n_words, n_hit, n_near, item_ids`` for every row of ``docs``: the number
    of words, of those inside an exact match, the number of proximity matches that are not
    exact, and the sorted ids, as text, of the items matched exactly. Null and empty texts have no
    words and no hits. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    with scratch_dir(docs.sparkSession, "phrase-index") as folder:
        documents, postings = index_documents(docs, folder)
        found = find_passages(postings, items, slop)
        documents = documents.checkpoint()
    key = ["segment", "first", "n_words"]
    # Words that several windows cover count once: a window adds what lies beyond all before it.
    earlier = Window.partitionBy("segment", "first").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    exact = found.where("exact").withColumn("reached", F.coalesce(F.max(F.expr("start + length")).over(earlier), F.lit(0)))
    new = F.expr("greatest(0, start + length - greatest(start, reached))")
    hits = exact.groupBy("segment", "first").agg(
        F.sum(new).alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    near = found.where("NOT exact").groupBy("segment", "first").agg(F.count("*").alias("n_near"))
    return (
        documents.join(hits, ["segment", "first"], "left")
        .join(near, ["segment", "first"], "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
