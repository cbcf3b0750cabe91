"""Near-duplicate documents by SimHash, compared at the anchors of a covering code.

Two 23-bit blocks of a 64-bit fingerprint are decoded with the binary Golay code, whose
codewords lie within 3 bits of every word. A pair of codewords is an anchor: each
fingerprint has a home anchor within 3 bits of each block. A fingerprint that differs
from another in at most ``threshold`` bits lies within 3 bits plus its share of those
differences of the other's home. So each fingerprint is copied to all anchors that near
(about 68 of 2^24 for 2 bits), and is compared there with those that are at home.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, local_roots
from ..session import checkpoint_root

GOLAY = 0b101011100011  # generator polynomial of the [23, 12] code
BITS, RADIUS = 23, 3
SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) for every row of ``docs``.

    Words are separated by ASCII white space after lower-casing A-Z. A shingle is
    ``shingle_words`` words joined by spaces, or the whole text if it has fewer. A bit is
    set if it is set in more than half of the shingles' hashes, repeats included. Null and
    wordless texts have fingerprint 0. Other columns are ignored.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [_simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            marks = pa.array(np.array(marks, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    # How often each byte value occurs at each of the 8 places says how often each bit is set.
    at = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256, dtype=np.uint16)
    counts = np.bincount(at.ravel(), minlength=2048).reshape(8, 256)
    ones = counts @ _byte_bits()
    return int.from_bytes(np.packbits(2 * ones.ravel() > n, bitorder="little").tobytes(), "little")


@lru_cache
def _byte_bits() -> np.ndarray:
    """Row v: the bits of v, lowest first."""
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@lru_cache
def _errors(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The error patterns of up to ``reach`` bits by syndrome.

    Those of syndrome s are ``patterns[starts[s]:starts[s + 1]]``, lightest first; a word
    XOR such a pattern is a codeword.
    """
    patterns = [sum(1 << i for i in bits) for w in range(reach + 1) for bits in combinations(range(BITS), w)]
    patterns = np.array(patterns, np.int64)
    order = np.argsort(_syndrome(patterns), kind="stable")
    starts = np.searchsorted(_syndrome(patterns)[order], np.arange(2**11 + 1))
    return patterns[order], np.bitwise_count(patterns[order]).astype(np.int64), starts


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each word divided by the generator, as polynomials over two elements."""
    rest = words.copy()
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


def anchors(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within reach of each fingerprint: its index, the anchor, whether it is its home."""
    patterns, weights, starts = _errors(RADIUS + threshold)
    low, high = prints & (1 << BITS) - 1, prints >> BITS & (1 << BITS) - 1
    of = np.arange(len(prints))
    first, n_first = starts[s := _syndrome(low)], starts[s + 1] - starts[s]
    second, n_second = starts[s := _syndrome(high)], starts[s + 1] - starts[s]
    of = np.repeat(of, n_first * n_second)
    k = np.arange(len(of)) - np.repeat(np.cumsum(n_first * n_second) - n_first * n_second, n_first * n_second)
    i, j = first[of] + k // n_second[of], second[of] + k % n_second[of]
    over = np.maximum(weights[i] - RADIUS, 0) + np.maximum(weights[j] - RADIUS, 0)
    of, i, j = of[near := over <= threshold], i[near], j[near]
    # The code is systematic in its upper 12 bits, which name a codeword.
    anchor = ((low[of] ^ patterns[i]) >> 11) << 12 | (high[of] ^ patterns[j]) >> 11
    return of, anchor, (weights[i] <= RADIUS) & (weights[j] <= RADIUS)


def _copies(threshold: int):
    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for part in np.array_split(prints, len(prints) // 1000 + 1):
                of, anchor, home = anchors(part, threshold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(part[of]), pa.array(home)],
                    ["anchor", "fingerprint", "home"],
                )

    return copied


def _compared(threshold: int):
    """Links within each anchor; the rows must come sorted by anchor."""

    def links(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        at = np.arange(len(anchor))
        step = 1
        while len(at := at[at + step < len(anchor)]) and len(at := at[anchor[at] == anchor[at + step]]):
            to = at + step
            near = np.bitwise_count((prints[at] ^ prints[to]).view(np.uint64)) <= threshold
            near &= home[at] | home[to]
            left.append(at[near])
            right.append(to[near])
            step += 1
        root = np.arange(len(anchor))
        if left:
            root = local_roots(len(anchor), np.concatenate(left), np.concatenate(right))
        linked = root != np.arange(len(anchor))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in chain(batches, [None]):
            rows, end = rest, len(rest[0])
            if batch is not None:
                if not batch.num_rows:
                    continue
                rows = [np.concatenate([x, c.to_numpy(zero_copy_only=False)]) for x, c in zip(rest, batch.columns)]
                end = np.searchsorted(rows[0], rows[0][-1])  # the last anchor may go on in the next batch
            rest = [x[end:] for x in rows]
            yield links(*(x[:end] for x in rows))

    return compared


def near_duplicates(docs: DataFrame, shingle_words: int = 3, threshold: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most ``threshold`` bits, or are linked by others.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``: the
    fingerprint as a signed long and the lowest ``doc_id`` of the group. Equal
    fingerprints are compared once, so any number of copies costs one comparison. A null
    ``doc_id`` stays null and is the id of a group only if all ids in it are null. An empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    copies = distinct.select("fingerprint").mapInArrow(_copies(threshold), "anchor int, fingerprint long, home boolean")
    links = copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compared(threshold), "a long, b long")
    groups = connected_components(links)
    ids = (
        distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
        .checkpoint()
    )
    lowest = ids.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = ids.join(lowest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
