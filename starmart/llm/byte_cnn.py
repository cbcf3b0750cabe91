"""A byte-level convolutional classifier of text quality, in numpy.

A text is cut into chunks of CHUNK bytes that overlap by at least one byte less than a filter
is wide, so no stretch of the whole text is missed; short texts are filled up with zero bytes. Each learned filter is a table with a
weight for every byte value at each of its places. In a chunk, a filter counts with its
largest response; a linear layer turns these into the chunk's log-odds, and the mean over
all chunks gives the probability of the text.

Training takes a bounded sample of labelled texts to the driver; scoring runs on Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, FILTERS, CHUNK = 5, 16, 512
STEP = CHUNK - WIDTH + 1
BLOCK = 256  # chunks that are scored at a time


@dataclass
class ByteCnn:
    """filters: place x byte value x filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.float32

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Chunk x place x filter, for rows of byte values."""
        places = chunks.shape[1] - WIDTH + 1
        out = self.filters[0].take(chunks[:, :places], axis=0)
        for k in range(1, WIDTH):
            out += self.filters[k].take(chunks[:, k : k + places], axis=0)
        return out

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(chunks).max(axis=1) + self.bias, 0) @ self.weights + self.offset

    def score(self, text: bytes | None) -> float:
        """The probability that a text is good; null counts as empty."""
        data = np.frombuffer((text or b"").ljust(CHUNK, b"\0"), np.uint8)
        chunks = np.lib.stride_tricks.sliding_window_view(data, CHUNK)
        starts = np.append(np.arange(0, len(chunks) - 1, STEP), len(chunks) - 1)
        blocks = (chunks[starts[i : i + BLOCK]] for i in range(0, len(starts), BLOCK))
        odds = np.concatenate([self.log_odds(block) for block in blocks])
        return float(1 / (1 + np.exp(-odds.mean(dtype=np.float64))))


def train(chunks: np.ndarray, labels: np.ndarray, steps: int = 400, seed: int = 0) -> ByteCnn:
    """Fit to chunks (rows of CHUNK byte values) with labels 0 and 1, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    rate = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = ByteCnn(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.3, FILTERS).astype(np.float32),
        np.float32(np.log(rate / (1 - rate))),
    )
    names = ["filters", "bias", "weights", "offset"]
    mean = {n: np.zeros_like(getattr(model, n)) for n in names}
    square = {n: np.zeros_like(getattr(model, n)) for n in names}
    rest = np.empty(0, np.int64)
    for step in range(1, steps + 1 if len(chunks) else 1):
        if len(rest) < 64:
            rest = np.append(rest, rng.permutation(len(chunks)))
        some, rest = rest[:64], rest[64:]
        response = model.responses(chunks[some])
        best = response.argmax(axis=1)
        top = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + model.bias
        pooled = np.maximum(top, 0)
        error = (1 / (1 + np.exp(-(pooled @ model.weights + model.offset))) - labels[some]) / len(some)
        back = error[:, None] * model.weights * (top > 0)
        gradient = {
            "filters": np.zeros_like(model.filters),
            "bias": back.sum(axis=0),
            "weights": error @ pooled,
            "offset": error.sum(),
        }
        for k in range(WIDTH):
            seen = chunks[some[:, None], best + k]
            np.add.at(gradient["filters"][k], (seen, np.arange(FILTERS)), back)
        for n in names:
            mean[n] = 0.9 * mean[n] + 0.1 * gradient[n]
            square[n] = 0.99 * square[n] + 0.01 * gradient[n] ** 2
            move = mean[n] / (1 - 0.9**step) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-7)
            setattr(model, n, (getattr(model, n) - 0.01 * move).astype(np.float32))
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = 3000) -> ByteCnn:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id, quality``) marks 0 or 1.

    ``sample`` bounds the number of labelled texts: those with the lowest hashes of ``doc_id``
    for which ``usable``, a condition on ``doc_id``, holds. One chunk is taken from a random
    place in each. Without labels, every text scores alike.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int"))
    known = known.where(usable) if usable is not None else known
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    text = F.col("text").cast("binary")
    room = F.greatest(F.length(text) - CHUNK, F.lit(0)) + 1
    part = F.substring(text, F.pmod(F.xxhash64("doc_id", F.lit(1)), room).cast("int") + 1, F.lit(CHUNK))
    # Bounded by ``sample``.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text != ''").select("doc_id", part, "quality").collect()
    rows.sort()
    chunks = [np.frombuffer(bytes(text).ljust(CHUNK, b"\0"), np.uint8) for _, text, _ in rows]
    return train(np.array(chunks, np.uint8).reshape(-1, CHUNK), np.array([q for *_, q in rows], np.float32))


def score_documents(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    Nothing but the text counts. Null and empty texts get the score of no content. A column
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shared.value.score(t.as_py()) for t in batch], pa.float64())

    return docs.withColumn("score", F.arrow_udf(scored, "double")(F.col("text").cast("binary")))
