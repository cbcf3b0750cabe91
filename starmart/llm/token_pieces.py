"""Token ids of many whole texts at once, with work in proportion to the different words.

Byte-level BPE tokenizers never join a single space and the word after it to the word before.
So texts may be cut before every single space between two words, and each different word is
encoded once. Arrow finds the different words of a batch, numpy puts their ids in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KNOWN = 500_000  # words that an encoder remembers; beyond that it starts anew


class BatchEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer, remembering words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.uint16 if max(vocabulary.values()) < 2**16 else np.uint32
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self.spaced[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, self.dtype)
        self.starts = np.zeros(1, np.int64)  # " " and word i have ids[starts[i]:starts[i + 1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. Null texts are empty."""
        if not len(texts):
            return np.empty(0, self.dtype), np.empty(0, np.int64)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()[:-1].astype(np.int64)
        coded = parts.values.dictionary_encode()
        word, words = coded.indices.to_numpy(), coded.dictionary

        # Words that are empty or have white space at an end are no safe place to cut.
        safe = pc.and_(pc.equal(pc.utf8_trim_whitespace(words), words), pc.not_equal(words, ""))
        safe = safe.to_numpy(zero_copy_only=False)
        number = self._numbers(words, safe)[word]
        begin, size = self.starts[number], np.diff(self.starts, append=0)[number]

        # The first word of a text has no space before it; an unsafe text is a single piece.
        whole = ~np.logical_and.reduceat(safe[word], first)
        size[np.repeat(whole, np.diff(first, append=len(word)))] = 0
        single = [t if w else t.split(" ", 1)[0] for t, w in zip(texts.to_pylist(), whole.tolist())]
        own = [x.ids for x in self.tokenizer.encode_batch_fast(single, add_special_tokens=False)]
        size[first] = [len(x) for x in own]
        begin[first] = len(self.ids) + np.cumsum(size[first]) - size[first]
        ids = np.concatenate([self.ids, *(np.array(x, self.dtype) for x in own)])
        take = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return ids[take], np.add.reduceat(size, first)

    def _numbers(self, words: pa.Array, safe: np.ndarray) -> np.ndarray:
        """The number of each word; that of unsafe ones means nothing."""
        if len(self.words) > KNOWN:
            self._forget()
        new = words.filter(pa.array(safe & pc.is_null(pc.index_in(words, self.words)).to_numpy(zero_copy_only=False)))
        if len(new):
            text = " " + " ".join(new.to_pylist())
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            begins = np.flatnonzero(self.spaced[ids])
            self.starts = np.concatenate([self.starts[:-1], len(self.ids) + begins, [len(self.ids) + len(ids)]])
            self.ids = np.append(self.ids, ids)
            self.words = pa.concat_arrays([self.words, new])
        return pc.fill_null(pc.index_in(words, self.words), 0).to_numpy(zero_copy_only=False)


@lru_cache(maxsize=1)
def batch_encoder(tokenizer_json: str) -> BatchEncoder:
    """One for each worker process, so that its tasks share what is known."""
    return BatchEncoder(tokenizer_json)
