"""Packed sequences against one plain concatenation of all documents."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm.sequence_packing import pack_documents, sequences
from starmart.llm.token_pieces import BatchEncoder

# Made up for the test: white space in all places, other scripts, and one text longer than many sequences.
TEXTS = [
    "one two three", None, "", " ", "two  spaces", " starts and ends ", "a\n b", "tab\t c", "naïve café 東京 🙂 x",
    "one two three", "  odd  breaks \x1c d", "don't   stop", "long words " * 300, "one", "<|endoftext|> x <|endoftext|>y",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def plain_ids(tokenizer_json, text):
    return Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids


def test_batches_encode_as_single_texts(tokenizer_json):
    encoder = BatchEncoder(tokenizer_json)
    for texts in (TEXTS, TEXTS[::-1], []):
        ids, n = encoder.encode(pa.array(texts, pa.string()))
        expected = [plain_ids(tokenizer_json, t) for t in texts]
        assert n.tolist() == list(map(len, expected))
        assert ids.tolist() == [i for x in expected for i in x]


def test_pieces_rebuild_all_documents(spark, tokenizer_json):
    rows = [(None if i == 3 else i // 2, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(3)
    pieces = pack_documents(docs, tokenizer_json, length=16)
    found = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    stream, place = [], 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.sequence_id, row.offset) == divmod(place, 16)
        assert 0 < len(ids) <= 16 - row.offset
        if row.start == 0:
            stream.append((row.doc_id, []))
        assert (row.doc_id, row.start) == (stream[-1][0], len(stream[-1][1]))
        stream[-1][1].extend(ids)
        place += len(ids)
        assert row.doc_tokens >= len(stream[-1][1])
    expected = [(doc_id, plain_ids(tokenizer_json, text) + [0]) for doc_id, text, _ in rows]
    assert sorted(stream, key=str) == sorted(expected, key=str)

    packed = sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(r.ids for r in packed) == b"".join(r.ids for r in found)
    assert all(len(r.ids) == 64 for r in packed[:-1])
    assert [e for r in packed for e in r.ends] == [r.offset + len(r.ids) // 4 for r in found]


def test_no_documents_give_no_pieces(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert pack_documents(docs, tokenizer_json).count() == 0
