"""Fingerprints and their groups against a plain comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash_anchors as anchors
from starmart.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, threshold=2):
    """The lowest index that each one reaches."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= threshold and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_each_fingerprint_has_one_home_and_near_ones_meet_there():
    rng = random.Random(3)
    first = [rng.getrandbits(64) for _ in range(300)]
    second = [f ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for f in first]
    sides = []
    for prints in (first, second):
        of, anchor, home = anchors.anchors(np.array(prints, np.uint64).view(np.int64), 2)
        assert np.bincount(of[home]).tolist() == [1] * 300
        sides.append((dict(zip(of[home], anchor[home])), set(zip(of, anchor))))
    assert all((i, a) in sides[1][1] for i, a in sides[0][0].items())


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"wörd{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(1, 300))
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "New"
    texts += [None, "", " \t\n", "one", "ONE", "one two", "x " * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clashing = docs.selectExpr("*", "1 AS fingerprint", "2 AS component", "3 AS anchor")
    got = {r.doc_id: r for r in anchors.near_duplicates(clashing).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)


def test_no_documents_give_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert anchors.near_duplicates(docs).collect() == []


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(shape)
    names = rng.sample(range(1000), 60)
    if shape == "chain":
        links = list(zip(names, names[1:]))
    elif shape == "star":
        links = [(max(names), n) for n in names]
    else:
        links = [(rng.choice(names), rng.choice(names)) for _ in range(45)]
    expected = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in links:
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    rows = links + links[:3] + [(None, 1), (2, None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(expected.items())
