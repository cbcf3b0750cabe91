"""Distances between sources against a plain computation with Python's whole numbers."""

import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import source_divergence as module
from starmart.llm.source_divergence import source_divergence

# Made up for the test: ties, missing values, a source without terms, and a language without any.
TEXTS = [
    ("en", "a", "The cat, the dog; THE end café"), ("en", "a", "cat dog cat-dog"), ("en", "b", "dog dog café the"),
    ("en", "b", None), ("en", "c", "42 -- 17"), ("en", None, "the cat"), ("en", "", "cat café Éa éa"), (None, "a", "cat"),
    ("de", "a", "eins"), ("de", "b", "zwei"), ("en", "b", "dog dog café the"), ("en", "a", "K the éa éa éa éa"),
]


def plain_divergence(rows, min_docs=3, top=200):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        beside = {s: c for (l, s), c in groups.items() if l == lang}
        whole = Counter()
        for c in beside.values():
            whole.update(c)

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def distance(p, q):
            return (p - q) ** 2 // q

        own = beside[source]
        pairs = [(-sum(distance(share(own, t), share(c, t)) for t in kept), s) for s, c in beside.items() if s != source]
        terms = [(-distance(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("groups, terms", [(32, 8192), (2, 2)])
def test_equals_plain_computation(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(module, "GROUPS", groups)
    monkeypatch.setattr(module, "TERMS", terms)
    docs = spark.createDataFrame([(*row, 1) for row in TEXTS], "lang string, source string, text string, value int")
    found = source_divergence(docs.repartition(3)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(TEXTS)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
