"""Phrases against a plain count of all of them, and automata against plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

from starmart.llm.phrase_mining import CountAutomaton, _phrases_within_reach, _segments, mine_phrases, unite


def plain_phrases(rows, least, longest, top, absorbed_at):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = set()
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if p in inside and 100 * inside[p] >= absorbed_at * a:
                continue
            cuts = [(1000 * a * words[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return result


def test_equals_plain_count(spark):
    # Made up for the test: few words, so that phrases repeat, with all separators and missing values.
    dice = random.Random(1)
    words = ["a", "b", "B", "é", "c-d", "of", "the", "x\x01", "a\x00", "東京"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "!?", ";", ":"]
    rows = [
        (dice.choice(["en", "en", "de", None, "und"]), "".join(dice.choice(words) + dice.choice(gaps) for _ in range(dice.randrange(60))))
        for _ in range(300)
    ]
    rows += [("en", None), (None, None), ("fr", ""), ("en", "a a a a a a a a a a " * 200)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(4)
    for options in ({"min_count": 5, "longest": 5, "top": 50, "absorbed_at": 100}, {"min_count": 2, "longest": 3, "top": 9, "absorbed_at": 60}):
        found = mine_phrases(docs, **options).collect()
        assert len(found) == len(set(found)) > 20
        assert set(map(tuple, found)) == plain_phrases(rows, *options.values())


def test_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", "a b c"), ("en", None)], "lang string, text string")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_left_out(spark):
    # Both pairs of "a b c" are frequent, but the three words stand together only once.
    texts = ["a b"] * 9 + ["b c"] * 9 + ["a b c", "d e f"] + ["d e f"] * 9
    rows = spark.createDataFrame([("en", t.encode()) for t in texts], "lang string, text binary").coalesce(1)
    schema = "segment long, lang string, n long, words binary, size long, ids binary, sample array<binary>"
    reach = _phrases_within_reach(rows.mapInArrow(_segments, schema), 9, 5, 4).collect()
    assert sum(len(row.hashes) for row in reach) == 8 * len("a|b|c|d|e|f|a b|b c|d e|e f|d e f".split("|"))


def test_automata_add_up():
    dice = random.Random(2)
    counts = [Counter(tuple(dice.choices([b"a", b"b", b"c", b"\xc3\xa9"], k=dice.randrange(1, 6))) for _ in range(400)) for _ in range(3)]
    automata = [CountAutomaton(sorted(c.items())) for c in counts]
    assert [dict(a) for a in automata] == counts
    total = sum(counts, Counter())
    whole = unite(automata, least=4)
    assert list(whole) == sorted((p, n) for p, n in total.items() if n >= 4)
    assert all(whole.count(p) == (n if n >= 4 else 0) for p, n in total.items())
    assert whole.count((b"d",)) == whole.count(()) == 0
    assert list(CountAutomaton([])) == []


def test_equal_endings_share_states():
    phrases = [((start, b"of", b"the"), n) for start, n in ((b"end", 7), (b"out", 9), (b"top", 100))]
    assert len(CountAutomaton(phrases).states) == 4
