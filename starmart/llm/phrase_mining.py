"""Phrases whose words stand together more often than their parts would by chance.

Tasks turn their texts into segments of numbered words. A phrase can only be frequent if all
its words and all its pairs of neighbours are. So hashes of words and pairs are counted first,
then those of longer phrases made of frequent pairs, and each segment learns which of its own
reach the least count. Where hashes are equal by chance, too much passes, never too little.

What is left is counted in acyclic automata with weighted arcs. Each segment builds one from
its sorted phrases for every prefix range. The automata of a range are united, adding
up their counts. The parts of each phrase are then looked up in the united automata of
their ranges.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, shuffle_partitions

SEGMENT_WORDS = 4_000_000
TEXTS = 1_000  # split into words at once
SAMPLE = 200  # pairs of each segment that help to place the prefix ranges

Phrase = tuple[bytes, ...]

#: A-Z become a-z, tabs become spaces, and all that ends a piece of text becomes a full stop.
_FOLD = bytes(
    0x2E if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else ord(chr(b).lower()) if b < 0x80 else b for b in range(256)
)


class CountAutomaton:
    """The counts of phrases, in a minimal acyclic automaton.

    A phrase's count is the sum of the weights on its path. Weights are moved towards the
    start as far as possible, so phrases that go on alike share states also if their
    counts differ by a constant.
    """

    def __init__(self, phrases: Iterable[tuple[Phrase, int]]):
        """``phrases`` must come in ascending order, none twice."""
        register: dict[tuple, int] = {}
        path: list[list] = [[None, None, []]]  # open states: word that leads there, own weight, arcs
        last: Phrase = ()

        def close(depth: int) -> int:
            """Settle all open states below ``depth``."""
            while len(path) > depth:
                word, own, arcs = path.pop()
                least = min([w for _, _, w in arcs] + ([] if own is None else [own]), default=0)
                state = (None if own is None else own - least, tuple((a, to, w - least) for a, to, w in arcs))
                number = register.setdefault(state, len(register))
                if path:
                    path[-1][2].append((word, number, least))
                else:
                    self.root, self.base = number, least

        for phrase, count in phrases:
            same = 0
            while same < min(len(last), len(phrase)) and last[same] == phrase[same]:
                same += 1
            close(same + 1)
            path.extend([word, None, []] for word in phrase[same:])
            path[-1][1] = count
            last = phrase
        close(0)
        self.states = list(register)

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases with their counts, in ascending order."""
        open_ = [((), self.root, self.base)]
        while open_:
            phrase, state, count = open_.pop()
            own, arcs = self.states[state]
            if own is not None:
                yield phrase, count + own
            open_.extend(((*phrase, word), to, count + weight) for word, to, weight in reversed(arcs))

    def count(self, phrase: Phrase) -> int:
        """The count of a phrase; 0 if it is not there."""
        state, count = self.root, self.base
        for word in phrase:
            arcs = self.states[state][1]
            at = bisect_left(arcs, (word,))
            if at == len(arcs) or arcs[at][0] != word:
                return 0
            _, state, weight = arcs[at]
            count += weight
        own = self.states[state][0]
        return 0 if own is None else count + own


def unite(automata: Iterable[Iterable[tuple[Phrase, int]]], least: int = 1) -> CountAutomaton:
    """The automaton of all phrases whose counts add up to ``least`` or more."""
    sums = ((phrase, sum(n for _, n in same)) for phrase, same in groupby(merge(*automata), itemgetter(0)))
    return CountAutomaton((phrase, n) for phrase, n in sums if n >= least)


# ------------------------------------------------------------------------------ segments


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of one language each.

    ``ids`` number the words from 1 in the order of ``words``, which are separated by spaces; 0 ends
    a piece of text. They are compressed, and ``size`` is their number. ``n`` counts the words, and
    ``sample`` has some pairs of neighbours.
    """
    segment, size = TaskContext.get().partitionId() << 32, 0
    numbers: defaultdict[str, defaultdict[bytes, int]] = defaultdict(_numbering)
    texts: defaultdict[str, list[np.ndarray]] = defaultdict(list)

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal segment
        for lang, parts in texts.items():
            known = list(numbers[lang])[1:]
            order = sorted(range(len(known)), key=known.__getitem__)
            rank = np.zeros(len(known) + 1, np.int32)
            rank[np.array(order, np.int64) + 1] = np.arange(1, len(known) + 1)
            ids, words = rank[np.concatenate(parts)], [known[i] for i in order]
            pairs = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            pairs = pairs[:: len(pairs) // SAMPLE + 1].tolist()
            sample = [words[ids[i] - 1] + b" " + words[ids[i + 1] - 1] for i in pairs]
            columns = {
                "segment": pa.array([segment]), "lang": pa.array([lang]), "n": pa.array([int((ids > 0).sum())]),
                "words": pa.array([b" ".join(words)]), "size": pa.array([len(ids)]),
                "ids": pa.array([pa.compress(ids.tobytes(), "zstd", asbytes=True)]),
                "sample": pa.array([sample], pa.list_(pa.binary())),
            }
            yield pa.RecordBatch.from_pydict(columns)
            segment += 1
        numbers.clear()
        texts.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            by_lang = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, TEXTS).columns)):
                by_lang[lang].append(text.translate(_FOLD))
            for lang, some in by_lang.items():
                text = pa.array([b".".join([*some, b""]).replace(b".", b" . ")], pa.large_binary())
                coded = pc.split_pattern(text, b" ").values.dictionary_encode()
                words = coded.dictionary.to_pylist()
                number = np.fromiter((numbers[lang][w] if w else -1 for w in words), np.int32, len(words))
                ids = number[coded.indices.to_numpy()]
                texts[lang].append(ids[ids >= 0])
                size += len(texts[lang][-1])
            if size >= SEGMENT_WORDS:
                yield from flush()
                size = 0
    yield from flush()


def _numbering() -> defaultdict[bytes, int]:
    """Gives each new word the next number; 0 is the end of a piece of text."""
    numbers: defaultdict[bytes, int] = defaultdict(None, {b".": 0})
    numbers.default_factory = numbers.__len__
    return numbers


def _ids(segment: dict) -> np.ndarray:
    return np.frombuffer(pa.decompress(segment["ids"], 4 * segment["size"], "zstd", asbytes=True), np.int32)


def _hashes(segment: dict, longest: int) -> Iterator[np.ndarray]:
    """For each length, a hash of the phrase that starts at each place of a segment; 0 where there is none."""
    words, seed = segment["words"].split(), xxhash.xxh64_intdigest(segment["lang"])
    known = np.fromiter((xxhash.xxh64_intdigest(w, seed) | 1 for w in words), np.uint64, len(words))
    single = phrase = np.append(np.uint64(0), known)[_ids(segment)]
    yield single
    for length in range(2, longest + 1):
        phrase, after = phrase[:-1], single[length - 1 :]
        mixed = (phrase ^ phrase >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + after
        phrase = np.where((phrase > 0) & (after > 0), mixed | np.uint64(1), np.uint64(0))
        yield phrase


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among the ``known`` ones, which are sorted."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _known(frequent: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(frequent.column("hashes").to_pylist()), np.uint64))


_COUNTS = "bucket int, segment long, hashes binary, n binary"


def _in_buckets(segment: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """How often each hash occurs in a segment, in buckets of hashes."""
    marks, n = np.unique(hashes, return_counts=True)
    cuts = np.searchsorted(marks, np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets))
    parts = zip(np.split(marks, cuts), np.split(n.astype(np.int32), cuts))
    rows = [(bucket, segment, m.tobytes(), c.tobytes()) for bucket, (m, c) in enumerate(parts) if len(m)]
    return _table(rows, bucket=pa.int32(), segment=pa.int64(), hashes=pa.binary(), n=pa.binary())


def _count_short(buckets: int):
    """Counts the words and the pairs of neighbours of each segment."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.concatenate([h[h > 0] for h in _hashes(row, 2)])
                yield from _in_buckets(row["segment"], hashes, buckets).to_batches()

    return counted


def _count_long(buckets: int, longest: int):
    """Counts the phrases of three words or more of a segment whose pairs are all frequent."""

    def counted(segments: pa.Table, frequent: pa.Table) -> pa.Table:
        [segment] = segments.to_pylist()
        _, pairs, *longer = _hashes(segment, longest)
        goes_on = possible = _among(pairs, _known(frequent))
        found = []
        for length, hashes in enumerate(longer, 3):
            possible = possible[:-1] & goes_on[length - 2 :]
            found.append(hashes[possible & (hashes > 0)])
        return _in_buckets(segment["segment"], np.concatenate(found), buckets)

    return counted


def _frequent_hashes(least: int):
    """For each segment, its hashes in a bucket whose counts add up to ``least`` over all segments."""

    def frequent(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in bucket.column("hashes").to_pylist()]
        n = np.frombuffer(b"".join(bucket.column("n").to_pylist()), np.int32)
        marks, of = np.unique(np.concatenate(parts), return_inverse=True)
        enough = (np.bincount(of, n, len(marks)) >= least)[of]
        kept = np.split(enough, np.cumsum([len(p) for p in parts])[:-1])
        hashes = pa.array([p[k].tobytes() for p, k in zip(parts, kept)], pa.binary())
        return pa.table([bucket.column("segment"), hashes], ["segment", "hashes"])

    return frequent


def _phrases_within_reach(segments: DataFrame, least: int, longest: int, buckets: int) -> DataFrame:
    """``segment, hashes``: the phrases of each segment that occur ``least`` times or more in all of them."""
    reach = _frequent_hashes(least), "segment long, hashes binary"
    frequent = segments.mapInArrow(_count_short(buckets), _COUNTS).groupBy("bucket").applyInArrow(*reach)
    if longest < 3:
        return frequent
    frequent = frequent.checkpoint()
    longer = segments.groupBy("segment").cogroup(frequent.groupBy("segment")).applyInArrow(_count_long(buckets, longest), _COUNTS)
    return frequent.union(longer.groupBy("bucket").applyInArrow(*reach))


# ------------------------------------------------------------------------------ automata


def _frequent_phrases(segment: dict, frequent: np.ndarray, longest: int) -> list[tuple[Phrase, int]]:
    """The phrases of a segment whose hashes are frequent, in ascending order, with their counts there."""
    words, ids = segment["words"].split(), _ids(segment)
    at = np.arange(len(ids))
    node = np.zeros(len(at), np.int64)  # the phrase that starts at each place, as a number in ``phrases``
    phrases: list[Phrase] = [()]
    found: list[tuple[Phrase, int]] = []
    for length, hashes in enumerate(_hashes(segment, longest), 1):
        inside = np.searchsorted(at, len(hashes))
        at, node = at[:inside], node[:inside]
        goes_on = _among(hashes[at], frequent)
        at, node = at[goes_on], node[goes_on]
        keys, node, n = np.unique(node * (len(words) + 1) + ids[at + length - 1], return_inverse=True, return_counts=True)
        before, last = np.divmod(keys, len(words) + 1)
        phrases = [(*phrases[b], words[w - 1]) for b, w in zip(before.tolist(), last.tolist())]
        found += zip(phrases, n.tolist())
    return sorted(found)


class Ranges:
    """Prefix ranges: where each phrase belongs by its language and first two words."""

    def __init__(self, segments: DataFrame, count: int):
        pairs = segments.select("lang", F.explode("sample").alias("pair")).repartitionByRange(count, "lang", "pair")
        lowest = pairs.groupBy(F.spark_partition_id()).agg(F.min(F.struct("lang", "pair")).alias("low"))
        # One row for each range.
        self.bounds = sorted((row.low.lang, *bytes(row.low.pair).split()) for row in lowest.collect())

    def of(self, lang: str, phrase: Phrase) -> int:
        return bisect_right(self.bounds, (lang, *phrase[:2]))


def _table(rows: Iterable[tuple], **columns: pa.DataType) -> pa.Table:
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.table([pa.array(v, kind) for v, kind in zip(values, columns.values())], list(columns))


_AUTOMATON = {"lang": pa.string(), "range": pa.int32(), "automaton": pa.binary()}


def _range_automata(ranges: Ranges, longest: int):
    """One automaton for each prefix range of a segment."""

    def built(segments: pa.Table, frequent: pa.Table) -> pa.Table:
        rows = []
        hashes = _known(frequent)
        for segment in segments.to_pylist():
            lang = segment["lang"]
            phrases = _frequent_phrases(segment, hashes, longest)
            for number, part in groupby(phrases, lambda found: ranges.of(lang, found[0])):
                rows.append((lang, number, pickle.dumps(CountAutomaton(part))))
        return _table(rows, **_AUTOMATON)

    return built


def _united(least: int):
    def united(automata: pa.Table) -> pa.Table:
        parts = (pickle.loads(x) for x in automata.column("automaton").to_pylist())
        lang, number = (automata.column(c)[0].as_py() for c in ("lang", "range"))
        return _table([(lang, number, pickle.dumps(unite(parts, least)))], **_AUTOMATON)

    return united


def _cuts(ranges: Ranges):
    """Every way to cut each phrase in two, with the ranges that know the parts' counts."""
    kinds = {
        "lang": pa.string(), "phrase": pa.binary(), "a": pa.int64(), "k": pa.int32(),
        "left": pa.binary(), "left_range": pa.int32(), "right": pa.binary(), "right_range": pa.int32(),
    }

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for phrase, n in pickle.loads(data):
                    for k in range(1, len(phrase)):
                        parts = ((b" ".join(part), ranges.of(lang, part)) for part in (phrase[:k], phrase[k:]))
                        rows.append((lang, b" ".join(phrase), n, k, *(x for part in parts for x in part)))
                    if len(rows) > 20_000:
                        yield from _table(rows, **kinds).to_batches()
                        rows = []
                yield from _table(rows, **kinds).to_batches()

    return cuts


def _look_up(parts: pa.Table, automata: pa.Table) -> pa.Table:
    """The counts of parts in the automaton of their range."""
    known = [pickle.loads(x) for x in automata.column("automaton").to_pylist()]
    found = [
        (lang, part, sum(a.count(tuple(part.split())) for a in known))
        for lang, part in zip(parts.column("lang").to_pylist(), parts.column("part").to_pylist())
    ]
    return _table(found, lang=pa.string(), part=pa.binary(), n=pa.int64())


# ------------------------------------------------------------------------------- mining


def mine_phrases(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, absorbed_at: int = 100
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty) of ``docs``. Texts are cut into pieces at
    ``. , ; : ! ?`` and line ends, and pieces into words at spaces and tabs; A-Z are
    lower-cased. A phrase has 2 to ``longest`` words of one piece and occurs ``min_count`` times or more.
    With ``a`` occurrences of it, ``l`` and ``r`` of the two parts at a cut and ``n`` words in
    the language, its ``score`` is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest.
    A phrase is left out if a longer one that holds it occurs ``absorbed_at`` percent as often.
    Returns ``lang, rank, phrase, a, l, r, n, score``, the ``top`` best of each language; equal scores
    are ranked by ``a`` and then by phrase. Texts without phrases give no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    count = shuffle_partitions(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    schema = "segment long, lang string, n long, words binary, size long, ids binary, sample array<binary>"
    segments = texts.mapInArrow(_segments, schema).checkpoint()
    coded = segments.select("segment", "lang", "words", "size", "ids")
    frequent = _phrases_within_reach(coded, min_count, longest, 4 * count)

    ranges = Ranges(segments, count)
    automaton = "lang string, range int, automaton binary"
    built = coded.groupBy("segment").cogroup(frequent.groupBy("segment")).applyInArrow(_range_automata(ranges, longest), automaton)
    united = built.groupBy("lang", "range").applyInArrow(_united(min_count), automaton).checkpoint()

    cuts = united.select("lang", "automaton").mapInArrow(
        _cuts(ranges),
        "lang string, phrase binary, a long, k int, left binary, left_range int, right binary, right_range int",
    ).checkpoint()
    asked = cuts.select("lang", F.col("left").alias("part"), F.col("left_range").alias("range")).union(
        cuts.select("lang", "right", "right_range")
    ).distinct()
    counts = asked.groupBy("lang", "range").cogroup(united.groupBy("lang", "range")).applyInArrow(
        _look_up, "lang string, part binary, n long"
    ).checkpoint()
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(part), F.col("n").alias(name)), ["lang", part])
    words = segments.groupBy("lang").agg(F.sum("n").alias("n"))  # one row for each language
    cuts = cuts.join(words, "lang").withColumn("phrase", F.col("phrase").cast("string"))
    wide = "CAST({} AS DECIMAL(18, 0))"
    score = F.expr(f"({wide.format('1000 * a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").checkpoint()

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(_inner_phrases(scored), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_at * F.col("a"))
    ).withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the highest count of a longer phrase that holds the phrase."""
    words = phrases.select("lang", "a", F.split("phrase", " ").alias("w")).where("size(w) > 2")
    inner = """flatten(transform(sequence(2, size(w) - 1), size -> transform(
        sequence(1, size(w) - size + 1), start -> array_join(slice(w, start, size), ' '))))"""
    return words.select("lang", "a", F.explode(F.expr(inner)).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
