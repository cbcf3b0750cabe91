"""How much the sources of each language differ in their words, and in which ones.

Terms are words that enough documents of a language have. A group is a source within a
language. Every group gives every term of its language a share of 1,000,000,000, smoothed by
one occurrence, and groups are compared by a chi-square distance in whole numbers.

The comparison of all groups over all terms is cut into a cube of cells: a block of groups, a
second one, and a block of terms. The counts of a group block are copied to the cells of that
block. Each cell compares its groups over its terms alone, and Spark adds up the cells along
the terms. So neither a group with very many terms nor a language with very many groups
has to fit into one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, shuffle_partitions

WHOLE = 1_000_000_000
GROUPS, TERMS = 32, 8192  # about as many groups and terms in a block
HELD = 400_000  # counts that a task holds before it passes them on

#: A-Z become a-z; all other ASCII characters but letters become spaces.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each term in each group: occurrences and documents."""
    held: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            size = len(n)
            columns = [
                pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                pa.array([docs[term] for term in n], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = text.as_py().translate(_LETTERS).split()
            n, docs = held[lang, source]
            size -= len(n)
            n.update(words)
            docs.update(set(words))
            size += len(n)
            if size > HELD:
                yield from counted()
                size = 0
    yield from counted()


def _share(count: str, total: str) -> Column:
    """The smoothed share of ``count`` in a group with ``total`` occurrences and ``terms`` terms."""
    return F.expr(f"1 + ({WHOLE} * CAST({count} + 1 AS DECIMAL(19, 0))) div CAST({total} + terms AS DECIMAL(19, 0))")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """As ``_share``, by long division, so that no product leaves 64 bits."""
    result, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        result = result * 1000 + digit
    return result + 1


def _compare_cell(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """The distances within one cell from each group to those of the other block.

    ``counts`` has the terms that occur; ``groups`` has all groups of both blocks.
    """
    lang, first, second = (groups.column(c)[0].as_py() for c in ("lang", "first", "second"))
    sources = groups.column("source").to_pylist()
    block = groups.column("block").to_numpy()
    totals = (groups.column("total").to_numpy() + groups.column("terms").to_numpy())[:, None]
    number = {source: i for i, source in enumerate(sources)}
    coded = counts.column("term").combine_chunks().dictionary_encode()
    n = np.zeros((len(sources), len(coded.dictionary)), np.int64)
    at = np.fromiter(map(number.__getitem__, counts.column("source").to_pylist()), np.int64, counts.num_rows)
    n[at, coded.indices.to_numpy()] = counts.column("n").to_numpy()

    absent = groups.column("block_terms")[0].as_py() - n.shape[1]  # terms that none of these groups has
    if n.shape[1] or absent:
        shares, missing = _shares(n, totals), _shares(np.zeros_like(totals), totals)
    rows = []
    for i, source in enumerate(sources):
        others = np.flatnonzero(block == (second if block[i] == first else first))
        others = others[others != i]
        value = np.zeros(len(others), np.int64)
        if n.shape[1] or absent:
            value = ((shares[i] - shares[others]) ** 2 // shares[others]).sum(axis=1)
            value += absent * ((missing[i] - missing[others]) ** 2 // missing[others])[:, 0]
        rows += [(lang, source, sources[j], v) for j, v in zip(others.tolist(), value.tolist())]
    return pa.Table.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, [pa.string()] * 3 + [pa.int64()])],
        ["lang", "source", "item", "value"],
    )


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Reads ``text, lang, source`` of ``docs``; nulls are empty strings. Terms are runs of letters
    and of all characters beyond ASCII, with A-Z lower-cased, in at least ``min_docs`` documents
    of the language. Returns ``lang, source, part, item, value, rank``. Part ``pair`` has all
    other sources of the language, the farthest first. Part ``term`` has up to ``top_terms``
    terms that the source uses more than its language does. Equal values are ranked by ``item``.
    A source without terms is compared like any other. No documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    n = shuffle_partitions(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long"
    )
    # One shuffle by term serves the counts of the groups and those of the language.
    by_term = Window.partitionBy("lang", "term")
    counts = (
        partial.repartition(n, "lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("*", F.sum("docs").over(by_term).alias("lang_docs"), F.sum("n").over(by_term).alias("lang_n"))
        .where(F.col("lang_docs") >= min_docs)
        .select("lang", "source", "term", "n", "lang_n")
        .checkpoint()
    )
    terms = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"]).checkpoint()

    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    apart = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    apart = apart.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    part = ["lang", "source", "part", "item", "value", "rank"]
    top = apart.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    pairs = _pair_distances(counts, terms, groups).withColumn("rank", rank).withColumn("part", F.lit("pair"))
    return pairs.select(part).unionByName(top.select(part))


def _pair_distances(counts: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of each source from every other one of its language."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / GROUPS).alias("group_blocks"),
        F.greatest(F.lit(1), F.ceil(F.first("terms") / TERMS)).alias("term_blocks"),
    )
    block = F.pmod(F.xxhash64("source"), "group_blocks").alias("block")
    term_block = F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")

    def cells(rows: DataFrame) -> DataFrame:
        """A copy of each row for every cell that its group block takes part in."""
        copied = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)))
        return copied.select("*", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

    in_block = terms.join(sizes, "lang").groupBy("lang", term_block).agg(F.count("*").alias("block_terms"))
    sized = groups.join(sizes, "lang").withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    sized = sized.join(in_block, ["lang", "term_block"], "left").fillna(0, "block_terms")
    slices = cells(counts.join(sizes, "lang").select("lang", "source", "term", "n", "group_blocks", block, term_block))
    members = cells(sized.select("lang", "source", "total", "terms", "block_terms", "group_blocks", block, "term_block"))
    cell = ["lang", "first", "second", "term_block"]
    compared = (
        slices.select(*cell, "source", "term", "n").groupBy(cell)
        .cogroup(members.select(*cell, "source", "total", "terms", "block_terms", "block").groupBy(cell))
        .applyInArrow(_compare_cell, "lang string, source string, item string, value long")
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
