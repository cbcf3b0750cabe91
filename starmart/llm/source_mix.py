"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

The documents of each source are hashed to blocks. A source's target is met by whole
rounds over its blocks and a random choice of further ones whose sizes add up to the rest.
The number of blocks of each source is the exact quota that a tree then splits: at every
node, a multivariate-hypergeometric draw says how many blocks of each source go to the left
half of the output shards. Each shard takes that many of the source's permuted blocks,
disjoint from all other shards' blocks, and shuffles its own rows.

The driver sees the size of each block: one row per source and block, whatever the number
of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1024


def word_count(text: str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[float], weights: Sequence[float], total: float, repeats: float) -> np.ndarray:
    """``total`` shared out by weight, where no target exceeds ``repeats`` times its source's size.

    What a source can't take is shared among the others by weight until none is above.
    """
    sizes, weights = np.array(sizes, float), np.array(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        share = (total - targets[~open_].sum()) * weights / weights[open_].sum()
        full = open_ & (share > repeats * sizes)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = repeats * sizes[full]
        open_ &= ~full
    return targets


def choose_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often to take each block so that the sizes taken come near ``target``.

    Whole rounds first. For the rest, blocks in random order where they fit; then the
    single block or the exchange of two that comes nearest, as long as one helps.
    """
    if not sizes.sum():
        return np.zeros(len(sizes), int)
    rounds, rest = divmod(target, sizes.sum())
    taken = np.zeros(len(sizes), int)
    for block in rng.permutation(len(sizes)):
        if 0 < sizes[block] <= rest:
            taken[block] = 1
            rest -= sizes[block]
    while True:
        out = np.append(np.flatnonzero(taken), -1)  # -1: none
        into = np.append(np.flatnonzero(taken == 0), -1)
        known = np.append(sizes, 0)
        order = into[np.argsort(known[into], kind="stable")]
        wanted = known[out] + rest
        near = np.clip(np.searchsorted(known[order], wanted), 1, len(order) - 1) if len(order) > 1 else np.zeros(len(out), int)
        pairs = [(abs(w - known[order[k]]), o, order[k]) for w, o, n in zip(wanted, out, near) for k in {max(n - 1, 0), n}]
        gap, old, new = min(pairs)
        if gap >= abs(rest):
            return taken + int(rounds)
        rest += known[old] - known[new]
        if old >= 0:
            taken[old] = 0
        if new >= 0:
            taken[new] = 1


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The blocks of each source for each shard: exact in sum, and as random as dealing cards."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(drawn, left, rng) + split_quotas(quotas - drawn, shards - left, rng)


def plan_mix(
    docs: DataFrame, size: Column, weights: Sequence[float], share: float = 1.5,
    repeats: float = 2, shards: int = 8, seed: int = 0,
) -> DataFrame:
    """The plan of a mix: ``source, block, source_size, target, shards``.

    ``weights`` go to the sources by code point, null last, and repeat. The targets add up
    to ``share`` times all sizes. ``shards`` lists the output shards that take the block:
    none, or one for each time that it is taken.
    """
    rng = np.random.default_rng(seed)
    spark = docs.sparkSession
    known = docs.groupBy("source", _block(seed).alias("block")).agg(F.sum(size).alias("size")).collect()
    sources: dict[str | None, list] = {}
    for row in sorted(known, key=lambda r: (r["source"] is None, r["source"] or "", r["block"])):
        sources.setdefault(row["source"], []).append((row["block"], row["size"] or 0))
    sizes = [np.array([n for _, n in blocks], float) for blocks in sources.values()]
    totals = [s.sum() for s in sizes]
    by_source = [weights[i % len(weights)] for i in range(len(sources))]
    targets = target_sizes(totals, by_source, share * sum(totals), repeats)
    taken = [choose_blocks(s, t, rng) for s, t in zip(sizes, targets)]
    dealt = split_quotas(np.array([t.sum() for t in taken], np.int64), shards, rng) if sources else []
    plan = []
    for i, (source, blocks) in enumerate(sources.items()):
        order = rng.permutation(np.repeat(np.arange(len(blocks)), taken[i]))
        goes = np.repeat(np.arange(shards), [int(quota[i]) for quota in dealt])
        to: list[list[int]] = [[] for _ in blocks]
        for block, shard in zip(order.tolist(), goes.tolist()):
            to[block].append(shard)
        plan += [(source, b, int(totals[i]), float(targets[i]), t) for (b, _), t in zip(blocks, to)]
    return spark.createDataFrame(
        plan, "source string, block int, source_size long, target double, shards array<int>"
    )


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")


def place_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``shards`` of the plan, one row for each document.

    A null ``source`` is a source of its own. Columns of the same names are replaced.
    """
    docs = docs.drop("source_size", "target", "shards")
    plan = plan.toDF("_source", "_block", *plan.columns[2:])
    here = docs["source"].eqNullSafe(plan["_source"]) & (_block(seed) == plan["_block"])
    # The plan has BLOCKS rows for each source at most.
    return docs.join(F.broadcast(plan), here).drop("_source", "_block")


def mix_sources(
    docs: DataFrame, size: Column, weights: Sequence[float], share: float = 1.5,
    repeats: float = 2, shards: int = 8, seed: int = 0,
) -> DataFrame:
    """The mixed documents: the columns of ``docs``, a row for each time that one is taken.

    Each output shard's rows come together, in random order. The same documents give the
    same mix. No documents give no rows; sources of size 0 give none either.
    """
    plan = plan_mix(docs, size, weights, share, repeats, shards, seed)
    # The rows travel as one column, so none of theirs can be mistaken for one of the plan.
    rows = docs.select("doc_id", "source", F.struct("*").alias("_row"))
    placed = place_documents(rows, plan, seed).withColumn("_shard", F.explode("shards"))
    shuffled = placed.repartitionByRange("_shard", F.xxhash64("doc_id", "_shard", F.lit(seed)))
    ordered = shuffled.sortWithinPartitions("_shard", F.xxhash64("doc_id", "_shard", F.lit(seed)))
    return ordered.select("_row.*")
