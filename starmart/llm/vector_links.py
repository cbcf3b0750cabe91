"""Near-duplicate vectors by quantised tile products with error bounds.

Equal vectors are compared once. The distinct vectors of a label are dealt to parts of a few
thousand, and every two parts make a tile, which one task call compares: unit vectors are
rounded to 8-bit integers, whose products are exact and fast. From the length of what
rounding took from each vector follows how far a product can be off. Only pairs that may
reach the threshold are computed again, in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, local_roots
from ..session import checkpoint_root

PART = 2048
ROWS = 256  # rows of a tile that are compared at a time


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, and the length of the rounding error of each vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Indices (i, j) of all rows with a cosine of at least ``threshold``, in pieces."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    (whole_a, scale_a, error_a), (whole_b, scale_b, error_b) = _quantised(a), _quantised(b)
    # Sums of products of 8-bit integers are exact in single precision up to 1040 dimensions,
    # and in double precision beyond.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    whole_b = whole_b.astype(exact).T
    for at in range(0, len(a), ROWS):
        rows = slice(at, at + ROWS)
        product = (whole_a[rows].astype(exact) @ whole_b) * scale_a[rows, None] * scale_b
        # |xy - x'y'| <= |x - x'||y| + |x'||y - y'|, where |y| = 1 and |x'| <= 1 + |x - x'|
        off = error_a[rows, None] + (1 + error_a[rows, None]) * error_b + 1e-5
        i, j = np.nonzero(product + off >= threshold)
        for k in range(0, len(i), 2**18):
            some_i, some_j = i[k : k + 2**18] + at, j[k : k + 2**18]
            near = np.einsum("ij,ij->i", a[some_i], b[some_j]) >= threshold
            yield some_i[near], some_j[near]


def _compare(threshold: float):
    def compare(tile: pa.Table) -> pa.Table:
        part = tile.column("part").to_numpy()
        tile = tile.take(pa.array(np.argsort(part, kind="stable")))
        ids, copies = tile.column("vec_id").to_numpy(), tile.column("copies").to_numpy()
        lists = tile.column("embedding").combine_chunks()
        links = np.zeros(len(ids), np.int64)
        pairs = [np.empty((2, 0), np.int64)]
        n_left = int((part == part.min()).sum())
        within = n_left == len(part)
        if within and tile.column("low")[0].as_py() != tile.column("high")[0].as_py():
            return pa.table([ids[:0], links[:0], ids[:0]], names)  # the other part is empty
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):  # vectors of different lengths have no cosine
            of = np.flatnonzero(sizes == size)
            vectors = np.stack([lists[i].values.to_numpy(zero_copy_only=False) for i in of.tolist()]).astype(np.float64)
            left, right = (of, of) if within else (of[of < n_left], of[of >= n_left])
            if not len(left) or not len(right):
                continue
            found = linked_pairs(vectors, vectors, threshold) if within else linked_pairs(vectors[: len(left)], vectors[len(left) :], threshold)
            for i, j in found:
                i, j = left[i], right[j]
                if within:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root = local_roots(len(ids), i, j)
                rest = np.flatnonzero(root != np.arange(len(ids)))
                pairs.append(np.stack([rest, root[rest]]))
        root = local_roots(len(ids), *np.concatenate(pairs, axis=1))
        some = links > 0
        return pa.table([ids[some], links[some], ids[root[some]]], names)

    names = ["vec_id", "links", "root"]
    return compare


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between ``vectors`` (``vec_id, embedding, label``) of equal label and near direction.

    Two vectors are linked if their labels are equal and their cosine, in double precision, is
    at least ``threshold``. Returns ``vec_id, n_links, component_id`` for every row: the number
    of other rows linked to it, and the lowest ``vec_id`` that links lead to. Rows with a null
    label and vectors that are null, empty, zero, or have null or non-finite components link
    with nothing. An empty table gives an empty result. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    usable = F.expr(f"label IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()

    parts = distinct.groupBy("label").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).checkpoint()
    dealt = distinct.join(parts, "label").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)"))
    tiles = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        "label", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "vec_id", "copies", "embedding",
    )
    found = tiles.groupBy("label", "low", "high").applyInArrow(_compare(threshold), "vec_id long, links long, root long")
    found = found.checkpoint()

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "root")).toDF("vec_id", "component")
    known = distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"),
    ).checkpoint()
    joined = rows.where("usable").join(known, ["label", "embedding"])
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.select("vec_id", "links", "component").union(alone).toDF("vec_id", "n_links", "component_id")
