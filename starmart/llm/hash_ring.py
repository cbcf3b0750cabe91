"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Rows and the virtual nodes of every shard are hashed to cells of a ring. A row belongs to
the first virtual node at or after its cell. No shard takes more than its capacity: rows
that find it full go on clockwise to the next shard with room. Capacities add up to the
number of rows and differ by one at most, so the balance is exact, while adding a shard
moves little more than the rows that it takes.

Only the number of rows in each cell reaches the driver, which works out where each
cell's rows go. Within a cell, rows are told apart by their rank.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 2**14


def place_cells(counts: np.ndarray, shards: int, virtual_nodes: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first rank, end of ranks, shard, slot of the first)."""
    cells = len(counts)
    nodes = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % cells, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    places = np.array([cell for cell, _ in nodes])
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    runs, over = [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            runs.append((cell, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for cell in np.flatnonzero(counts).tolist():
        node = int(np.searchsorted(places, cell))
        end = int(counts[cell])
        first = put(cell, 0, end, nodes[node % len(nodes)][1])
        if first < end:
            over.append((cell, first, end, node))
    for cell, first, end, node in over:
        while first < end:
            node += 1
            first = put(cell, first, end, nodes[node % len(nodes)][1])
    return runs


def ring_shards(
    rows: DataFrame, shards: int, key: Sequence[str] = ("doc_id",), virtual_nodes: int = 128
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless number from 0 within the shard.

    Shards differ by one row at most. The same rows get the same places, whatever their
    order. Rows with equal or null keys share a cell; which of them gets which slot is left
    open. An empty table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    mark = F.xxhash64(*key)
    cell = F.pmod(mark, F.lit(CELLS)).cast("int")
    counts = np.zeros(CELLS, np.int64)
    for found in rows.groupBy(cell.alias("cell")).count().collect():  # CELLS rows at most
        counts[found["cell"]] = found["count"]
    runs = place_cells(counts, shards, virtual_nodes)
    table = rows.sparkSession.createDataFrame(
        runs, "_run_cell int, _run_first long, _run_end long, shard int, _run_slot long"
    )
    within = Window.partitionBy("_cell").orderBy("_mark", *key)
    ranked = rows.withColumns({"_cell": cell, "_mark": mark})
    ranked = ranked.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
    here = (F.col("_cell") == F.col("_run_cell")) & F.expr("_rank >= _run_first AND _rank < _run_end")
    placed = ranked.join(F.broadcast(table), here)  # a row for each cell and shard boundary at most
    slot = F.col("_run_slot") + F.col("_rank") - F.col("_run_first")
    return placed.select(*(F.col(f"`{c}`") for c in rows.columns), "shard", slot.alias("slot"))
