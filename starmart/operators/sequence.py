"""Ordered per-key operations that stay balanced when one key is huge.

Row numbers and previous-row values within a key (``ROW_NUMBER``/``LAG``
over ``PARTITION BY key ORDER BY ...``) normally put every row of a key into
one task. The activity log has an account that sends a tenth of all
requests, so such a window would grow with the data on a single core.

Here the rows are range-partitioned on ``(key, order)`` instead. Spark samples
the sort keys, so a hot key is cut into several contiguous partitions of
ordinary size. The window then runs once per ``(range partition, key)``, which is
bounded by one partition, and its result is checkpointed. What crosses a partition boundary, the running count
and the last row of the same key in earlier partitions, comes from a carry table
with at most one row per range partition. That bound makes a broadcast of the
carry table safe at any data size.

All of it is built-in DataFrame operations: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, shuffle_partitions

_PID = "_seq_part"

Order = Sequence[tuple[str, bool]]  # (column, descending)


def _sort_exprs(order: Order) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in order]


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    lag_cols: Sequence[str] = (),
    number_as: str | None = None,
    num_partitions: int | None = None,
    running_sums: dict[str, str] | None = None,
    running_maxima: dict[str, str] | None = None,
) -> DataFrame:
    """Add per-key sequence columns to ``df``.

    * ``number_as``: 1, 2, ... within each key in ``order`` (no gaps);
    * for each ``c`` in ``lag_cols``: ``prev_<c>``, the value of ``c`` on the
      previous row of the same key (NULL on a key's first row);
    * ``has_prev``: whether a previous row exists (when lag columns are asked);
    * for each ``out: col`` in ``running_sums``: the sum of ``col`` over the
      key's rows up to and including this one;
    * for each ``out: col`` in ``running_maxima``: likewise its maximum.

    Rows equal on the key and all order columns get consecutive numbers in an
    unspecified order, so add tie-breaking columns to ``order`` whenever the
    output must not depend on it.
    """
    keys = list(keys)
    n = num_partitions or shuffle_partitions(df.sparkSession)
    sort = [F.col(k).asc_nulls_first() for k in keys] + _sort_exprs(order)
    ranged = df.repartitionByRange(n, *sort).withColumn(_PID, F.spark_partition_id())
    w = Window.partitionBy(_PID, *keys).orderBy(*_sort_exprs(order))
    local = ranged.withColumn("_local_no", F.row_number().over(w).cast("bigint"))
    for c in lag_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    sums = {out: (c, F.sum) for out, c in (running_sums or {}).items()}
    sums |= {out: (c, F.max) for out, c in (running_maxima or {}).items()}
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out_name, (col, total) in sums.items():
        local = local.withColumn(f"_rs_{out_name}", total(col).over(upto))
    local = local.withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())

    # The rows and the carry table both need the window's result and must see the same range
    # bounds, which Spark samples anew for each plan. A checkpoint makes both certain, also
    # when an executor is lost, and Spark can remove it once nothing refers to it.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint()

    # One row per (range partition, key): its row count and its last row.
    groups = local.where("_is_last").select(
        F.col(_PID).alias("_c_part"),
        *[F.col(k).alias(f"_ck_{i}") for i, k in enumerate(keys)],
        F.col("_local_no").alias("_cnt"),
        *[F.col(c).alias(f"_last_{c}") for c in lag_cols],
        *[F.col(f"_rs_{o}").alias(f"_tot_{o}") for o in sums],
    )
    ck = [f"_ck_{i}" for i in range(len(keys))]
    wk = Window.partitionBy(*ck).orderBy("_c_part")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    # A key continues from an earlier partition only as the first key of a
    # partition, so at most one carry row exists per partition.
    carry = groups.select(
        "_c_part",
        *ck,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_c_part").over(wk).isNotNull().alias("_spans"),
        *[F.lag(f"_last_{c}").over(wk).alias(f"_carry_{c}") for c in lag_cols],
        *[total(f"_tot_{o}").over(earlier).alias(f"_base_{o}") for o, (_, total) in sums.items()],
    ).where("_spans")

    cond = local[_PID] == carry["_c_part"]
    for k, c in zip(keys, ck):
        cond = cond & local[k].eqNullSafe(carry[c])
    joined = local.join(F.broadcast(carry), cond, "left").drop("_c_part")

    carried = F.col("_spans").isNotNull()
    out = joined
    if number_as:
        out = out.withColumn(
            number_as, (F.col("_local_no") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
        )
    for o, (_, total) in sums.items():
        here, base = F.col(f"_rs_{o}"), F.col(f"_base_{o}")
        out = out.withColumn(o, F.greatest(here, base) if total is F.max else here + F.coalesce(base, F.lit(0)))
    if lag_cols:
        first_here = F.col("_local_no") == 1
        for c in lag_cols:
            out = out.withColumn(
                f"prev_{c}", F.when(first_here, F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}"))
            )
        out = out.withColumn("has_prev", ~first_here | carried)
    helper = [_PID, "_local_no", "_is_last", "_offset", "_spans", *ck]
    helper += [f"_lag_{c}" for c in lag_cols] + [f"_carry_{c}" for c in lag_cols]
    helper += [f"_rs_{o}" for o in sums] + [f"_base_{o}" for o in sums]
    return out.drop(*helper)


def number_within(
    df: DataFrame, keys: Sequence[str], order: Order, out: str, num_partitions: int | None = None
) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order)``, skew-safe."""
    return ordered_scan(df, keys, order, number_as=out, num_partitions=num_partitions)
