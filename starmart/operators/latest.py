"""Latest row per key, maxima per key and rows at the maximum.

These are aggregates, not windows: Spark combines them map-side, so a key
holding a large share of the rows is reduced on every executor before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key: ``values`` of the row greatest in ``order``.

    ``order`` columns all compare descending ("greatest wins"). Rows tied on
    every order column are decided by the values themselves, so the pick is
    deterministic whatever the partitioning.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])


def max_per_key(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """``SELECT keys, max(column) GROUP BY keys``."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or column))


def rows_at_group_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Every row whose ``column`` equals its key group's maximum (ties kept).

    The semi join is on ``keys + [column]``, so even a hot key spreads over
    many join keys.
    """
    top = max_per_key(df, keys, column)
    return df.join(top, list(keys) + [column], "left_semi")


def count_at_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per key: the maximum of ``column`` and how many rows hold it.

    Two aggregates: first per ``(keys, column)``, then the greatest per key.
    """
    per_value = df.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    best = per_value.groupBy(*keys).agg(F.max(F.struct(column, "_n")).alias("_b"))
    return best.select(*keys, F.col("_b")[column].alias(column), F.col("_b")["_n"].alias("rows_at_max"))
