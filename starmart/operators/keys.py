"""Surrogate keys and key audits.

Surrogate keys continue after the largest key already loaded and are dense:
``m+1 .. m+n``. The numbering is a global ``ROW_NUMBER`` over a total order
of the output columns, computed by the range-partitioned scan in
``sequence``: no single-partition window and no dependence on how the input
happens to be split. Rows equal in every column are interchangeable, so the
result is the same for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import number_within


def current_max(target: DataFrame, key: str) -> Column:
    """Scalar subquery: the target's largest key, 0 when it is empty."""
    return target.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def assign_surrogate_key(
    df: DataFrame, name: str, order: Sequence[str], start_after: Column | int = 0
) -> DataFrame:
    """Prepend ``name`` = ``start_after`` + 1, 2, ... in ``order`` (ascending)."""
    numbered = number_within(df, [], [(c, False) for c in order], "_rn")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    key = (base.cast("bigint") + F.col("_rn").cast("bigint")).alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def duplicate_keys(df: DataFrame, key: str, table_name: str, to_text=None) -> DataFrame:
    """``(table_name, key_value, row_count)`` for key values held by 2+ rows.

    ``to_text`` turns the key column into its text form (default: cast).
    """
    as_text = to_text or (lambda c: c.cast("string"))
    return (
        df.groupBy(F.col(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            as_text(F.col("_k")).alias("key_value"),
            F.col("row_count").cast("bigint"),
        )
    )


def timestamp_text(c: Column) -> Column:
    """Timestamps as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
