"""Replay guards: keep only rows that are not yet in a target table.

``anti_join_existing`` is the correlated ``NOT IN`` of the fact load: plain
equality, so a NULL key never matches and always passes.

``not_in_existing`` keeps SQL's three-valued ``NOT IN``: one NULL in the target
rejects everything, an empty target accepts everything including NULL
candidates. Spark plans a literal ``NOT IN`` subquery as a null-aware anti join
that broadcasts the target whatever its size. Here the same semantics are
built from a regular (shuffle or broadcast, by size) anti join and two
existence tests, so the target may be as large as the data.

``drop_most_existing`` thins out wide rows before they are shuffled, for an exact guard to follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter of ``drop_most_existing``: rows of words of 64 bits, 16 MB in all.
_FILTER_ROWS, _FILTER_WORDS = 1 << 17, 16


def anti_join_existing(
    new: DataFrame,
    target: DataFrame,
    pairs: Sequence[tuple[str, str]],
    time_range: tuple[DataFrame, str, str] | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Rows of ``new`` with no target row equal on every ``(new_col, target_col)``.

    A NULL equals nothing, or with ``nulls_match`` another NULL.

    ``time_range = (source, source_col, target_col)`` limits the target scan to the
    time span of ``source``, which keeps an incremental load from reading the whole
    history of the target. ``source`` holds the times of all new rows, and is best
    taken from before any join that made them.
    """
    t_cols = [t for _, t in pairs]
    tgt = target.select(*t_cols)
    if time_range is not None:
        source, s_col, t_col = time_range
        span = source.agg(F.struct(F.min(s_col).alias("lo"), F.max(s_col).alias("hi")).alias("span")).scalar()
        tgt = tgt.where(F.col(t_col).between(span.getField("lo"), span.getField("hi")))
    tgt = tgt.select(*[F.col(t).alias(f"_t_{i}") for i, t in enumerate(t_cols)])
    cond: Column | None = None
    for i, (n, _) in enumerate(pairs):
        c = new[n].eqNullSafe(tgt[f"_t_{i}"]) if nulls_match else new[n] == tgt[f"_t_{i}"]
        cond = c if cond is None else cond & c
    return new.join(tgt, cond, "left_anti")


def drop_most_existing(
    new: DataFrame,
    target: DataFrame,
    pairs: Sequence[tuple[str, str]],
    time_range: tuple[DataFrame, str, str] | None = None,
) -> DataFrame:
    """``new`` without most of the rows that ``anti_join_existing`` would drop, and with all others.

    Only the key columns are shuffled to find the missing keys. Each sets one bit of a filter
    of fixed size, so it can be broadcast however large the tables are. Existing rows whose bit is set
    by another key remain; the more keys are missing, the more there are.
    """
    keys = [n for n, _ in pairs]
    place = F.xxhash64(*keys)
    # Masks are never null. With a remainder, Spark would first compute all keys once more to test for nulls.
    row = place.bitwiseAND(F.lit(_FILTER_ROWS - 1))
    word = F.shiftright(place, 17).bitwiseAND(F.lit(_FILTER_WORDS - 1)).cast("int")
    bit = F.shiftright(place, 21).bitwiseAND(F.lit(63)).cast("int")
    missing = anti_join_existing(new.select(*keys), target, pairs, time_range)
    value = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bits = missing.select(row.alias("_row"), word.alias("_word"), value.alias("_bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == i, F.col("_bit"))), F.lit(0)) for i in range(_FILTER_WORDS)]
    seen = bits.groupBy("_row").agg(F.array(*words).alias("_words"))
    return new.join(F.broadcast(seen), (row == seen["_row"]) & (F.getbit(seen["_words"][word], bit) == 1), "left_semi")


def not_in_existing(new: DataFrame, target: DataFrame, new_col: str, target_col: str) -> DataFrame:
    """``new WHERE new_col NOT IN (SELECT target_col FROM target)``."""
    values = target.select(F.col(target_col).alias("_t"))
    target_has_null = values.where(F.col("_t").isNull()).exists()
    target_nonempty = values.exists()
    kept = new.join(
        values.where(F.col("_t").isNotNull()), new[new_col] == F.col("_t"), "left_anti"
    )
    return kept.where(~target_has_null & (F.col(new_col).isNotNull() | ~target_nonempty))
