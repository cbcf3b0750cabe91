"""Joining texts that differ by a few typing errors.

A text cut into ``errors + 1`` parts keeps one of them intact, whichever ``errors`` characters
are inserted, removed or replaced. The part can only have moved as far as the errors before
and after it allow. So each known text is filed under its parts, and a misspelt one looks up
the few places where such a part may stand in it. The number of look-ups depends on the number of
errors, not on the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _filed_parts(text: str, errors: int) -> Column:
    """The parts of a known text with its length and their number."""
    return F.expr(f"""transform(sequence(0, {errors}), i -> struct(length({text}) AS size, i,
        substring({text}, length({text}) * i div {errors + 1} + 1,
            length({text}) * (i + 1) div {errors + 1} - length({text}) * i div {errors + 1}) AS part))""")


def _possible_parts(text: str, errors: int) -> Column:
    """The parts that a known text within ``errors`` of this one can share with it."""
    # The part started at ``start`` and now starts at ``q``. ``grown`` is how much longer this text is.
    # Up to i errors lie before the part and up to errors - i behind it.
    start, grown = f"size * i div {errors + 1}", f"length({text}) - size"
    low = f"greatest(0, {start} - i, {start} + {grown} - ({errors} - i))"
    high = f"least({start} + i, {start} + {grown} + ({errors} - i))"
    return F.expr(f"""array_distinct(flatten(transform(
        sequence(greatest(0, length({text}) - {errors}), length({text}) + {errors}), size ->
        flatten(transform(sequence(0, {errors}), i ->
            transform(CASE WHEN {low} <= {high} THEN sequence({low}, {high}) ELSE array() END, q ->
                struct(size, i, substring({text}, cast(q AS int) + 1,
                    cast(size * (i + 1) div {errors + 1} - {start} AS int)) AS part)))))))""")


def _places(
    texts: DataFrame, columns: tuple[str, str], parts: Callable[[str, int], Column], errors: int, keep: list[str]
) -> DataFrame:
    """``keep`` and ``_place``, the hash of a part of each column, for all ways to spread the errors over both."""
    found = []
    for first in range(errors + 1):
        rows = texts.withColumn("_a", F.explode(parts(columns[0], first)))
        rows = rows.withColumn("_b", F.explode(parts(columns[1], errors - first)))
        found.append(rows.select(*keep, F.xxhash64(F.lit(first), "_a", "_b").alias("_place")))
    return reduce(DataFrame.unionByName, found)


def misspelt_pairs(asked: DataFrame, known: DataFrame, columns: dict[str, str], errors: int = 2) -> DataFrame:
    """Rows of ``asked`` with the rows of ``known`` that differ by 1 to ``errors`` typing errors.

    ``columns`` names two columns of ``asked`` with their counterparts in ``known``. ``distance`` adds
    up the edit distances of both: characters inserted, removed or replaced. Rows should be
    distinct, and rows with a null match nothing.

    Errors can be spread over the columns in ``errors + 1`` ways. Each has look-ups of its own for
    parts of both columns, so one that many rows have in common does not bring them all together.
    Look-ups travel as hashes, and only those that find something fetch their texts. Where hashes are
    equal by chance, the distance tells.
    """
    (a, known_a), (b, known_b) = columns.items()
    asked = asked.withColumn("_row", F.xxhash64(a, b))
    places = _places(known, (known_a, known_b), _filed_parts, errors, known.columns)
    look_ups = _places(asked, (a, b), _possible_parts, errors, ["_row"])
    hits = look_ups.join(places.select("_place"), "_place", "left_semi")
    near = asked.join(hits, "_row").drop("_row").join(places, "_place").drop("_place")
    distance = F.levenshtein(a, known_a) + F.levenshtein(b, known_b)
    return near.withColumn("distance", distance).where(F.col("distance").between(1, errors)).distinct()
