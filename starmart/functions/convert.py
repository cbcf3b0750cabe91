"""Strict conversion of raw values to declared column types.

A raw value (JSON text or a JSON-native number) converts to its column's type
or is reported as a problem; nothing silently becomes NULL. Two ways to use a
conversion:

* ``strict(...)`` fails the Spark job on the first bad value (all-or-nothing
  loads: the writer aborts and commits nothing);
* ``convert(...)`` returns the value together with a problem text, so a load
  can set bad records aside instead.

Rules: ``''`` is NULL in a non-string column, quoted numbers convert, an
integral column accepts ``1.0`` but rejects ``1.5`` and values outside its
range, and text that is not a number is rejected. For a double column, a number is
what JSON writes as one, exponents included: ``12f``, ``0x1p3``, ``NaN`` and ``Infinity``
are none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEC = "decimal(38,18)"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def _integral_name(dt: T.DataType) -> str | None:
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.LongType):
        return "bigint"
    return None


def convert(value: Column, source: T.DataType, target: T.DataType) -> tuple[Column, Column]:
    """Convert ``value`` from ``source`` to ``target``.

    Returns ``(converted, problem)``; ``problem`` is NULL when the value is
    fine and otherwise a short reason. ``converted`` is only meaningful where
    ``problem`` is NULL.
    """
    ok = F.lit(None).cast("string")
    if isinstance(target, T.StringType):
        if isinstance(source, T.StringType):
            return value, ok
        return value.cast("string"), ok

    integral = _integral_name(target)
    if isinstance(source, T.StringType):
        blank = value == ""
        if integral:
            num = value.try_cast(_DEC)
            lo, hi = _RANGES[integral]
            problem = (
                F.when(value.isNull() | blank, ok)
                .when(num.isNull(), F.lit("not a number"))
                .when(num != F.floor(num), F.lit("fractional value for an integer column"))
                .when((num < F.lit(lo)) | (num > F.lit(hi)), F.lit(f"out of {integral} range"))
                .otherwise(ok)
            )
            converted = F.when(blank, F.lit(None)).otherwise(num).cast(target)
            return converted, problem
        if isinstance(target, T.DoubleType):
            num = value.try_cast("double")
            problem = (
                F.when(value.isNull() | blank, ok)
                .when(~value.rlike(_JSON_NUMBER), F.lit("not a number"))
                .when(F.abs(num) == float("inf"), F.lit("out of double range"))
                .otherwise(ok)
            )
            return F.when(blank, F.lit(None)).otherwise(num).cast("double"), problem
        if isinstance(target, T.TimestampNTZType):
            raise ValueError("convert text to epoch millis first, then to a timestamp")
        raise ValueError(f"unsupported target type {target}")

    # JSON-native numbers (already typed by the staging layer).
    if integral:
        lo, hi = _RANGES[integral]
        if isinstance(source, (T.DoubleType, T.FloatType)):
            problem = (
                F.when(value.isNull(), ok)
                .when(F.isnan(value), F.lit("not a number"))
                .when(value != F.floor(value), F.lit("fractional value for an integer column"))
                .when((value < F.lit(float(lo))) | (value >= F.lit(float(hi) + 1.0)),
                      F.lit(f"out of {integral} range"))
                .otherwise(ok)
            )
            return F.when(problem.isNull(), value).cast(target), problem
        problem = (
            F.when(value.isNull(), ok)
            .when((value < F.lit(lo)) | (value > F.lit(hi)), F.lit(f"out of {integral} range"))
            .otherwise(ok)
        )
        return F.when(problem.isNull(), value).cast(target), problem
    if isinstance(target, T.DoubleType):
        return value.cast("double"), ok
    raise ValueError(f"unsupported conversion {source} -> {target}")


def strict(converted: Column, problem: Column, column_name: str) -> Column:
    """Fail the job when ``problem`` is set; otherwise pass the value through."""
    return F.when(
        problem.isNotNull(),
        F.raise_error(F.concat(F.lit(f"cannot load column {column_name}: "), problem)),
    ).otherwise(converted)
