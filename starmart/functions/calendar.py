"""Time conversions and calendar parts, all as JVM-side column expressions.

Epoch milliseconds become UTC wall-clock timestamps with no zone attached
(TIMESTAMP_NTZ), so neither the session time zone nor the cluster's clock
setting can shift a play into another hour or day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds (integral number) to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), _epoch())


def to_epoch_millis(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ read as UTC back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch(), _col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a TIMESTAMP_NTZ (no zone arithmetic involved)."""
    return F.to_date(_col(ts))


def hour(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def day(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts)).cast("int")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number 1-53 (weeks start on Monday)."""
    return F.weekofyear(_col(ts)).cast("int")


def month(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("int")


def year(ts: Column | str) -> Column:
    """Calendar year, not the ISO week-numbering year."""
    return F.year(_col(ts)).cast("int")


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def iso_week_start(ts: Column | str) -> Column:
    """Date of the Monday that starts the ISO week of ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def iso_week_year(ts: Column | str) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(iso_week_start(ts), 3)).cast("int")


def calendar_columns(ts: str = "start_time") -> list[Column]:
    """The time dimension's columns for a timestamp column."""
    return [
        F.col(ts).alias("start_time"),
        hour(ts).alias("hour"),
        day(ts).alias("day"),
        iso_week(ts).alias("week"),
        month(ts).alias("month"),
        year(ts).alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    ]
