"""Reading the delivered input tables and deriving the staging tables from them.

The input tables are Parquet: the staged activity log (``play_log``), the
raw log lines (``log_lines``), the staged catalogue (``song_catalog``), raw
catalogue files (``song_docs``), the JSON path mapping (``json_paths``) and
the state of earlier loads (``loaded_plays``, ``loaded_users``,
``loaded_time_keys``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import from_epoch_millis
from ..functions.convert import convert, strict
from ..schemas import STAGING_EVENTS, STAGING_SONGS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    raise KeyError(name)


def stage_events(raw: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """The activity log with the declared staging types (``staging_events``).

    ``raw`` holds the log with JSON-native types: numbers as BIGINT or DOUBLE,
    ``userId`` as text. Each column is converted strictly: ``''`` becomes NULL,
    a fractional or out-of-range integer, or text that is not a number, fails
    the job (``fail_on_bad``) so that nothing is written. ``ts`` (epoch
    milliseconds) becomes a UTC wall-clock TIMESTAMP_NTZ. Strings are copied
    unchanged and every row is kept.
    """
    cols = []
    for f in STAGING_EVENTS.schema.fields:
        src = _field(raw, f.name)
        value = F.col(src.name)
        if f.name == "ts":
            ms, problem = convert(value, src.dataType, T.LongType())
            out = from_epoch_millis(strict(ms, problem, "ts") if fail_on_bad else ms)
        else:
            conv, problem = convert(value, src.dataType, f.dataType)
            out = strict(conv, problem, f.name) if fail_on_bad else conv
        cols.append(out.alias(f.name))
    return raw.select(*cols)


def stage_songs(raw: DataFrame) -> DataFrame:
    """The catalogue with the declared staging column order and types."""
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SONGS.schema.fields]
    )
