"""Stored daily totals per song, kept up to date as new plays are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TableSpec
from ..warehouse import Warehouse

KEY = ["play_date", "song_id"]
DAILY_SONG_TOTALS = TableSpec(
    "daily_song_totals",
    T.StructType([
        T.StructField("play_date", T.DateType()), T.StructField("song_id", T.StringType()),
        T.StructField("plays", T.LongType()), T.StructField("listeners", T.LongType()),
    ]),
    key=tuple(KEY),
    required=tuple(KEY),
)


def _dated(facts: DataFrame) -> DataFrame:
    return facts.withColumn("play_date", F.to_date("start_time"))


def daily_song_totals(facts: DataFrame) -> DataFrame:
    """``play_date, song_id, plays, listeners`` of a fact table; repeated facts are plays of their own."""
    return _dated(facts).groupBy(*KEY).agg(F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners"))


def store_totals(wh: Warehouse) -> None:
    """Store the totals of all facts loaded so far."""
    wh.specs.setdefault(DAILY_SONG_TOTALS.name, DAILY_SONG_TOTALS)
    wh.replace(DAILY_SONG_TOTALS.name, daily_song_totals(wh.table("songplays")))


def load_and_refresh(wh: Warehouse, new_facts: DataFrame) -> DataFrame:
    """Append facts and update the stored totals that they touch; return all, with ``refreshed``.

    A listener who was counted before must not count again, so the touched songs of a day are
    counted anew from their facts, old and new. All other totals stay as stored.
    """
    wh.append("songplays", new_facts)
    touched = _dated(wh.written("songplays")).select(*KEY).distinct().checkpoint()
    span = touched.agg(F.min("play_date"), F.max("play_date")).first()
    stored = wh.table(DAILY_SONG_TOTALS.name)
    # Plain bounds let the scan skip the files of other days.
    first, last = (F.lit(day).cast("date") for day in span)
    facts = wh.table("songplays").where((F.col("start_time") >= first) & (F.col("start_time") < F.date_add(last, 1)))
    counted = daily_song_totals(_dated(facts).join(touched, KEY, "left_semi").drop("play_date"))
    wh.replace(DAILY_SONG_TOTALS.name, stored.join(touched, KEY, "left_anti").unionByName(counted))
    marks = touched.withColumn("refreshed", F.lit(True))
    return wh.table(DAILY_SONG_TOTALS.name).join(marks, KEY, "left").fillna(False, "refreshed")
