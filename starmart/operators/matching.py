"""Matching plays to catalogue records.

A play matches a catalogue record when song title, artist name and length
are exactly equal: no trimming, case folding or tolerance on the double.
Repeated plays or repeated records multiply rows. The join is a plain
equi-join on three keys, so Spark picks broadcast or sort-merge from the
actual sizes (the catalogue grows with the data and is never forced into a
broadcast), and adaptive execution splits partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_KEYS = ("song", "artist", "length")
RECORD_KEYS = ("title", "artist_name", "duration")


def _condition(plays: DataFrame, records: DataFrame):
    cond = None
    for p, r in zip(PLAY_KEYS, RECORD_KEYS):
        c = plays[p] == records[r]
        cond = c if cond is None else cond & c
    return cond


def matched_plays(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join: each play with every exactly matching record."""
    records = records.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    )
    return plays.join(records, _condition(plays, records), "inner")


def plays_with_matches(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Left outer join: unmatched plays keep one row with NULL record columns."""
    return plays.join(records, _condition(plays, records), "left")



def without_match(plays: DataFrame, records: DataFrame) -> DataFrame:
    """Plays that match no record."""
    keys = records.select(*RECORD_KEYS).distinct()
    return plays.join(keys, _condition(plays, keys), "left_anti")


def loose_key(text_col: str):
    """Text compared ignoring case and surrounding white space."""
    return F.lower(F.trim(F.col(text_col)))


def near_matches(plays: DataFrame, records: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Plays without an exact match paired with records that match loosely.

    Loosely means title and artist equal after trimming and lower-casing, and
    lengths within ``tolerance`` seconds. The equi-join runs on the loose text
    keys; the length tolerance is a residual filter on those candidates.
    """
    missed = without_match(plays, records)
    left = missed.withColumn("_ks", loose_key("song")).withColumn("_ka", loose_key("artist"))
    right = (
        records.select("song_id", "duration", "title", "artist_name")
        .withColumn("_kt", loose_key("title"))
        .withColumn("_kn", loose_key("artist_name"))
    )
    cond = (
        (left["_ks"] == right["_kt"])
        & (left["_ka"] == right["_kn"])
        & (F.abs(right["duration"] - left["length"]) <= F.lit(tolerance))
    )
    return left.join(right, cond, "inner")
