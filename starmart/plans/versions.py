"""Plays with the catalogue version of their song that was valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.sequence import ordered_scan
from ..session import checkpoint_root
from ..warehouse import enforce_not_null
from .merges import delivered_records

PLAY_PAGE = "NextSong"


def plays_with_song_version(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each play with the last record of its song that had been delivered when it was played.

    A play belongs to every ``song_id`` that has, at any time, a record with exactly its title,
    artist and length; plays without one are absent. ``title, year, duration, delivered_at`` are
    NULL where nothing had been delivered yet. A bad record, or one without a song, fails the job.

    Plays and records are put in one order by song and time. How many records came so far says
    which one is valid, so a popular song may be split over many tasks.
    """
    checkpoint_root(log.sparkSession)
    records = enforce_not_null(delivered_records(deliveries), ["song_id"], "song deliveries").checkpoint()
    keys = records.select("song_id", F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    played = log.where(F.col("page") == PLAY_PAGE).join(keys.distinct(), ["song", "artist", "length"]).select(
        "song_id", cal.from_epoch_millis("ts").alias("time"), F.lit(0).alias("is_record"),
        F.when(F.col("userId") != "", F.col("userId")).alias("user_id"), F.col("sessionId").alias("session_id"),
    )
    values = ["title", "year", "duration", "delivered_at"]
    delivered = records.select(
        "song_id", F.col("delivered_at").alias("time"), F.lit(1).alias("is_record"), "delivery_id", "line_no", *values
    )
    # A record counts for plays of the same time, so it comes before them.
    order = [("time", False), ("is_record", True), ("delivery_id", False), ("line_no", False)]
    mixed = ordered_scan(
        delivered.unionByName(played, allowMissingColumns=True), ["song_id"], order, running_sums={"version": "is_record"}
    ).checkpoint()
    valid = mixed.where("is_record = 1").select("song_id", "version", *values)
    plays = mixed.where("is_record = 0").select("user_id", F.col("time").alias("start_time"), "session_id", "song_id", "version")
    return plays.join(valid, ["song_id", "version"], "left").select("user_id", "start_time", "session_id", "song_id", *values)
