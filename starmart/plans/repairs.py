"""Repairing the fact table from the log: repeated plays go, missing ones come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.keys import assign_surrogate_key, current_max
from ..session import checkpoint_root
from .star import FACT_COLUMNS

PLAY_PAGE = "NextSong"
IDENTITY = ["start_time", "user_id", "song_id", "artist_id"]

#: The repaired table without its keys, over the tables ``loaded_plays``, ``play_log`` and ``records``.
REPAIRED_PLAYS_SQL = """
WITH kept AS (
  SELECT * FROM loaded_plays QUALIFY row_number() OVER (PARTITION BY start_time, user_id, song_id, artist_id ORDER BY songplay_id) = 1
), supported AS (
  SELECT CAST(epoch_ms(ts) AS TIMESTAMP) AS start_time, userId AS user_id, level, song_id, artist_id,
         CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
  FROM play_log JOIN records ON title = song AND artist_name = artist AND duration = length
  WHERE page = 'NextSong' AND userId <> ''
  QUALIFY row_number() OVER (PARTITION BY ts, userId, song_id, artist_id ORDER BY sessionId DESC, itemInSession DESC,
          level DESC NULLS LAST, location DESC NULLS LAST, userAgent DESC NULLS LAST) = 1
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM kept
UNION ALL SELECT * FROM supported s ANTI JOIN kept USING (start_time, user_id, song_id, artist_id)
"""


def repaired_songplays(loaded: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """The fact table with every play once: those loaded, and those that only the log knows.

    A play is told by its time, user, song and artist. Of repeated facts, the one with the smallest
    key stays as it is. A play of the log counts if a catalogue record has exactly its title,
    artist and length; of several, the one with the highest session and item is taken. New
    plays get keys above all loaded ones. Repairing again changes nothing.
    """
    checkpoint_root(loaded.sparkSession)
    others = [c for c in FACT_COLUMNS if c not in IDENTITY]
    first = F.min(F.struct("songplay_id", *others)).alias("first")
    kept = loaded.groupBy(*IDENTITY).agg(first).select(*IDENTITY, "first.*").checkpoint()

    songs = records.where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"), "song_id", "artist_id"
    ).distinct()
    plays = log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "")).join(songs, ["song", "artist", "length"])
    latest = F.max(F.struct("sessionId", "itemInSession", "level", "location", F.col("userAgent").alias("user_agent"))).alias("last")
    supported = plays.groupBy(
        cal.from_epoch_millis("ts").alias("start_time"), F.col("userId").alias("user_id"), "song_id", "artist_id"
    ).agg(latest).select(*IDENTITY, F.col("last.sessionId").cast("string").alias("session_id"), "last.level", "last.location", "last.user_agent")
    missing = supported.join(kept, IDENTITY, "left_anti").select(*FACT_COLUMNS)
    added = assign_surrogate_key(missing, "songplay_id", FACT_COLUMNS, start_after=current_max(loaded, "songplay_id"))
    return kept.select("songplay_id", *FACT_COLUMNS).unionByName(added)
