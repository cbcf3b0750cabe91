"""Star-schema builds: the rows each load appends to the fact and dimensions.

Inputs are the staging tables: ``events`` with the ``staging_events`` types
and ``songs`` with the ``staging_songs`` columns. Targets are the star tables
as they stand before the append. Every build is a pure function returning a
DataFrame with the target's columns, so it can be inspected, tested and
written by the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..operators.guards import anti_join_existing, drop_most_existing, not_in_existing
from ..operators.keys import assign_surrogate_key, current_max
from ..operators.latest import latest_per_key, rows_at_group_max
from ..operators.matching import matched_plays
from ..schemas import SONGPLAYS

FACT_COLUMNS = [c for c in SONGPLAYS.columns if c != "songplay_id"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]

PLAY_PAGE = "NextSong"


def user_text(events: DataFrame) -> DataFrame:
    """Events with ``user_id`` and ``session_id`` as decimal text."""
    return events.withColumn("user_id", F.col("userId").cast("string")).withColumn(
        "session_id", F.col("sessionId").cast("string")
    )


def plays(events: DataFrame) -> DataFrame:
    """Song plays of the log: requests of the ``NextSong`` page."""
    return events.where(F.col("page") == PLAY_PAGE)


def known_user_plays(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("userId").isNotNull())


def matched_fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every pair of a known user's play and an exactly matching record."""
    m = matched_plays(user_text(known_user_plays(events)), songs)
    return m.select(
        F.col("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def new_fact_rows(events: DataFrame, songs: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Matched plays minus those whose user, time and session are loaded.

    The guard is plain equality, so a play without a session always passes. Most loaded plays are
    left out where the log is read, so that they are neither shuffled nor matched.
    """
    if existing is None:
        return matched_fact_rows(events, songs)
    candidates = user_text(known_user_plays(events))
    span = (plays(events), "ts", "start_time")
    keys = [("user_id", "user_id"), ("ts", "start_time"), ("session_id", "session_id")]
    rows = matched_fact_rows(drop_most_existing(candidates, existing, keys, span), songs)
    return anti_join_existing(rows, existing, [(t, t) for _, t in keys], span)


def build_songplays(events: DataFrame, songs: DataFrame, existing: DataFrame | None) -> DataFrame:
    """New fact rows with surrogate keys continuing after the loaded ones."""
    rows = new_fact_rows(events, songs, existing)
    start = current_max(existing, "songplay_id") if existing is not None else 0
    return assign_surrogate_key(rows, "songplay_id", FACT_COLUMNS, start_after=start)


def build_users(events: DataFrame) -> DataFrame:
    """One row per known user, as of the user's latest play.

    Latest means greatest ``ts``, then highest ``sessionId``, then highest
    ``itemInSession``. Only plays count, however late other pages are.
    """
    src = known_user_plays(events).select(
        F.col("userId").cast("string").alias("user_id"),
        "ts", "sessionId", "itemInSession",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    )
    return latest_per_key(
        src, ["user_id"], ["ts", "sessionId", "itemInSession"], USER_COLUMNS[1:]
    ).select(*USER_COLUMNS)


def build_songs(songs: DataFrame) -> DataFrame:
    """Distinct song attribute tuples; a song_id may repeat across tuples."""
    return songs.select(*SONG_COLUMNS).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute tuples; an artist_id may repeat across tuples."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def new_time_keys(events: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct non-NULL request times of every page, minus loaded ones."""
    keys = events.where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
    if existing is None:
        return keys
    return keys.join(existing.select("start_time"), "start_time", "left_anti")


def build_time(events: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Calendar rows for the new request times."""
    return new_time_keys(events, existing).select(*calendar_columns("start_time"))


def _user_attrs(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("userId").cast("string").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def build_user_states(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct user tuples of plays by users not in ``users`` (SQL NOT IN)."""
    attrs = _user_attrs(plays(events)).distinct()
    return not_in_existing(attrs, users, "user_id", "user_id")


def build_users_by_max_ts(events: DataFrame) -> DataFrame:
    """Attributes of every row at each known user's latest request, any page."""
    known = events.where(F.col("userId").isNotNull())
    return _user_attrs(rows_at_group_max(known, ["userId"], "ts"))


def search_songplays(
    songplays: DataFrame, songs: DataFrame, users: DataFrame, user_id: str
) -> DataFrame:
    """One user's plays with song title, artist name and first name.

    Each dimension is reduced to one name per key (the smallest) before the
    join, so repeated dimension rows never multiply plays. The dimensions are
    first cut down to the keys of the selected plays.
    """
    fact = songplays.where(F.col("user_id") == user_id)
    song_keys = fact.select("song_id").distinct()
    artist_keys = fact.select("artist_id").distinct()
    titles = (
        songs.join(song_keys, "song_id", "left_semi")
        .groupBy("song_id").agg(F.min("title").alias("title"))
    )
    names = (
        songs.join(artist_keys, "artist_id", "left_semi")
        .groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    )
    firsts = (
        users.where(F.col("user_id") == user_id)
        .groupBy("user_id").agg(F.min("first_name").alias("first_name"))
    )
    return (
        fact.join(titles, "song_id", "left")
        .join(names, "artist_id", "left")
        .join(firsts, "user_id", "left")
        .select("songplay_id", "start_time", "level", "session_id", "title", "artist_name", "first_name")
    )


#: Weekend plays by women of songs from 2000 or later whose artist has a known latitude.
WEEKEND_SEARCH = """
SELECT * FROM songplays p
WHERE EXISTS (SELECT 1 FROM time t WHERE t.start_time = p.start_time AND t.weekday IN (0, 6))
  AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id AND u.gender = 'F')
  AND EXISTS (SELECT 1 FROM songs s WHERE s.song_id = p.song_id AND s.year >= 2000)
  AND EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = p.artist_id AND a.latitude IS NOT NULL)
"""


def search_by_sql(tables: dict[str, DataFrame], text: str = WEEKEND_SEARCH) -> DataFrame:
    """The result of a SELECT over ``tables``, each of which answers to its name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return next(iter(tables.values())).sparkSession.sql(text)
