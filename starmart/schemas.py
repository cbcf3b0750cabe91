"""Declared table layouts of the warehouse: two staging tables and a star schema.

Each spec carries the Spark schema, the declared key and the columns that must
never be NULL. Types follow the warehouse DDL: ``float`` is an 8-byte double,
``timestamp`` is a wall-clock time with no zone (TIMESTAMP_NTZ), identifiers
are compared case-insensitively by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

# Staging columns of the activity log, in the positional order of the JSON path mapping.
STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", L), ("sessionId", I), ("song", S), ("status", I),
        ("ts", TS), ("userAgent", S), ("userId", I),
    ),
    key=(),
    required=(),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ),
    key=(),
    required=(),
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", S), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", S), ("location", S), ("user_agent", S),
    ),
    key=("songplay_id",),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
)

USERS = TableSpec(
    "users",
    _struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key=("user_id",),
    required=("user_id", "first_name"),
)

SONGS = TableSpec(
    "songs",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    key=("song_id",),
    required=("song_id", "title", "artist_id"),
)

ARTISTS = TableSpec(
    "artists",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    key=("artist_id",),
    required=("artist_id", "name"),
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
        ("weekday", I),
    ),
    key=("start_time",),
    required=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
BY_NAME = {t.name: t for t in ALL_TABLES}

# Columns a quarantining load adds to locate each source line.
SOURCE_LINE_FIELDS = (T.StructField("path", S, True), T.StructField("line_no", I, True))

QUARANTINE_SCHEMA = _struct(("path", S), ("line_no", I), ("line", S), ("reason", S))


def type_name(dt: T.DataType) -> str:
    """Short SQL type name used in schema listings."""
    return dt.simpleString()
