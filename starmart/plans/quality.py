"""Data-quality checks: key audits, referential checks, catalogue coverage.

Each check returns only the offending rows (or a per-day rate), so a sound
table gives an empty result. All are joins and aggregates with map-side
combining; no check collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import calendar as cal
from ..functions.convert import convert
from ..operators.keys import duplicate_keys, timestamp_text
from ..operators.latest import count_at_max
from ..operators.matching import near_matches, plays_with_matches
from ..sources.json_lines import json_objects
from . import star

PLAY_PAGE = "NextSong"
_FILE_RE = r"(?:^|/)(\d{4}-\d{2}-\d{2})-events-\d{3}\.json\z"
DAY_MS = 86_400_000
FIRST_MS = -62_135_596_800_000  # the start of year 1, before which there are no dates


def _plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == PLAY_PAGE)


def _user_or_null() -> Column:
    return F.when(F.col("userId") == "", F.lit(None)).otherwise(F.col("userId"))


def audit_duplicate_keys(
    catalogue: DataFrame, songplays: DataFrame, users: DataFrame, time_keys: DataFrame
) -> DataFrame:
    """Key values held by more than one row, for each of the five star tables."""
    songs = star.build_songs(catalogue)
    artists = star.build_artists(catalogue)
    return (
        duplicate_keys(songs, "song_id", "songs")
        .unionByName(duplicate_keys(artists, "artist_id", "artists"))
        .unionByName(duplicate_keys(users, "user_id", "users"))
        .unionByName(duplicate_keys(songplays, "songplay_id", "songplays"))
        .unionByName(duplicate_keys(time_keys, "start_time", "time", to_text=timestamp_text))
    )


def orphan_facts(
    songplays: DataFrame, users: DataFrame, catalogue: DataFrame, time_keys: DataFrame
) -> DataFrame:
    """Fact rows whose user, song, artist or time has no dimension row."""

    def present(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))

    f = songplays.select("songplay_id", "user_id", "song_id", "artist_id", "start_time")
    f = f.join(present(users, "user_id", "_u"), "user_id", "left")
    f = f.join(present(catalogue, "song_id", "_s"), "song_id", "left")
    f = f.join(present(catalogue, "artist_id", "_a"), "artist_id", "left")
    f = f.join(present(time_keys, "start_time", "_t"), "start_time", "left")
    out = f.select(
        "songplay_id",
        F.col("_u").isNull().alias("missing_user"),
        F.col("_s").isNull().alias("missing_song"),
        F.col("_a").isNull().alias("missing_artist"),
        F.col("_t").isNull().alias("missing_time"),
    )
    return out.where("missing_user OR missing_song OR missing_artist OR missing_time")


def artist_attribute_conflicts(catalogue: DataFrame) -> DataFrame:
    """Artists with more than one distinct (name, location, coordinates) tuple."""
    tuple_ = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (
        catalogue.groupBy("artist_id")
        .agg(F.countDistinct(tuple_).alias("variants"), F.count(F.lit(1)).alias("records"))
        .where(F.col("variants") > 1)
    )


def match_plays_to_catalog(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every play with its exact catalogue matches; unmatched plays kept once."""
    m = plays_with_matches(_plays(log), catalogue)
    return m.select(
        _user_or_null().alias("user_id"),
        cal.from_epoch_millis("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        "song", "artist", "length", "song_id", "artist_id",
    )


def near_miss_matches(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Plays missing the catalogue only by case, outer spaces or a tiny length gap."""
    m = near_matches(_plays(log), catalogue)
    return m.select(
        _user_or_null().alias("user_id"),
        cal.from_epoch_millis("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        "song", "artist", "length", "song_id", "duration",
    )


def catalog_match_rate_by_day(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Daily share of plays with at least one exact catalogue match."""
    # Distinct record keys cannot fan a play out, so a left join flags it once.
    keys = catalogue.select("title", "artist_name", "duration").distinct().withColumn("_m", F.lit(1))
    plays = _plays(log)
    cond = (
        (plays["song"] == keys["title"])
        & (plays["artist"] == keys["artist_name"])
        & (plays["length"] == keys["duration"])
    )
    flagged = plays.join(keys, cond, "left")
    return (
        flagged.groupBy(cal.utc_date(cal.from_epoch_millis("ts")).alias("play_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count("_m").alias("matched"))
        .withColumn("match_rate", (F.col("matched") / F.col("plays")).cast("double"))
    )


def latest_ts_per_user(log: DataFrame) -> DataFrame:
    """Each known user's latest request time and how many rows share it."""
    known = log.where(F.col("userId") != "")
    best = count_at_max(known, ["userId"], "ts")
    return best.select(
        F.col("userId").alias("user_id"),
        cal.from_epoch_millis("ts").alias("latest_ts"),
        F.col("rows_at_max").cast("bigint").alias("rows_at_latest"),
    )


def dedupe_play_log(log: DataFrame) -> DataFrame:
    """One row per distinct request (all columns compared, NULLs equal)."""
    return log.distinct()


def late_log_lines(lines: DataFrame) -> DataFrame:
    """Lines whose event date is before the date in their file name; a ``ts`` may have a fraction."""
    return late_lines(lines, fractions=True).select("path", F.col("line_no").cast("int"), "file_date", "event_date", "days_late")


def late_lines(lines: DataFrame, fractions: bool = False) -> DataFrame:
    """The late lines with their ``page`` and ``delay_ms``, the time from the event to 00:00 UTC of the file's date.

    Files without a real date in their name are ignored, and so are lines that are not one
    JSON object with a whole number as ``ts``. With ``fractions``, other numbers are rounded down.
    """
    dated = lines.withColumn("file_date", F.regexp_extract("path", _FILE_RE, 1).try_cast("date"))
    objects = json_objects(dated.where("file_date IS NOT NULL"))
    ts = F.variant_get("object", "$['ts']", "string")
    if fractions:
        ts = F.floor(ts.try_cast("decimal(38,18)")).cast("string")
    ms, problem = convert(ts, T.StringType(), T.LongType())
    midnight = F.unix_date("file_date").cast("bigint") * DAY_MS
    known = problem.isNull() & (ms >= FIRST_MS)
    late = objects.withColumn("delay_ms", midnight - F.when(known, ms)).where("delay_ms > 0")
    days = F.ceil(F.col("delay_ms") / DAY_MS).cast("int")
    return late.select(
        "path", "line_no", "file_date", F.date_sub("file_date", days).alias("event_date"), days.alias("days_late"),
        F.variant_get("object", "$['page']", "string").alias("page"), "delay_ms",
    )


def catalogue_duration_drift(log: DataFrame, catalogue: DataFrame, rounding: float = 0.000005) -> DataFrame:
    """Songs with plays whose length differs from every catalogue duration by more than rounding.

    Plays are counted per length before the join, so a popular song meets the catalogue once
    for each of its lengths.
    """
    lengths = _plays(log).where(F.col("length").isNotNull()).groupBy("song", "artist", "length").agg(F.count("*").alias("n"))
    durations = catalogue.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "duration").distinct()
    drift = F.min(F.abs(F.col("length") - F.col("duration")))
    drifts = lengths.join(durations, ["song", "artist"]).groupBy("song", "artist", "length", "n").agg(drift.alias("drift"))
    drifted = F.col("drift") > rounding
    return drifts.groupBy("song", "artist").agg(
        F.sum("n").alias("plays"),
        F.sum(F.when(drifted, F.col("n")).otherwise(0)).alias("drifted_plays"),
        F.max("drift").alias("max_drift"),
    ).where("drifted_plays > 0")


def reconcile_log_with_facts(log: DataFrame, catalogue: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day: plays that should be facts, facts loaded, and where the two disagree.

    A play and a fact are the same if user, time and session are equal; a NULL session
    equals nothing.
    """
    key = ["user_id", "start_time", "session_id"]
    records = catalogue.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    )
    known = _plays(log).where("userId != ''").join(records, ["song", "artist", "length"], "left_semi")
    expected = known.select(
        F.col("userId").alias("user_id"), cal.from_epoch_millis("ts").alias("start_time"),
        F.col("sessionId").cast("string").alias("session_id"),
    ).distinct()
    copies = fact.groupBy(*key, "song_id", "artist_id").agg((F.count("*") - 1).alias("n"))
    counts = {
        "expected": expected.withColumn("n", F.lit(1)),
        "loaded": fact.withColumn("n", F.lit(1)),
        "missing": expected.join(fact, key, "left_anti").withColumn("n", F.lit(1)),
        "unexplained": fact.join(expected, key, "left_anti").withColumn("n", F.lit(1)),
        "repeated": copies,
    }
    rows = None
    for name, found in counts.items():
        part = found.select(
            F.to_date("start_time").alias("play_date"),
            *((F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts),
        )
        rows = part if rows is None else rows.union(part)
    return rows.groupBy("play_date").agg(*(F.sum(c).alias(c) for c in counts))


def audit_log_keys(lines: DataFrame, mapped: list[str]) -> DataFrame:
    """Top-level keys and value types of the raw log, and whether the load maps the key.

    Lines that are not exactly one JSON object are ignored. ``mapped`` are the keys that the
    path mapping reads; the load loses the values of all others.
    """
    values = json_objects(lines).lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("object").outer()))
    kind = F.schema_of_variant("value")
    value_type = (
        F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )
    per_file = values.groupBy("key", value_type.alias("value_type"), "path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("key", "value_type")
        .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"))
        .withColumn("mapped", F.col("key").isin(mapped))
    )
