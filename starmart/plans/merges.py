"""Merges that keep one row per key: users by latest state, songs by new delivery."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import latest_per_key
from ..operators.sequence import ordered_scan
from ..schemas import STAGING_SONGS, TableSpec
from ..sources.json_lines import load_json_lines, name_paths
from ..warehouse import Warehouse, enforce_not_null
from . import star

VERSION = ["title", "artist_id", "year", "duration"]
SONG_HISTORY = TableSpec(
    "song_history",
    T.StructType(
        [T.StructField("song_id", T.StringType())]
        + [f for c in VERSION for f in STAGING_SONGS.schema.fields if f.name == c]
        + [
            T.StructField("valid_from", T.TimestampNTZType()),
            T.StructField("valid_to", T.TimestampNTZType()),
            T.StructField("deliveries", T.LongType()),
        ]
    ),
    key=("song_id", "valid_from"),
    required=("song_id", "title", "artist_id", "valid_from"),
)


def merge_users_latest(latest: DataFrame, target: DataFrame) -> DataFrame:
    """Users after merging latest play states into ``target``.

    A user with a latest state takes it, replacing all of its target rows. A
    user only in the target keeps one of its rows: greatest level, then first
    name, last name and gender (NULLs lose). Merging again changes nothing.
    """
    cols = star.USER_COLUMNS
    only_target = target.join(latest.select("user_id"), "user_id", "left_anti")
    order = ["level", "first_name", "last_name", "gender"]
    kept = latest_per_key(only_target, ["user_id"], order, cols[1:]).select(*cols)
    return latest.select(*cols).unionByName(kept)


def merge_songs(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Songs after replacing every base row of an incoming song_id by the incoming rows."""
    cols = star.SONG_COLUMNS
    fresh = incoming.select(*cols).distinct()
    kept = base.select(*cols).join(fresh.select("song_id").distinct(), "song_id", "left_anti")
    return kept.select(*cols).unionByName(fresh)


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """All catalogue records of timed deliveries, with ``delivered_at``, ``delivery_id`` and ``line_no``."""
    lines = deliveries.select(
        "path", "delivered_at", "delivery_id", F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    )
    return load_json_lines(lines, STAGING_SONGS, name_paths(STAGING_SONGS), keep=["delivered_at", "delivery_id", "line_no"])


def song_periods(deliveries: DataFrame) -> DataFrame:
    """The versions of each song over time, from timed deliveries of catalogue files.

    Of a song's records delivered at one time, the last counts (by ``delivery_id``, then
    line). A period is a run of counted records with the same version; it ends where the
    next begins. A bad record, or one without song, title or artist, fails the job.
    """
    records = enforce_not_null(delivered_records(deliveries), ["song_id", "title", "artist_id"], "song deliveries")
    counted = (
        records.groupBy("song_id", "delivered_at")
        .agg(F.max(F.struct("delivery_id", "line_no", *VERSION)).alias("_r"))
        .select("song_id", "delivered_at", *[f"_r.{c}" for c in VERSION])
    )
    by_time = [("delivered_at", False)]
    compared = ordered_scan(counted, ["song_id"], by_time, lag_cols=VERSION)
    differs = reduce(or_, (~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in VERSION))
    starts = (~F.col("has_prev") | differs).cast("int").alias("starts")
    numbered = ordered_scan(
        compared.select(*counted.columns, starts), ["song_id"], by_time, running_sums={"period": "starts"}
    )
    periods = numbered.groupBy("song_id", "period").agg(
        *[F.first(c).alias(c) for c in VERSION],
        F.min("delivered_at").alias("valid_from"), F.count(F.lit(1)).alias("deliveries"),
    )
    following = periods.select("song_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["song_id", "period"], "left").select(*SONG_HISTORY.columns)


def merge_song_deliveries(wh: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Write the version history and give each delivered song its newest version; return the history.

    Neither the order of the deliveries nor a repeated merge changes the tables. Both tables
    change at one moment, so a merge that stops half-way changes neither.
    """
    wh.specs.setdefault(SONG_HISTORY.name, SONG_HISTORY)
    history = song_periods(deliveries).checkpoint()
    songs = merge_songs(wh.table("songs"), history.where("valid_to IS NULL"))
    wh.replace_all({SONG_HISTORY.name: history, "songs": songs})
    return wh.table(SONG_HISTORY.name)
