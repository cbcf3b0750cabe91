"""Approximate statistics over the activity log.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Each
executor builds partial sketches and only the sketches are shuffled, so the
cost stays flat however many rows a day or a hot user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

PLAY_PAGE = "NextSong"


def _play_date() -> F.Column:
    return cal.utc_date(cal.from_epoch_millis("ts")).alias("play_date")


def approx_daily_listeners(log: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct listeners per day (relative standard deviation ``rsd``)."""
    plays = log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != ""))
    return plays.groupBy(_play_date()).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")
    )


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact play count and estimated median and 95th percentile length.

    With ``accuracy`` a, each estimate's rank is within n / a of the exact rank.
    """
    lengths = log.where((F.col("page") == PLAY_PAGE) & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    return (
        lengths.groupBy(_play_date())
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
        .select("play_date", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def heavy_hitter_songs(log: DataFrame, share: float = 0.005) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays.

    Counts are exact: a grouped count combines map-side, so its shuffle carries
    one row per distinct pair and partition, which is no larger than a sketch
    with the required error bound would be.
    """
    plays = log.where(F.col("page") == PLAY_PAGE)
    total = plays.select(F.count(F.lit(1))).scalar()
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") >= total * F.lit(share)).select(
        "song", "artist", F.col("plays").cast("double")
    )
