"""Segments of listeners with similar habits, by k-means on per-user totals."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..session import checkpoint_root
from .star import PLAY_PAGE

TOTALS = ["plays", "active_days", "artists", "paid_share"]


def listening_totals(log: DataFrame) -> DataFrame:
    """``user_id`` and TOTALS of every known user with plays; exact repeats count once.

    Plays are first counted per user, day and artist, so the distinct counts of a busy
    user see few rows.
    """
    plays = log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "")).distinct()
    day = cal.utc_date(cal.from_epoch_millis("ts")).alias("day")
    daily = plays.groupBy(F.col("userId").alias("user_id"), day, "artist").agg(
        F.count("*").alias("n"), F.count_if(F.col("level") == "paid").alias("paid")
    )
    return daily.groupBy("user_id").agg(
        F.sum("n").alias("plays"), F.countDistinct("day").alias("active_days"),
        F.countDistinct("artist").alias("artists"), (F.sum("paid") / F.sum("n")).alias("paid_share"),
    )


def listener_segments(log: DataFrame, segments: int = 5, starts: int = 4) -> DataFrame:
    """``user_id``, TOTALS and ``segment``, from 1 to ``segments``.

    Users are compared by the logarithms of their counts and the share of paid plays, all
    scaled to equal spread. Of ``starts`` random starts the one with the closest segments
    wins. Fewer distinct users than segments leave some segments empty, and users who are all
    alike are segment 1. A log without plays gives an empty table.
    """
    checkpoint_root(log.sparkSession)
    users = listening_totals(log).checkpoint()
    if users.isEmpty():
        return users.withColumn("segment", F.lit(1))
    logs = users.select("*", *(F.log1p(c).alias(f"_{c}") for c in TOTALS[:3]))
    raw = VectorAssembler(inputCols=["_plays", "_active_days", "_artists", "paid_share"], outputCol="_raw").transform(logs)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(raw)
    if not any(scaler.std):  # all users are alike
        return users.withColumn("segment", F.lit(1))
    scaled = scaler.transform(raw).select("user_id", *TOTALS, "features").checkpoint()
    models = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-6).fit(scaled) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(scaled).select("user_id", *TOTALS, (F.col("prediction") + 1).alias("segment"))
