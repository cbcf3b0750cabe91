"""Songs that belong together: those that many sessions share, and those that listening flows to."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import ordered_scan
from ..session import checkpoint_root, shuffle_partitions

PLAY_PAGE = "NextSong"


def songs_played_together(plays: DataFrame, share: float = 0.01, sessions: int = 20) -> DataFrame:
    """``songs, sessions, share``: every set of two songs or more that enough sessions have in common.

    Enough are ``share`` of all sessions and ``sessions`` at least. Repeated plays and their order
    don't matter. Frequent sets are mined with FP-growth, whose tasks each get the sessions of
    some songs, cut down to frequent ones.
    """
    baskets = plays.where("session_id IS NOT NULL").groupBy("session_id").agg(F.collect_set("song_id").alias("items")).select("items")
    total = baskets.count()
    # A set needs ``least`` sessions; half a session less keeps rounding from moving that.
    least = max(-(-round(share * 1e9) * total // 10**9), sessions)
    if least > total:
        return plays.sparkSession.createDataFrame([], "songs array<string>, sessions bigint, share double")
    found = FPGrowth(minSupport=(least - 0.5) / total).fit(baskets).freqItemsets.where("size(items) > 1")
    return found.select(F.array_sort("items").alias("songs"), F.col("freq").alias("sessions"), (F.col("freq") / total).alias("share"))


def song_steps(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each song follows each other one within a session.

    Returns the songs, ``id, song, artist, plays``, and the steps, ``origin, target, weight``, where
    the weights of a song's steps add up to 1.

    Songs get numbers in the order of their names first, so that plays travel without texts. What else
    a log row says only tells repeated rows from others, and travels as a hash.
    """
    log = log.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("artist").isNotNull())
    names = ordered_scan(log.select("song", "artist").distinct(), [], [("song", False), ("artist", False)], number_as="id").checkpoint()
    place = ["sessionId", "itemInSession", "ts"]
    others = [F.col(c) for c in log.columns if c not in (*place, "song", "artist")]
    # A hash passes over nulls, so it also takes in where they are.
    rest = F.xxhash64(*others, *[c.isNull() for c in others]).alias("rest")
    plays = log.select(*place, "song", "artist", rest).join(names, ["song", "artist"]).select(*place, "id", "rest").distinct()
    order = [("itemInSession", False), ("ts", False), ("id", False)]
    scanned = ordered_scan(plays.drop("rest"), ["sessionId"], order, lag_cols=["id"])
    songs = names.join(scanned.groupBy("id").agg(F.count("*").alias("plays")), "id").select("id", "song", "artist", "plays").checkpoint()
    pairs = scanned.where("has_prev").groupBy(F.col("prev_id").alias("origin"), F.col("id").alias("target")).agg(F.count("*").alias("n")).checkpoint()
    totals = pairs.groupBy("origin").agg(F.sum("n").alias("total"))
    return songs, pairs.join(totals, "origin").select("origin", "target", (F.col("n") / F.col("total")).alias("weight"))


def rank_songs_by_flow(log: DataFrame, follow: float = 0.85, error: float = 0.0005) -> DataFrame:
    """``song, artist, plays, score``: the share of all listening that ends up at each song.

    A listener goes on to the next song in ``follow`` of all cases and else to any song; after songs
    that nothing follows, always to any. The scores add up to 1. They start near each song's share of
    plays and are refined until the changes still to come are below ``error`` of every score.
    """
    checkpoint_root(log.sparkSession)
    songs, steps = song_steps(log)
    count, total = songs.agg(F.count("*"), F.sum("plays")).first()
    if not count:
        return songs.select("song", "artist", "plays", F.lit(0.0).alias("score"))
    # Steps stay where their origin is, so that each round only moves scores.
    steps = steps.repartition(shuffle_partitions(log.sparkSession), "origin").persist(StorageLevel.DISK_ONLY)
    scores = songs.select("id", ((1 - follow) / count + follow * F.col("plays") / total).alias("score")).checkpoint()
    while True:
        flow = steps.join(scores.withColumnRenamed("id", "origin"), "origin").groupBy(F.col("target").alias("id")).agg(
            F.sum(F.col("score") * F.col("weight")).alias("flow")
        )
        flows = scores.join(flow, "id", "left").select("id", "score", F.coalesce("flow", F.lit(0.0)).alias("flow")).checkpoint()
        # What flows nowhere is the score of songs that nothing follows.
        lost = 1 - flows.agg(F.sum("flow")).first()[0]
        score = (1 - follow) / count + follow * (F.col("flow") + lost / count)
        # All later changes together are at most follow / (1 - follow) times the last one.
        worst = flows.agg(F.max(F.abs(score - F.col("score")) / score)).first()[0]
        scores = flows.select("id", score.alias("score"))
        if worst * follow / (1 - follow) <= error:
            steps.unpersist()
            return songs.join(scores, "id").select("song", "artist", "plays", "score")
