"""Estimates and predictions against exact answers, on made-up logs."""

from pyspark.sql import functions as F
from starmart.plans.segments import listener_segments
from starmart.plans.sketches import approx_daily_listeners, approx_play_length_quantiles
from starmart.plans.upgrades import predict_paid_upgrade

DAY = 86_400_000
NOV_1 = 1_793_491_200_000  # 2026-11-01 in epoch milliseconds


def test_daily_listeners_are_within_the_stated_error(spark):
    log = spark.range(40_000).select(
        F.lit("NextSong").alias("page"), (F.lit(NOV_1) + (F.col("id") % 2) * DAY).alias("ts"),
        (F.col("id") % 9_000).cast("string").alias("userId"),
    )
    found = approx_daily_listeners(log).collect()
    assert len(found) == 2 and all(abs(r.listeners - 4_500) < 4_500 * 0.02 for r in found)


def test_length_quantiles_are_within_their_rank_error(spark):
    log = spark.range(1, 20_001).select(
        F.lit("NextSong").alias("page"), F.lit(NOV_1).alias("ts"), F.col("id").cast("double").alias("length")
    )
    (row,) = approx_play_length_quantiles(log, accuracy=1_000).collect()
    assert row.plays == 20_000 and abs(row.p50 - 10_000) <= 20 and abs(row.p95 - 19_000) <= 20


def test_active_users_that_were_held_out_score_higher(spark):
    """Of 200 users, every third is five times as active and pays after the cut-off."""
    users = spark.range(200).withColumn("keen", F.col("id") % 3 == 0)
    before = users.withColumn("n", F.explode(F.sequence(F.lit(1), F.when(F.col("keen"), 25).otherwise(5) + F.col("id").cast("int") % 4)))
    after = users.withColumn("n", F.lit(40))
    log = before.unionByName(after).select(
        F.col("id").cast("string").alias("userId"), (NOV_1 + F.col("n").cast("long") * DAY).alias("ts"),
        F.lit("NextSong").alias("page"), F.when(F.col("keen") & (F.col("n") == 40), "paid").otherwise("free").alias("level"),
        F.col("n").cast("long").alias("sessionId"), F.lit(200.0).alias("length"), F.lit(float(NOV_1)).alias("registration"),
    )
    held_out = [r for r in predict_paid_upgrade(log).collect() if int(r.user_id) % 2]
    good, other = ([r.score for r in held_out if r.label == label] for label in (1, 0))
    assert good and other and min(good) > max(other)


def test_segments_separate_listeners_with_different_habits(spark):
    """Five kinds of users, by plays for each of 1 to 16 days and subscription; 40 of each."""
    kinds = spark.createDataFrame([(0, 1, 1, "free"), (1, 1, 1, "paid"), (2, 16, 1, "free"), (3, 16, 20, "free"), (4, 16, 20, "paid")],
                                  "kind int, days int, songs int, level string")
    plays = kinds.crossJoin(spark.range(40)).selectExpr("*", "explode(sequence(1, days)) AS day").selectExpr("*", "explode(sequence(1, songs)) AS song")
    log = plays.select(
        F.concat_ws("-", "kind", "id").alias("userId"), (NOV_1 + F.col("day") * F.lit(DAY) + F.col("song")).alias("ts"),
        F.lit("NextSong").alias("page"), "level", F.col("song").cast("string").alias("artist"),
    )
    found = listener_segments(log.union(log)).collect()
    assert len(found) == 200
    assert len({(r.user_id[0], r.segment) for r in found}) == len({r.segment for r in found}) == 5
    assert {(r.plays, r.active_days, r.artists, r.paid_share) for r in found if r.user_id[0] == "4"} == {(320, 16, 20, 1.0)}
    assert listener_segments(log.limit(0)).isEmpty()
    assert listener_segments(log.where("userId = '0-1'")).count() == 1
