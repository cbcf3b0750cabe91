"""Predicting which free users will upgrade to a paid subscription.

Features are per-user aggregates of activity before a cut-off (request mix,
listening volume, sessions, active days, tenure). Labels come from activity
after it. A logistic regression is trained on users with even ids and scores
every candidate, so the odd ids stay held out for evaluation. Feature
extraction is a single grouped aggregate with map-side combining; training
uses Spark ML's distributed optimiser.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

CUTOFF = "2026-12-01 00:00:00"
# Pages whose request counts describe how a user engages with the app.
SIGNAL_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Upgrade", "Submit Upgrade", "Downgrade", "Error", "Help", "Settings", "Home", "Logout",
]


# Of all features, these do best in cross-validation among the training users (even ids):
# page shares and rare pages only add noise.
MODEL_FEATURES = [
    "f_sessions", "f_active_days", "f_requests", "f_listen_hours", "f_age_days", "f_tenure_days",
    "f_log_n_thumbs_up", "f_log_n_roll_advert", "f_log_n_settings", "f_log_n_add_to_playlist",
]


def _feature_name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def candidates_with_features(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per candidate: user_id, label and numeric features."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    known = log.where(F.col("userId") != "").withColumn("ts_utc", cal.from_epoch_millis("ts"))
    before = F.col("ts_utc") < cut
    aggs = [
        F.count(F.when(before, F.lit(1))).alias("n_before"),
        F.count(F.when(before & (F.col("level") != "free"), F.lit(1))).alias("n_not_free"),
        F.count(F.when(before & F.col("level").isNull(), F.lit(1))).alias("n_null_level"),
        F.max(F.when(~before & (F.col("level") == "paid"), F.lit(1)).otherwise(F.lit(0))).alias("label"),
        F.countDistinct(F.when(before, F.col("sessionId"))).alias("sessions"),
        F.countDistinct(F.when(before, F.to_date("ts_utc"))).alias("active_days"),
        F.coalesce(F.sum(F.when(before & (F.col("page") == "NextSong"), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        F.min(F.when(before, F.col("ts"))).alias("first_ts"),
        F.max(F.when(before, F.col("ts"))).alias("last_ts"),
        F.min(F.when(before, F.col("registration"))).alias("registration"),
    ] + [
        F.count(F.when(before & (F.col("page") == p), F.lit(1))).alias(_feature_name(p))
        for p in SIGNAL_PAGES
    ]
    per_user = known.groupBy(F.col("userId").alias("user_id")).agg(*aggs)
    cands = per_user.where((F.col("n_before") > 0) & (F.col("n_not_free") == 0) & (F.col("n_null_level") == 0))
    cutoff_ms = cal.to_epoch_millis(cut)
    day = F.lit(86_400_000.0)
    return cands.select(
        "user_id",
        F.col("label").cast("int").alias("label"),
        F.log1p("n_before").alias("f_requests"),
        F.log1p("sessions").alias("f_sessions"),
        F.log1p("active_days").alias("f_active_days"),
        F.log1p(F.col("listen_seconds") / 3600.0).alias("f_listen_hours"),
        ((cutoff_ms - F.col("first_ts")) / day).alias("f_age_days"),
        ((cutoff_ms - F.col("last_ts")) / day).alias("f_idle_days"),
        F.coalesce((cutoff_ms - F.col("registration")) / day, F.lit(0.0)).alias("f_tenure_days"),
        *[
            (F.col(_feature_name(p)) / F.col("n_before")).alias("f_share_" + _feature_name(p))
            for p in SIGNAL_PAGES
        ],
        *[F.log1p(_feature_name(p)).alias("f_log_" + _feature_name(p)) for p in SIGNAL_PAGES],
    )


def predict_paid_upgrade(log: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``(user_id, score, label)``: upgrade likelihood in [0, 1] for each candidate."""
    data = candidates_with_features(log, cutoff)
    features = MODEL_FEATURES
    train = data.where(F.col("user_id").cast("bigint") % 2 == 0)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.5,
                               elasticNetParam=0.0, maxIter=100),
        ]
    ).fit(train)
    scored = model.transform(data)
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("score"),
        F.col("label").cast("int"),
    )
