"""Analytics over the fact table and the activity log.

Fact reports read the ``songplays`` table (``start_time``, ``user_id``,
``level``, ...). Log reports read the activity log with its delivered types
(``ts`` in epoch milliseconds, ``userId`` as text with ``''`` for anonymous
requests). Counting reports are hash aggregates with map-side combining, so a
hot user or song is reduced before any shuffle; per-user sequences use the
range-partitioned scans of ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.sequence import ordered_scan

PLAY_PAGE = "NextSong"
IDLE_GAP_MS = 30 * 60 * 1000  # inactivity that ends an activity session


def _is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def _known() -> Column:
    return F.col("userId") != ""


def log_time(log: DataFrame) -> DataFrame:
    """The log with ``ts_utc``: the request time as a UTC timestamp."""
    return log.withColumn("ts_utc", cal.from_epoch_millis("ts"))


def distinct_log(log: DataFrame) -> DataFrame:
    """The log without re-delivered exact repeats (all columns compared)."""
    return log.distinct()


def _share(count_col: str, total: Column) -> Column:
    return (F.col(count_col) / total).cast("double")


# ----------------------------------------------------------------- fact reports


def plays_per_hour_of_day(fact: DataFrame) -> DataFrame:
    total = fact.select(F.count(F.lit(1))).scalar()
    return (
        fact.groupBy(cal.hour("start_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
        .select("hour", "plays", "listeners", _share("plays", total).alias("share"))
    )


def _top(fact: DataFrame, key: str, limit: int, extra: list[Column]) -> DataFrame:
    """The ``limit`` most played keys with rank and plays; listeners are only counted for these."""
    order = [F.col("plays").desc(), F.col(key).asc_nulls_first()]
    top = fact.groupBy(key).agg(F.count(F.lit(1)).alias("plays")).orderBy(*order).limit(limit)
    # The window sees at most ``limit`` rows, and as many are broadcast.
    ranked = top.select(F.col(key).alias("_key"), "plays", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return (
        fact.join(F.broadcast(ranked), fact[key].eqNullSafe(F.col("_key")))
        .groupBy("rank", key, "plays")
        .agg(F.countDistinct("user_id").alias("listeners"), *extra)
    )


def _with_smallest(ranked: DataFrame, catalogue: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """``ranked`` with the smallest ``column`` that the catalogue has for each key."""
    smallest = catalogue.groupBy(key).agg(F.min(column).alias(name))
    return ranked.join(smallest, key, "left")


def top_songs(fact: DataFrame, catalogue: DataFrame, limit: int = 20) -> DataFrame:
    """Most played songs, ties broken by song_id, with the smallest title."""
    ranked = _top(fact, "song_id", limit, [])
    return _with_smallest(ranked, catalogue, "song_id", "title", "title").select(
        F.col("rank").cast("int"), "song_id", "title", "plays", "listeners"
    )


def top_artists(fact: DataFrame, catalogue: DataFrame, limit: int = 20) -> DataFrame:
    """Most played artists, ties broken by artist_id, with the smallest name."""
    ranked = _top(fact, "artist_id", limit, [F.countDistinct("song_id").alias("songs")])
    return _with_smallest(ranked, catalogue, "artist_id", "artist_name", "name").select(
        F.col("rank").cast("int"), "artist_id", "name", "plays", "listeners", "songs"
    )


def daily_active_users(fact: DataFrame) -> DataFrame:
    return fact.groupBy(cal.utc_date("start_time").alias("activity_date")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    )


def weekly_plays_iso(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        cal.iso_week_year("start_time").alias("iso_year"),
        cal.iso_week("start_time").alias("iso_week"),
        cal.iso_week_start("start_time").alias("week_start"),
    ).agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))


def plays_by_location(fact: DataFrame) -> DataFrame:
    total = fact.select(F.count(F.lit(1))).scalar()
    return (
        fact.groupBy("location")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
        .select("location", "plays", "listeners", _share("plays", total).alias("share"))
    )


def user_agent_usage(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def free_vs_paid_listening(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(cal.utc_date("start_time").alias("activity_date"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
        .withColumn("plays_per_listener", (F.col("plays") / F.col("listeners")).cast("double"))
    )


# ------------------------------------------------------------------ log reports


def page_counts_by_auth(log: DataFrame) -> DataFrame:
    return log.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.when(_known(), F.col("userId"))).alias("users"),
        F.count(F.when(F.col("status") == 404, F.lit(1))).alias("errors"),
    )


def error_rate_by_day(log: DataFrame) -> DataFrame:
    return (
        log_time(log)
        .groupBy(cal.utc_date("ts_utc").alias("request_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == 404, F.lit(1))).alias("errors"),
        )
        .withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))
    )


def new_listeners_per_day(log: DataFrame) -> DataFrame:
    first = (
        log.where(_is_play() & _known())
        .groupBy("userId")
        .agg(F.min("ts").alias("first_ts"))
    )
    return first.groupBy(cal.utc_date(cal.from_epoch_millis("first_ts")).alias("first_date")).agg(
        F.count(F.lit(1)).alias("new_listeners")
    )


def listening_time_per_user(log: DataFrame) -> DataFrame:
    rows = log_time(distinct_log(log.where(_known())))
    play = _is_play()
    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).cast("double").alias("listen_seconds"),
        F.min(F.when(play, F.col("ts_utc"))).alias("first_play"),
        F.max(F.when(play, F.col("ts_utc"))).alias("last_play"),
    )


def repeat_listens(log: DataFrame) -> DataFrame:
    rows = log_time(distinct_log(log.where(_is_play() & _known())))
    return (
        rows.groupBy(
            F.col("userId").alias("user_id"),
            cal.utc_date("ts_utc").alias("play_date"),
            "song",
            "artist",
        )
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= 2)
    )


def session_summary(log: DataFrame) -> DataFrame:
    rows = log_time(distinct_log(log))
    play = _is_play()
    return rows.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(F.when(_known(), F.col("userId"))).alias("user_id"),
        F.min("ts_utc").alias("started_at"),
        F.max("ts_utc").alias("ended_at"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).cast("double").alias("listen_seconds"),
        F.countDistinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
    )


def cohort_activity(log: DataFrame) -> DataFrame:
    """Plays per registration cohort and activity month.

    Everything is aggregated per user (and month) first, so the joins see one
    row per user or per user-month, never raw requests.
    """
    known = log.where(_known())
    cohorts = (
        known.where(F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("reg"))
        .select(
            "userId",
            F.date_format(cal.from_epoch_millis(F.col("reg").cast("bigint")), "yyyy-MM").alias("cohort"),
        )
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    monthly = (
        known.where(_is_play())
        .groupBy("userId", F.date_format(cal.from_epoch_millis("ts"), "yyyy-MM").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return (
        monthly.join(cohorts, "userId")
        .groupBy("cohort", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("plays").alias("plays"))
        .join(sizes, "cohort")
        .select("cohort", "activity_month", "active_users", F.col("plays").cast("bigint"), "cohort_size")
    )


# ------------------------------------------------------------ per-user sequences

USER_ORDER = [("ts", False), ("sessionId", False), ("itemInSession", False), ("level", False)]


def _user_events(log: DataFrame) -> DataFrame:
    return distinct_log(log.where(_known())).select(
        "userId", "ts", "sessionId", "itemInSession", "level", "page"
    )


def level_changes(log: DataFrame) -> DataFrame:
    seq = ordered_scan(_user_events(log), ["userId"], USER_ORDER, lag_cols=["level"])
    changed = seq.where(F.col("has_prev") & ~F.col("level").eqNullSafe(F.col("prev_level")))
    return changed.select(
        F.col("userId").alias("user_id"),
        cal.from_epoch_millis("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
        F.when((F.col("prev_level") == "free") & (F.col("level") == "paid"), "upgrade")
        .when((F.col("prev_level") == "paid") & (F.col("level") == "free"), "downgrade")
        .otherwise("other")
        .alias("direction"),
    )


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per run of unchanged level per user (type-2 history).

    Requests equal in user, time, session, item and level are merged first
    (with a count), so both scans see a total order and agree on it.
    """
    steps = (
        _user_events(log)
        .groupBy("userId", "ts", "sessionId", "itemInSession", "level")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    seq = ordered_scan(steps, ["userId"], USER_ORDER, lag_cols=["level"])
    flagged = seq.withColumn(
        "_new", (~F.col("has_prev") | ~F.col("level").eqNullSafe(F.col("prev_level"))).cast("int")
    ).drop("prev_level", "has_prev")
    numbered = ordered_scan(flagged, ["userId"], USER_ORDER, running_sums={"period": "_new"})
    periods = numbered.groupBy("userId", "period").agg(
        F.min(F.struct("ts", "sessionId", "itemInSession", "level")).alias("_first"),
        F.sum("_w").alias("events"),
    )
    nxt = periods.select(
        "userId", (F.col("period") - 1).alias("period"), F.col("_first.ts").alias("_next_ts")
    )
    return periods.join(nxt, ["userId", "period"], "left").select(
        F.col("userId").alias("user_id"),
        F.col("_first.level").alias("level"),
        cal.from_epoch_millis("_first.ts").alias("valid_from"),
        cal.from_epoch_millis("_next_ts").alias("valid_to"),
        F.col("events").cast("bigint"),
    )


def sessionize_by_inactivity(log: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Activity sessions per user, split after more than ``gap_ms`` of idleness.

    Requests are first counted per (user, time): only distinct times matter
    for the gaps, and the scans then run over a smaller, totally ordered input.
    """
    times = (
        _user_events(log)
        .groupBy("userId", "ts")
        .agg(F.count(F.lit(1)).alias("_events"), F.count(F.when(_is_play(), F.lit(1))).alias("_plays"))
    )
    order = [("ts", False)]
    seq = ordered_scan(times, ["userId"], order, lag_cols=["ts"])
    flagged = seq.withColumn(
        "_start", (~F.col("has_prev") | (F.col("ts") - F.col("prev_ts") > F.lit(gap_ms))).cast("int")
    ).drop("prev_ts", "has_prev")
    numbered = ordered_scan(flagged, ["userId"], order, running_sums={"session_no": "_start"})
    return numbered.groupBy(F.col("userId").alias("user_id"), F.col("session_no").cast("int")).agg(
        cal.from_epoch_millis(F.min("ts")).alias("started_at"),
        cal.from_epoch_millis(F.max("ts")).alias("ended_at"),
        F.sum("_events").cast("bigint").alias("events"),
        F.sum("_plays").cast("bigint").alias("plays"),
    )


def rank_events_by_recency(log: DataFrame) -> DataFrame:
    rows = log.where(_known()).select("userId", "ts", "sessionId", "itemInSession", "page")
    order = [("ts", True), ("sessionId", True), ("itemInSession", True), ("page", True)]
    seq = ordered_scan(rows, ["userId"], order, number_as="recency_rank")
    return seq.select(
        F.col("userId").alias("user_id"),
        cal.from_epoch_millis("ts").alias("ts"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "page",
        F.col("recency_rank").cast("int"),
    )


def song_transitions(log: DataFrame) -> DataFrame:
    rows = distinct_log(log.where(_is_play())).select("sessionId", "itemInSession", "ts", "song", "artist")
    order = [("itemInSession", False), ("ts", False), ("song", False), ("artist", False)]
    seq = ordered_scan(rows, ["sessionId"], order, lag_cols=["song", "artist"])
    pairs = seq.where("has_prev")
    return pairs.groupBy(
        F.col("prev_song").alias("from_song"),
        F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"),
        F.col("artist").alias("to_artist"),
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("sessionId").alias("sessions"))


def listening_cube(fact: DataFrame) -> DataFrame:
    """Plays and distinct listeners for every subset of month, level and location.

    ``all_<dimension>s`` tells a total over a dimension from a group whose value is NULL.
    """
    rows = fact.select(F.date_format("start_time", "yyyy-MM").alias("month"), "level", "location", "user_id")
    return rows.cube("month", "level", "location").agg(
        *((F.grouping(c) == 1).alias(f"all_{c}s") for c in ("month", "level", "location")),
        F.count("*").alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
    )
