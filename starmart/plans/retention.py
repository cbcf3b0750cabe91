"""Who keeps listening: a funnel to paid plans, active listeners per day, returning ones per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators.sequence import ordered_scan

PLAY_PAGE = "NextSong"
WEEK_MS = 7 * 86_400_000
ENTRIES = 15  # binary logarithm of the hashes in a month's sketch: errors of about 0.6%

#: The pages of the funnel. Of one time, later steps come first: a step needs an earlier time.
FUNNEL = {"Submit Upgrade": 0, "Upgrade": 1, "Roll Advert": 2}


def upgrade_funnel(log: DataFrame, within_ms: int = WEEK_MS) -> DataFrame:
    """How far each user with an advert got: advert, upgrade page, submitted upgrade.

    Returns ``user_id, adverts, furthest_step, opened_at, upgraded_at``. Each step comes after the
    one before and at most ``within_ms`` after the advert. The latest advert before a page
    decides, and the latest page before a submit. Both are running maxima, so a user with very
    many requests is split over tasks. Repeated rows and other pages change nothing.
    """
    place = F.coalesce(*(F.when(F.col("page") == page, F.lit(n)) for page, n in FUNNEL.items()))
    steps = log.where("userId != ''").select("userId", "ts", place.alias("place")).where("place IS NOT NULL").distinct()
    steps = steps.withColumn("advert_ts", F.when(F.col("place") == 2, F.col("ts")))
    order = [("ts", False), ("place", False)]
    opened = ordered_scan(steps, ["userId"], order, running_maxima={"advert": "advert_ts"})
    opened = opened.select("userId", "ts", "place", "advert", F.when(F.col("place") == 1, F.col("advert")).alias("page_advert"))
    done = ordered_scan(opened, ["userId"], order, running_maxima={"before_page": "page_advert"})
    in_time = [F.col("ts") - F.col(start) <= within_ms for start in ("advert", "before_page")]
    users = done.groupBy("userId").agg(
        F.count(F.when(F.col("place") == 2, 1)).alias("adverts"),
        F.min(F.when((F.col("place") == 1) & in_time[0], F.col("ts"))).alias("opened"),
        F.min(F.when((F.col("place") == 0) & in_time[1], F.col("ts"))).alias("upgraded"),
    ).where("adverts > 0")
    return users.select(
        F.col("userId").alias("user_id"), "adverts",
        F.when(F.col("upgraded").isNotNull(), 3).when(F.col("opened").isNotNull(), 2).otherwise(1).alias("furthest_step"),
        cal.from_epoch_millis("opened").alias("opened_at"), cal.from_epoch_millis("upgraded").alias("upgraded_at"),
    )


def active_listeners(plays: DataFrame, days: int = 28) -> DataFrame:
    """``activity_date, listeners``: who played something in the ``days`` days up to each date.

    A day of plays counts for ``days`` dates. What overlaps is united for each user, and only the
    starts and ends of the united periods are counted, so no row is repeated for each date.
    """
    active = plays.select("user_id", F.to_date("start_time").alias("day")).where("user_id IS NOT NULL AND day IS NOT NULL")
    in_order = Window.partitionBy("user_id").orderBy("day")  # one row for each day of a user
    gaps = active.distinct().select(
        "day", F.lag("day").over(in_order).alias("before"), F.lead("day").over(in_order).alias("after")
    )
    starts = gaps.where(F.col("before").isNull() | (F.datediff("day", "before") > days)).select("day", F.lit(1).alias("change"))
    ends = gaps.where(F.col("after").isNull() | (F.datediff("after", "day") > days)).select(F.date_add("day", days).alias("day"), F.lit(-1))
    span = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    changes = starts.union(ends).groupBy("day").agg(F.sum("change").alias("change"))
    # From here on there is one row for each date.
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))
    return dates.join(changes, "day", "left").select(F.col("day").alias("activity_date"), so_far.alias("listeners"))


def monthly_listeners(log: DataFrame) -> DataFrame:
    """``month, sketch``: a theta sketch of each month's listeners, some hundred kilobytes at most.

    Sketches of later plays can be added to stored ones with ``merge_months``.
    """
    month = F.date_format(cal.from_epoch_millis("ts"), "yyyy-MM").alias("month")
    listeners = log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != "")).select(month, "userId")
    return listeners.groupBy("month").agg(F.theta_sketch_agg("userId", ENTRIES).alias("sketch"))


def merge_months(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The sketches of two sets of months, those of equal months united."""
    return stored.unionByName(new).groupBy("month").agg(F.theta_union_agg("sketch", ENTRIES).alias("sketch"))


def returning_listeners(months: DataFrame) -> DataFrame:
    """``month, listeners, returning, lost``, estimated from the sketches of ``monthly_listeners``.

    All calendar months from the first to the last are there. ``returning`` listened in the month
    before as well; ``lost`` only did so then.
    """
    start = F.to_date(F.concat("month", F.lit("-01")))
    known = months.select(start.alias("start"), "sketch")
    span = known.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("start"))
    before = known.select(F.add_months("start", 1).alias("start"), F.col("sketch").alias("earlier"))
    joined = calendar.join(known, "start", "left").join(before, "start", "left")
    estimate = F.theta_sketch_estimate
    now, earlier = (F.coalesce(estimate(c).cast("double"), F.lit(0.0)) for c in ("sketch", "earlier"))
    both = F.coalesce(estimate(F.theta_intersection("sketch", "earlier")).cast("double"), F.lit(0.0))
    gone = F.coalesce(estimate(F.theta_difference("earlier", "sketch")).cast("double"), earlier)
    return joined.select(F.date_format("start", "yyyy-MM").alias("month"), now.alias("listeners"), both.alias("returning"), gone.alias("lost"))
