"""Funnel, active and returning listeners against row-by-row versions. All rows are made up for the tests."""

import datetime as dt
import random

from starmart.plans.retention import active_listeners, merge_months, monthly_listeners, returning_listeners, upgrade_funnel

DAY = 86_400_000


def plain_funnel(rows, within):
    result = set()
    for user in {u for u, _, _ in rows if u}:
        own = sorted({(ts, page) for u, ts, page in rows if u == user})
        adverts = [ts for ts, page in own if page == "Roll Advert"]
        opened = [ts for ts, page in own if page == "Upgrade" and any(0 < ts - a <= within for a in adverts)]
        pages = [ts for ts, page in own if page == "Upgrade"]
        upgraded = [
            ts for ts, page in own
            if page == "Submit Upgrade" and any(a < p < ts and ts - a <= within for a in adverts for p in pages)
        ]
        if adverts:
            step = 3 if upgraded else 2 if opened else 1
            result.add((user, len(adverts), step, min(opened, default=None), min(upgraded, default=None)))
    return result


def test_funnel(spark):
    dice = random.Random(3)
    pages = ["Roll Advert", "Upgrade", "Submit Upgrade", "Home", "upgrade"]
    rows = [(dice.choice(["hot"] * 5 + ["", "1", "2", "3", "4", "5", "6"]), dice.randrange(40), dice.choice(pages)) for _ in range(400)]
    rows += [("late", 0, "Roll Advert"), ("late", 7, "Upgrade"), ("late", 8, "Submit Upgrade"), ("just", 0, "Roll Advert")]
    rows += [("just", 7, "Submit Upgrade"), ("just", 6, "Upgrade"), ("same", 5, "Roll Advert"), ("same", 5, "Upgrade")]
    log = spark.createDataFrame(rows + rows[:50], "userId string, ts long, page string")
    found = upgrade_funnel(log, within_ms=7)
    expected = plain_funnel(rows, 7)
    epoch = dt.datetime(1970, 1, 1)

    def ms(time):
        return None if time is None else round((time - epoch).total_seconds() * 1000)

    assert {(*r[:3], ms(r.opened_at), ms(r.upgraded_at)) for r in found.collect()} == expected


def test_active_listeners(spark):
    dice = random.Random(4)
    start = dt.datetime(2024, 1, 31, 23, 59)
    rows = [(f"u{dice.randrange(12)}", start + dt.timedelta(days=dice.choice([0, 1, 5, 27, 28, 29, 56, 90, 200, 207]))) for _ in range(60)]
    found = active_listeners(spark.createDataFrame(rows + rows, "user_id string, start_time timestamp_ntz"), days=28).collect()
    days = [(user, time.date()) for user, time in rows]
    first, last = min(d for _, d in days), max(d for _, d in days)
    expected = []
    while first <= last:
        expected.append((first, len({u for u, d in days if 0 <= (first - d).days < 28})))
        first += dt.timedelta(days=1)
    assert sorted(map(tuple, found)) == expected
    assert active_listeners(spark.createDataFrame([], "user_id string, start_time timestamp_ntz")).count() == 0


def test_returning_listeners_from_stored_months(spark):
    # 2024-01, 02 and 05; a month has about 31 days.
    def plays(month, users):
        ts = int(dt.datetime(2024, month, 3, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return [(str(u), ts, "NextSong") for u in users] * 2

    schema = "userId string, ts long, page string"
    old = spark.createDataFrame(plays(1, range(100)) + plays(2, range(60, 90)) + [("", 0, "NextSong"), ("x", 0, "Home")], schema)
    new = spark.createDataFrame(plays(2, range(85, 130)) + plays(5, range(10)), schema)
    months = merge_months(monthly_listeners(old), monthly_listeners(new))
    found = sorted(map(tuple, returning_listeners(months).collect()))
    assert found == [("2024-01", 100, 0, 0), ("2024-02", 70, 40, 60), ("2024-03", 0, 0, 70), ("2024-04", 0, 0, 0), ("2024-05", 10, 0, 0)]
