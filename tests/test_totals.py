"""Stored totals after several loads. All rows are made up for the test."""

import datetime as dt

from starmart.plans.totals import load_and_refresh, store_totals
from starmart.schemas import SONGPLAYS
from starmart.warehouse import Warehouse


def facts(spark, *rows):
    values = [(key, dt.datetime(2024, 5, day, 12), user, None, song, "AR", None, None, None) for key, day, user, song in rows]
    return spark.createDataFrame(values, SONGPLAYS.schema)


def test_only_touched_totals_change(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.append("songplays", facts(spark, (1, 1, "a", "x"), (2, 1, "a", "x"), (3, 1, "b", "y"), (4, 3, "a", "x")))
    store_totals(wh)

    def refreshed(*rows):
        found = load_and_refresh(wh, facts(spark, *rows)).collect()
        return {(r.play_date.day, r.song_id): (r.plays, r.listeners, r.refreshed) for r in found}

    assert refreshed((5, 1, "a", "x"), (6, 1, "c", "x"), (7, 2, "a", "z")) == {
        (1, "x"): (4, 2, True), (1, "y"): (1, 1, False), (2, "z"): (1, 1, True), (3, "x"): (1, 1, False),
    }
    assert refreshed() == {(1, "x"): (4, 2, False), (1, "y"): (1, 1, False), (2, "z"): (1, 1, False), (3, "x"): (1, 1, False)}
