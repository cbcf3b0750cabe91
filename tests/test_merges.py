"""Song deliveries merged into the warehouse. All rows are made up for the tests."""

import json

import pytest

from starmart.plans import merges
from starmart.session import fresh_work_dir
from starmart.warehouse import Warehouse


def delivery(spark, day, title):
    song = {"song_id": "S1", "title": title, "artist_id": "R", "artist_name": "B", "year": 1999, "duration": 1.5, "num_songs": 1}
    rows = [("song_data/a.json", f"d{day}", json.dumps(song))]
    return spark.createDataFrame(rows, "path string, delivery_id string, body string").selectExpr(
        "path", f"timestamp_ntz '2020-01-0{day} 00:00:00' AS delivered_at", "delivery_id", "body"
    )


def test_a_merge_that_stops_half_way_changes_no_table(spark, monkeypatch):
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    first = delivery(spark, 1, "Old")
    merges.merge_song_deliveries(wh, first)
    both = first.union(delivery(spark, 2, "New"))
    append = wh.append

    def stop_at_songs(name, *args, **kwargs):
        if name == "songs":
            raise RuntimeError("stopped")
        return append(name, *args, **kwargs)

    monkeypatch.setattr(wh, "append", stop_at_songs)
    with pytest.raises(RuntimeError):
        merges.merge_song_deliveries(wh, both)
    monkeypatch.undo()

    def titles():
        reread = Warehouse(spark, wh.root, (*wh.specs.values(),))
        return [sorted(r.title for r in reread.table(t).collect()) for t in ("song_history", "songs")]

    assert titles() == [["Old"], ["Old"]]
    merges.merge_song_deliveries(wh, both)
    assert titles() == [["New", "Old"], ["New"]]
