"""The repaired fact table against its SQL, and repaired a second time."""

import os

import pytest

import compare
from starmart import jobs
from starmart.plans.pipeline import song_rows
from starmart.plans.repairs import REPAIRED_PLAYS_SQL, repaired_songplays


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repair(spark, data_root, dataset):
    data = os.path.join(data_root, dataset)
    con = compare.duck(data)
    docs, catalogue, loaded, log = (
        spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("song_docs", "song_catalog", "loaded_plays", "play_log")
    )
    records = catalogue.unionByName(song_rows(docs))
    keys = records.select("title", "artist_name", "duration", "song_id", "artist_id").distinct().toPandas()
    con.register("records", keys)
    repaired = jobs.repair_songplays(spark, data)
    compare.assert_same(repaired.drop("songplay_id"), con, REPAIRED_PLAYS_SQL)

    before = {r.songplay_id: r for r in loaded.collect()}
    after = {r.songplay_id: r for r in repaired.collect()}
    assert len(after) == repaired.count()
    new = set(after) - set(before)
    assert new and min(new) > max(before) and all(after[i] == before[i] for i in set(after) - new)
    again = repaired_songplays(repaired, log, records)
    assert sorted(again.collect(), key=str) == sorted(after.values(), key=str)
