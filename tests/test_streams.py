"""Streams over several files, with a restart in between, and loads from raw files.

All rows are made up for the tests.
"""

import json
import os
from datetime import UTC, datetime

from pyspark.sql import functions as F

from starmart.plans import pipeline
from starmart.session import fresh_work_dir
from starmart.sources import files
from starmart.streaming import loads
from starmart.warehouse import Warehouse
from test_edge_cases import EVENTS, PATHS, SONGS

START = 1_800_000_000_000 // 3_600_000 * 3_600_000
MINUTE = 60_000


def plays(spark, first, last):
    """One play every ten minutes, by seven users in turn."""
    return spark.range(first, last, numPartitions=1).select(
        (START + F.col("id") * 10 * MINUTE).alias("ts"), F.lit("NextSong").alias("page"),
        (F.col("id") % 7).cast("string").alias("userId"),
    )


def test_each_closed_hour_is_written_once_and_open_hours_are_reported(spark):
    folder, root = fresh_work_dir(spark, "lines"), fresh_work_dir(spark, "warehouse")
    for first in (0, 100, 200):
        lines = plays(spark, first, first + 100).select(
            F.lit("log_data/a.json").alias("path"), F.lit(1).alias("line_no"), F.to_json(F.struct("*")).alias("line")
        )
        lines.write.mode("append").parquet(folder)
        wh = Warehouse(spark, root)  # as after a restart
        stream = loads.file_stream(spark, folder, loads.LINE_SCHEMA, files_per_batch=1)
        hours = loads.plays_per_hour(wh, stream, PATHS, f"{root}/_stream", lateness="5 hours").collect()
        assert sum(h.plays for h in hours) == first + 100
    assert len({h.window_start for h in hours}) == len(hours) == 50
    assert {(h.plays, h.listeners) for h in hours} == {(6, 6)}
    closed = [r.window_start for r in wh.table("hourly_plays").collect()]
    assert 20 < len(closed) == len(set(closed)) < 50


def test_an_older_play_that_arrives_late_changes_no_user(spark):
    folder, root = fresh_work_dir(spark, "log"), fresh_work_dir(spark, "warehouse")
    schema = "userId string, ts long, sessionId long, itemInSession long, firstName string, lastName string, gender string, level string, page string"
    deliveries = [
        [("1", 5, 1, 0, "Ann", "A", "F", "paid", "NextSong"), ("2", 5, 1, 0, "Bo", "B", None, "free", "NextSong")],
        [("1", 4, 9, 9, "Ann", "A", "F", "free", "NextSong"), ("2", 6, 1, 1, "Bo", "B", None, "paid", "Home")],
        [("2", 5, 1, 2, None, "B", None, "paid", "NextSong"), ("", 9, 1, 0, None, None, None, "free", "NextSong")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = loads.file_stream(spark, folder, spark.read.parquet(folder).schema)
        users = loads.latest_user_state(Warehouse(spark, root), stream, f"{root}/_stream")
    assert sorted(map(tuple, users.collect())) == [("1", "Ann", "A", "F", "paid"), ("2", None, "B", None, "paid")]


def test_late_lines_are_counted_once_over_restarts(spark):
    folder, root = fresh_work_dir(spark, "lines"), fresh_work_dir(spark, "warehouse")
    name = "log_data/1970-01-03-events-000.json"
    deliveries = [
        [(name, 1, '{"ts": 172799999, "page": "NextSong"}'), (name, 2, '{"ts": "86400000", "page": "Home"}')],
        [(name, 3, '{"ts": 172800000}'), (name, 4, '{"ts": 1}'), (name, 5, '{"ts": 1.5}'), (name, 6, '{"ts": 1} {}'), (name, 7, "")],
        [(name, 8, '{"ts": 86400001, "page": "NextSong"}'), ("1970-13-03-events-000.json", 1, '{"ts": 1}'), (f"{name}.gz", 1, '{"ts": 1}')],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, loads.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second start finds nothing new
            stream = loads.file_stream(spark, folder, loads.LINE_SCHEMA)
            report = loads.late_plays_report(Warehouse(spark, root), stream, f"{root}/_stream")
    found = sorted((str(r.event_date), *r[3:]) for r in report.collect())
    assert found == [("1970-01-01", 2, 1, 0, 172_799_999), ("1970-01-02", 1, 3, 2, 86_400_000)]


def test_a_request_repeated_weeks_later_is_loaded_once(spark):
    folder, root = fresh_work_dir(spark, "lines"), fresh_work_dir(spark, "warehouse")
    week = 7 * 24 * 60 * MINUTE

    def play(at, user="1", session=5, title="A"):
        event = {"ts": START + at, "userId": user, "sessionId": session, "page": "NextSong", "song": title, "artist": "B", "length": 1.5}
        return json.dumps({k: v for k, v in event.items() if v is not None})

    catalogue = spark.createDataFrame(
        [("S1", "A", "R", "B", 1.5), ("S2", "A", "R", "B", 1.5), ("S3", "C", "R", "B", 1.5)],
        "song_id string, title string, artist_id string, artist_name string, duration double",
    )
    wh = Warehouse(spark, root)
    start = datetime.fromtimestamp(START / 1000, UTC).replace(tzinfo=None)
    old = [(7, start, "1", "free", "S9", "R", session, "", "") for session in ("5", None)]
    wh.append("songplays", spark.createDataFrame(old, wh.specs["songplays"].schema))
    loaded = spark.read.parquet(wh.last_folder)
    deliveries = [
        [play(0), play(0, session=None), play(1), play(1), play(2, user="")],
        [play(8 * week), play(1, session=None), "no json"],
        [play(1), play(1, session=None), play(0, session=None), play(8 * week), play(1, title="C")],
    ]
    for n, lines in enumerate(deliveries):
        rows = [(f"log_data/{n}.json", i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, loads.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second start finds nothing new
            wh = Warehouse(spark, root)
            stream = loads.file_stream(spark, folder, loads.LINE_SCHEMA)
            loads.songplays_dedup(wh, stream, PATHS, catalogue, loaded, f"{root}/_stream")
    found = wh.table("songplays").where("songplay_id > 7").collect()
    assert len(found) == len({(r.session_id, r.song_id, r.start_time) for r in found}) == 9  # four requests with two catalogue songs each, and one with another song
    assert sorted(r.songplay_id for r in found) == list(range(8, 17))
    assert "state" not in os.listdir(f"{root}/_stream")  # no state that grows with the plays


def test_run_from_raw_files_takes_the_files_under_the_prefixes(spark, tmp_path):
    contents = {
        "log_data/2018/11/a.json": "\n".join(EVENTS[:4]) + "\n",
        "log_data_backfill/b.json": "\n".join(EVENTS[4:]),
        "incoming/c.json": "{",
        "song_data/A/s.json": "\n".join(SONGS),
        "mapping.json": json.dumps({"jsonpaths": PATHS}, indent=1),
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    pipeline.run_etl_from_files(wh, str(tmp_path), str(tmp_path / "mapping.json"))
    assert wh.table("staging_events").count() == len(EVENTS)
    assert sorted(r.songplay_id for r in wh.table("songplays").collect()) == [1, 2, 3, 4, 5]
    sizes = {r.path: r.length for r in files.list_files(spark, str(tmp_path), "log_data").collect()}
    assert sizes == {n: len(t.encode()) for n, t in contents.items() if n.startswith("log_data")}
    texts = {r.path: r.text for r in files.read_texts(spark, str(tmp_path), "song_data").collect()}
    assert texts == {"song_data/A/s.json": contents["song_data/A/s.json"]}
