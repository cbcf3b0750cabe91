"""Hand-made inputs for the semantics that are easy to get wrong.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import calendar_columns, from_epoch_millis
from starmart.operators.guards import anti_join_existing, drop_most_existing, not_in_existing
from starmart.operators.keys import assign_surrogate_key
from starmart.operators.sequence import ordered_scan
from starmart.plans import pipeline, star
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.json_lines import load_json_lines, name_paths, split_json_lines
from starmart.sources.mapping import checked_paths
from starmart.warehouse import Warehouse

PATHS = [f"$['{c}']" for c in STAGING_EVENTS.columns]

SONGS = [
    '{"num_songs":1,"artist_id":"AR1","artist_latitude":59.91,"artist_longitude":10.75,"artist_location":"Oslo","artist_name":"North","song_id":"SO1","title":"Alpha","duration":200.5,"year":2001}',
    '{"num_songs":1,"artist_id":"AR1","artist_latitude":59.91,"artist_longitude":10.75,"artist_location":"Oslo","artist_name":"North","song_id":"SO1","title":"Alpha","duration":200.5,"year":2001}',
    '{"num_songs":1,"artist_id":"AR1","artist_latitude":null,"artist_longitude":null,"artist_location":"","artist_name":"North","song_id":"SO2","title":"Beta","duration":180.25,"year":0}',
    '{"year":1999,"duration":218.93179,"title":"Gamma","song_id":"SO3","artist_name":"Søndre","artist_id":"AR2","num_songs":1,"extra":"ignored"}',
]
EVENTS = [
    '{"userId":"1","firstName":"Ash","level":"free","page":"NextSong","song":"Alpha","artist":"North","length":200.5,"sessionId":10,"itemInSession":0,"ts":1541289600000,"registration":1540000000000.0}',
    '{"userId":"1","firstName":"Ash","level":"paid","page":"NextSong","song":"Beta","artist":"North","length":180.25,"sessionId":11,"itemInSession":0,"ts":1541894399999}',
    '{"userId":"1","firstName":"Ash","level":"free","page":"Home","sessionId":12,"itemInSession":0,"ts":1546257600000}',
    '{"userId":2,"firstName":"Bo","level":"free","page":"NextSong","song":"Gamma","artist":"Søndre","length":218.9318,"sessionId":20,"itemInSession":0,"ts":1582956000000}',
    '{"userId":2,"firstName":"Bo","level":"paid","page":"NextSong","song":"Gamma","artist":"Søndre","length":218.93179,"sessionId":20,"itemInSession":1,"ts":1582956000000}',
    '{"userId":"","level":"free","page":"NextSong","song":"Beta","artist":"North","length":180.25,"sessionId":30,"itemInSession":0,"ts":1609459200000}',
    '{"userId":"3","firstName":"Cy","level":"free","page":"NextSong","song":"alpha","artist":"North","length":200.5,"sessionId":40,"itemInSession":0,"ts":1541289600000}',
    '{"userId":"3","firstName":"Cy","level":"free","page":"NextSong","song":"Beta","artist":"North","length":180.25,"sessionId":null,"itemInSession":0,"ts":1609459200000}',
]


def lines_df(spark, lines, path="log_data/2018/11/a.json"):
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(lines)], "path string, line_no int, line string"
    )


def docs_df(spark, lines):
    return spark.createDataFrame([(f"song_data/A/{i}.json", b) for i, b in enumerate(lines)], "path string, body string")


def test_star_builds_on_hand_made_events(spark):
    events = load_json_lines(lines_df(spark, EVENTS), STAGING_EVENTS, PATHS)
    songs = pipeline.song_rows(docs_df(spark, SONGS))
    facts = star.build_songplays(events, songs, None).collect()
    # e1 fans out over the repeated record, e2 and e5 match once, e8 has no session.
    assert len(facts) == 5
    assert sorted(r.songplay_id for r in facts) == [1, 2, 3, 4, 5]
    assert sum(1 for r in facts if r.session_id is None) == 1
    users = {r.user_id: r.level for r in star.build_users(events).collect()}
    assert users == {"1": "paid", "2": "paid", "3": "free"}
    assert star.build_user_states(events, spark.createDataFrame([], "user_id string")).count() == 6
    assert sorted((r.user_id, r.level) for r in star.build_users_by_max_ts(events).collect()) == [
        ("1", "free"), ("2", "free"), ("2", "paid"), ("3", "free")
    ]


def test_loaded_plays_are_left_out_before_matching(spark, monkeypatch):
    events = load_json_lines(lines_df(spark, EVENTS), STAGING_EVENTS, PATHS)
    songs = pipeline.song_rows(docs_df(spark, SONGS))
    loaded = star.build_songplays(events, songs, None).checkpoint()
    seen, match = [], star.matched_plays
    monkeypatch.setattr(star, "matched_plays", lambda plays, records: seen.append(plays) or match(plays, records))
    # Only the play without a session is new again.
    assert [(r.songplay_id, r.user_id) for r in star.build_songplays(events, songs, loaded).collect()] == [(6, "3")]
    assert sorted(r.userId for r in seen[0].collect()) == [3, 3]


def test_drop_most_existing_keeps_every_missing_row(spark):
    rows = spark.range(40000).selectExpr("id", "if(id % 10 = 0, null, cast(id div 2 as string)) AS k", "id % 2 AS part")
    loaded = spark.range(19000).selectExpr("cast(id as string) AS t", "0L AS p")
    pairs = [("k", "t"), ("part", "p")]
    exact = {r.id for r in anti_join_existing(rows, loaded, pairs).collect()}
    kept = [r.id for r in drop_most_existing(rows, loaded, pairs).collect()]
    assert len(kept) == len(set(kept)) and exact <= set(kept)
    # A few existing rows share their bit with a missing key.
    assert len(kept) - len(exact) < 50


def test_time_dimension_calendar_boundaries(spark):
    events = load_json_lines(lines_df(spark, EVENTS), STAGING_EVENTS, PATHS)
    rows = {r.start_time: r for r in star.build_time(events, None).collect()}
    assert len(rows) == 5
    r = rows[dt.datetime(2018, 12, 31, 12, 0)]
    assert (r.week, r.year, r.weekday) == (1, 2018, 1)
    r = rows[dt.datetime(2021, 1, 1, 0, 0)]
    assert (r.week, r.year, r.weekday) == (53, 2021, 5)
    r = rows[dt.datetime(2018, 11, 10, 23, 59, 59, 999000)]
    assert (r.hour, r.day, r.week, r.weekday) == (23, 10, 45, 6)


def test_epoch_millis_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1541894399999,)], "ms bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(from_epoch_millis("ms").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2018, 11, 10, 23, 59, 59, 999000)


@pytest.mark.parametrize(
    "bad",
    [
        "{bad",
        '{"userId":"abc","ts":1}',
        '{"sessionId":3000000000,"ts":1}',
        '{"itemInSession":1.5,"ts":1}',
        "[1, 2]",
    ],
)
def test_strict_load_fails_on_bad_line(spark, bad):
    with pytest.raises(Exception):
        load_json_lines(lines_df(spark, EVENTS[:1] + [bad]), STAGING_EVENTS, PATHS).collect()


def test_strict_load_conversions(spark):
    lines = [
        '{"userId":"7","sessionId":"12","itemInSession":1.0,"ts":"1541289600000","registration":1540000000000.0,"length":"","userid":"9"}',
        "   ",
        "",
    ]
    rows = load_json_lines(lines_df(spark, lines), STAGING_EVENTS, PATHS).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.userId, r.sessionId, r.itemInSession, r.registration, r.length) == (7, 12, 1, 1540000000000, None)
    assert r.ts == dt.datetime(2018, 11, 4)


def test_quarantine_accounts_for_every_line(spark):
    lines = EVENTS + ["{bad", '{"userId":"x"}', "   ", '{"userId":"4","ts":1}']
    good, bad = split_json_lines(lines_df(spark, lines), STAGING_EVENTS, PATHS)
    assert good.count() + bad.count() == len(lines) - 1
    assert bad.count() == 2
    assert {r.reason.split(":")[0] for r in bad.collect()} == {"malformed JSON", "userId"}


def test_path_mapping_is_checked_before_loading(spark):
    ok = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS)], "position int, path string")
    assert checked_paths(ok) == PATHS
    short = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PATHS[:17])], "position int, path string")
    with pytest.raises(ValueError):
        checked_paths(short)
    bad = spark.createDataFrame([(i + 1, "$[oops" if i == 3 else p) for i, p in enumerate(PATHS)], "position int, path string")
    with pytest.raises(ValueError):
        checked_paths(bad)


def test_nested_json_path(spark):
    spec_paths = ["$.a.b[1]"] + PATHS[1:]
    rows = load_json_lines(lines_df(spark, ['{"a":{"b":[1,2]}}']), STAGING_EVENTS, spec_paths).collect()
    assert rows[0].artist == "2"


def test_key_names_are_case_sensitive(spark):
    rows = pipeline.song_rows(docs_df(spark, ['{"Title":"X","song_id":"S"}'])).collect()
    assert rows[0].title is None and rows[0].song_id == "S"


def test_not_in_semantics(spark):
    new = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    tgt = spark.createDataFrame([("1",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    plain = anti_join_existing(new, tgt, [("k", "k")])
    assert sorted(r.k or "" for r in plain.collect()) == ["", "2"]
    assert not_in_existing(new, tgt, "k", "k").count() == 0
    assert not_in_existing(new, empty, "k", "k").count() == 3
    only_one = spark.createDataFrame([("1",)], "k string")
    assert [r.k for r in not_in_existing(new, only_one, "k", "k").collect()] == ["2"]


def test_ordered_scan_matches_window_with_hot_key(spark):
    # One key holds most rows, so its range is split across partitions.
    rows = [("hot", i, i % 3) for i in range(3000)] + [(f"u{i % 7}", i, i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = ordered_scan(df, ["k"], [("t", False)], lag_cols=["v"], number_as="rn",
                       running_sums={"cs": "v"}, num_partitions=16)
    w = Window.partitionBy("k").orderBy("t")
    exp = (
        df.withColumn("rn", F.row_number().over(w))
        .withColumn("prev_v", F.lag("v").over(w))
        .withColumn("cs", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    cols = ["k", "t", "rn", "prev_v", "cs"]
    assert got.select(*cols).exceptAll(exp.select(*cols)).count() == 0
    assert got.count() == exp.count()


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 50, f"x{i % 13}") for i in range(500)], "a int, b string")
    one = assign_surrogate_key(df.repartition(1), "id", ["a", "b"], start_after=10)
    many = assign_surrogate_key(df.repartition(9), "id", ["a", "b"], start_after=10)
    assert sorted(one.collect()) == sorted(many.collect())
    ids = sorted(r.id for r in one.collect())
    assert ids == list(range(11, 511))


def _warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_not_null_violation_fails_append_and_keeps_table(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    good = spark.createDataFrame([("1", "Ash", None, None, "free")], "a string, b string, c string, d string, e string")
    wh.append("users", good)
    bad = spark.createDataFrame([("2", None, None, None, "free")], "a string, b string, c string, d string, e string")
    with pytest.raises(Exception):
        wh.append("users", bad)
    assert wh.table("users").count() == 1


def test_second_run_appends_like_the_original_load(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    lines, docs = lines_df(spark, EVENTS), docs_df(spark, SONGS)
    pipeline.run_etl(wh, lines, PATHS, docs, run_id="one")
    first = {r.table_name: r.row_count for r in wh.counts().collect()}
    assert first == {"staging_events": 8, "staging_songs": 4, "songplays": 5, "users": 3,
                     "songs": 3, "artists": 3, "time": 5}
    pipeline.run_etl(wh, lines, PATHS, docs, run_id="two", reset=False)
    second = {r.table_name: r.row_count for r in wh.counts().collect()}
    assert second == {"staging_events": 16, "staging_songs": 8, "songplays": 9, "users": 6,
                      "songs": 6, "artists": 6, "time": 5}
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("k", [0, 2, 6])
def test_restart_after_failure_equals_one_run(spark, tmp_path, k):
    wh = _warehouse(spark, tmp_path)
    lines, docs = lines_df(spark, EVENTS), docs_df(spark, SONGS)
    with pytest.raises(pipeline.Halted):
        pipeline.run_etl(wh, lines, PATHS, docs, run_id="r", halt_after=k)
    pipeline.run_etl(wh, lines, PATHS, docs, run_id="r")
    counts = {r.table_name: r.row_count for r in wh.counts().collect()}
    assert counts == {"staging_events": 8, "staging_songs": 4, "songplays": 5, "users": 3,
                      "songs": 3, "artists": 3, "time": 5}
    assert sorted(r.songplay_id for r in wh.table("songplays").collect()) == [1, 2, 3, 4, 5]


def test_time_build_is_idempotent(spark, tmp_path):
    events = load_json_lines(lines_df(spark, EVENTS), STAGING_EVENTS, PATHS)
    first = star.build_time(events, None)
    again = star.build_time(events, first.select("start_time"))
    assert again.count() == 0
    assert first.select(*calendar_columns("start_time")).count() == 5
