"""Physical-plan properties that matter at scale."""

import os

from starmart import jobs
from starmart.plans import star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_core_builds(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    events, songs = jobs._events(spark, d), jobs._songs(spark, d)
    rows = {
        "songplays": star.build_songplays(events, songs, jobs._fact(spark, d)),
        "users": star.build_users(events),
        "time": star.build_time(events, None),
        "sessions": jobs.session_summary(spark, d),
        "levels": jobs.level_changes(spark, d),
    }
    for name, df in rows.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_time_build_reads_only_the_time_column(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = star.build_time(jobs._events(spark, d), None)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "play_log" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<ts:bigint>" in s for s in scans)


def test_play_filter_reaches_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.entry_matched_plays(spark, d))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_catalogue_join_is_not_forced_into_a_broadcast(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = jobs.entry_matched_plays(spark, d)
    logical = df._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()


def test_loaded_plays_are_left_out_before_whole_plays_are_shuffled(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(star.new_fact_rows(jobs._events(spark, d), jobs._songs(spark, d), jobs._t(spark, d, "loaded_plays"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "userAgent#" in line]
    assert scans
    for i in scans:
        assert "LeftSemi" in next(line for line in reversed(lines[:i]) if "Exchange" in line or "LeftSemi" in line)
