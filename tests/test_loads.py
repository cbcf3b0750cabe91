"""Loads that must not lose, add or accept wrong rows."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.sequence import number_within
from starmart.plans.merges import merge_users_latest
from starmart.plans import pipeline, star
from starmart.schemas import STAGING_SONGS, USERS
from starmart.session import fresh_work_dir
from starmart.sources.json_lines import load_json_lines, name_paths, write_json_lines
from starmart.warehouse import Warehouse

# Deliberately corrupted lines, made up for these tests.
BAD_LINES = ['{"year": 1}{"year": 2}', '{"year": 1} xyz', '{"year": 1},{"year": 2}', "[1]", "7", '{"year": "  "}', '{"year"']


def lines_of(spark, texts):
    return spark.createDataFrame([("a.json", i, t) for i, t in enumerate(texts)], "path string, line_no int, line string")


@pytest.mark.parametrize("line", BAD_LINES)
def test_strict_load_fails_on_anything_but_one_object(spark, line):
    with pytest.raises(Exception):
        load_json_lines(lines_of(spark, [line]), STAGING_SONGS, name_paths(STAGING_SONGS)).collect()


def test_quarantine_takes_what_the_strict_load_rejects(spark):
    lines = lines_of(spark, [*BAD_LINES, '{"year": 2001}', " ", '{"year": ""} '])
    folder = fresh_work_dir(spark, "parsed")
    good, bad = write_json_lines(lines, STAGING_SONGS, name_paths(STAGING_SONGS), folder)
    assert sorted(r.line for r in bad.collect()) == sorted(BAD_LINES)
    assert sorted(((r.line_no, r.year) for r in good.collect())) == [(7, 2001), (9, None)]


@pytest.mark.parametrize("job", [jobs.stream_ingest_log_lines, jobs.stream_plays_per_hour, jobs.stream_latest_user_state, jobs.stream_songplays_dedup])
def test_streams_read_folders_of_part_files(spark, data_root, job):
    single, parts = f"{data_root}/sf0.001", fresh_work_dir(spark, "parts")
    for name in ("log_lines", "play_log", "song_catalog", "json_paths", "loaded_plays"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    one, three = (job(spark, d).drop("songplay_id") for d in (single, parts))
    assert one.count() > 0
    assert one.exceptAll(three).isEmpty() and three.exceptAll(one).isEmpty()


def test_numbers_are_wide_enough_for_any_table(spark):
    assert dict(number_within(spark.range(3), [], [("id", False)], "n").dtypes)["n"] == "bigint"


def test_merge_keeps_the_greatest_level_first(spark):
    schema = USERS.schema
    target = spark.createDataFrame([("1", "Zoe", "A", "F", "free"), ("1", "Ann", "A", "F", "paid")], schema)
    kept = merge_users_latest(spark.createDataFrame([], schema), target).collect()
    assert [(r.first_name, r.level) for r in kept] == [("Ann", "paid")]


def test_a_null_name_fails_the_users_append(spark):
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    with pytest.raises(Exception, match="NOT NULL violated"):
        wh.append("users", spark.createDataFrame([("1", None, "A", "F", "free")], USERS.schema))
    assert wh.table("users").count() == 0


def test_a_reset_is_one_record_and_tables_answer_to_sql(spark):
    wh = Warehouse(spark, fresh_work_dir(spark, "warehouse"))
    wh.append("users", spark.createDataFrame([("1", "Ann", "A", "F", "free")], USERS.schema))
    wh.register_views()
    assert spark.sql("SELECT first_name FROM users").first()[0] == "Ann"
    pipeline.reset_star_schema(wh, ["ts"], STAGING_SONGS.schema)
    assert [r["action"] for r in wh.log()] == ["append", "reset"]
    assert all(spark.table(name).count() == 0 for name in pipeline.WRITE_ORDER)


def test_the_catalogue_is_joined_once_for_new_facts(spark, data_root):
    events, songs = jobs._events(spark, f"{data_root}/sf0.001"), jobs._songs(spark, f"{data_root}/sf0.001")
    rows = star.new_fact_rows(events, songs, spark.read.parquet(f"{data_root}/sf0.001/loaded_plays.parquet"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
    assert rows.where(F.col("start_time").isNull()).isEmpty()
