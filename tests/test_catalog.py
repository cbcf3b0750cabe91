"""Tables in the session catalog, seen from a session that did none of the loading."""

import os

import pytest

from starmart import jobs
from starmart.catalog import publish_tables
from starmart.schemas import ALL_TABLES


def listing(rows):
    return [(r.table_name, r.position, r.column_name, r.data_type) for r in rows]


def test_publish_again_and_reset(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    expected = listing(jobs.reset_star_schema(spark, data).collect())
    found = jobs.publish_star_tables(spark, data).collect()
    assert listing(found) == expected and len(found) == 59
    assert sorted(map(tuple, jobs.publish_star_tables(spark, data).collect())) == sorted(map(tuple, found))
    inputs = {"staging_events": "play_log", "staging_songs": "song_catalog", "songplays": "loaded_plays", "users": "loaded_users", "time": "loaded_time_keys"}
    for name, source in inputs.items():
        rows = spark.read.parquet(os.path.join(data, f"{source}.parquet")).count()
        assert {r.row_count for r in found if r.table_name == name} == {rows}

    jobs.reset_star_schema(spark, data)
    other = spark.newSession()
    for spec in ALL_TABLES:
        table = other.table(spec.name)
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in spec.schema]
        assert table.count() == 0


def test_a_null_changes_no_table(spark, tmp_path):
    # Made up for the test.
    schema = "user_id string, first_name string, last_name string, gender string, level string"
    publish_tables(spark, {"users": spark.createDataFrame([("1", "Ash", None, None, "free")], schema)}, str(tmp_path))
    bad = spark.createDataFrame([("2", None, None, None, "free")], schema)
    with pytest.raises(Exception, match="NOT NULL violated"):
        publish_tables(spark, {"users": bad}, str(tmp_path))
    assert [r.user_id for r in spark.newSession().table("users").collect()] == ["1"]
