"""Which texts count as numbers in loads and reports. All rows are made up for the tests."""

import datetime as dt

import pytest

from starmart.plans.quality import late_log_lines
from starmart.schemas import STAGING_SONGS
from starmart.sources.json_lines import load_json_lines, name_paths, split_json_lines

PATHS = name_paths(STAGING_SONGS)


def song_lines(spark, *durations):
    lines = [("f", i, f'{{"song_id": "SO{i}", "duration": {d}}}') for i, d in enumerate(durations)]
    return spark.createDataFrame(lines, "path string, line_no int, line string")


def test_json_numbers_load(spark):
    lines = song_lines(spark, "1.0E-5", '"1e3"', '"-0.5"', "200", '""', "null", '"12E+2"')
    rows = load_json_lines(lines, STAGING_SONGS, PATHS).orderBy("song_id").collect()
    assert [r.duration for r in rows] == [1e-5, 1000.0, -0.5, 200.0, None, None, 1200.0]


@pytest.mark.parametrize("text", ["12f", "12d", "0x1p3", "NaN", "Infinity", "-Infinity", "1e999", " 12", "12\\n", "+1", ".5", "1."])
def test_other_text_is_no_number(spark, text):
    lines = song_lines(spark, f'"{text}"', "1.5")
    with pytest.raises(Exception, match="cannot load column duration"):
        load_json_lines(lines, STAGING_SONGS, PATHS).collect()
    good, bad = split_json_lines(lines, STAGING_SONGS, PATHS)
    assert [r.song_id for r in good.collect()] == ["SO1"]
    assert [r.line_no for r in bad.collect()] == [0]


def test_late_lines_with_fractions(spark):
    path = "log_data/2018-11-05-events-000.json"  # 2018-11-05 began at 1541376000000
    stamps = ["1541375999999.75", '"1541289600000.5"', "1541376000000.5", "1e300", "-1e300", '"soon"', "-9000000000000000000"]
    lines = [(path, i, f'{{"ts": {ts}}}') for i, ts in enumerate(stamps)]
    found = late_log_lines(spark.createDataFrame(lines, "path string, line_no int, line string")).orderBy("line_no").collect()
    assert [(r.line_no, r.event_date, r.days_late) for r in found] == [(0, dt.date(2018, 11, 4), 1), (1, dt.date(2018, 11, 4), 1)]
