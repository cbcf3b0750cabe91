"""Every job with a SQL statement returns what DuckDB computes from that statement."""

import os

import pytest

import compare
from starmart import jobs
from starmart.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()
#: Columns in which a NULL has to fail the job.
REQUIRED = {"build_users": "first_name"}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, dataset, name):
    d = os.path.join(data_root, dataset)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root), dataset)
    con = compare.duck(d)
    column = REQUIRED.get(name)
    if column and con.execute(f"SELECT 1 FROM ({reference_sql(name)}) WHERE {column} IS NULL").fetchall():
        with pytest.raises(Exception, match="NOT NULL violated"):
            getattr(jobs, name)(spark, d)
        return
    df = getattr(jobs, name)(spark, d)
    compare.assert_same(df, con, reference_sql(name))
