"""Spark jobs compared with their DuckDB restatements over the sf0.01 tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.plans.star_sql import statements

# Queries whose row order is part of the result.
ORDERED = {"additions_by_year", "additions_by_year_type", "monthly_seasonality", "avg_runtime_by_year",
           "top_countries", "top_directors", "top_categories", "top_directors_token", "top_categories_token"}


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


@pytest.fixture(scope="module")
def data_dir(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("catalog_raw", "catalog_updates", "removals", "export_lines"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_sql(spark, duck, data_dir, name):
    rel = duck.sql(statements()[name])
    cols = rel.columns
    expected = [tuple(normalise(v) for v in row) for row in rel.fetchall()]
    got_df = getattr(jobs, name)(spark, data_dir).select(*cols)
    got = [tuple(normalise(v) for v in row) for row in got_df.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    if name in ORDERED:
        key_cols = [c for c in cols if c in ("titles", "year_added", "release_year", "month_added")]
        idx = [cols.index(c) for c in key_cols]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in expected]
