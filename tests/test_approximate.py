"""Approximate jobs checked against exact answers within their stated error."""

import math
import os

import duckdb

from reelhouse import jobs
from reelhouse.plans.star_sql import PUBLISHED, STAGE, _MINUTES


def duck(folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW catalog_raw AS SELECT * FROM read_parquet('{folder}/catalog_raw.parquet')")
    return con


def test_member_counts_within_five_percent(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    exact = {}
    con = duck(folder)
    for dim, col in (("director", "director"), ("country", "country"), ("category", "listed_in")):
        exact[dim] = con.sql(STAGE + f"""
            SELECT count(DISTINCT lower(strip_accents(trim(p, ' ')))) FROM (
              SELECT unnest(string_split({col}, ',')) AS p FROM staged) WHERE trim(p, ' ') <> ''""").fetchall()[0][0]
    got = {r.dimension: r.distinct_members for r in jobs.approx_member_counts(spark, folder).collect()}
    for dim, n in exact.items():
        assert abs(got[dim] - n) <= 0.05 * n, (dim, got[dim], n)


def test_percentiles_within_rank_error(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    rows = duck(folder).sql(PUBLISHED + f"""
        SELECT release_year, {_MINUTES}::DOUBLE AS m FROM facts
        WHERE lower(strip_accents(type)) = 'movie' AND contains(lower(strip_accents(duration)), 'min')""").fetchall()
    by_year = {}
    for year, m in rows:
        by_year.setdefault(year, []).append(m)
    got = {r.release_year: r for r in jobs.approx_runtime_percentiles(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year].movies == n
        for q, est in ((0.5, got[year].p50_minutes), (0.9, got[year].p90_minutes)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, (year, q, est)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * n), (year, q, est)
