"""Integrity rules find planted violations; removal requests cascade or clear keys."""

import datetime

import pytest
from reelhouse.plans import warehouse as W
from reelhouse.plans.star import build_star
from reelhouse.operators.cleansing import cleanse, quarantine
from reelhouse.sources.tables import STAGING_SCHEMA
from tests.fixtures import EDGE_ROWS, staging_rows, write_catalog

# Invented failing rows: NULL title, one show_id with two titles, type Short,
# a 151-character director and a release year of 1894.
BAD_ROWS = [
    ("s11", "Movie", None, "Ram", "Spain", "July 1, 2019", 2019, "PG", "80 min", "Dramas"),
    ("s12", "Movie", "Kappa", "Ram", "Spain", "July 1, 2019", 2019, "PG", "80 min", "Dramas"),
    ("s13", "Short", "Lambda", "Ram", "Spain", "July 1, 2019", 2019, "PG", "80 min", "Dramas"),
    ("s14", "Movie", "Mu", "D" * 151, "Spain", "July 1, 2019", 2019, "PG", "80 min", "Dramas"),
    ("s15", "Movie", "Nu", "Ram", "Spain", "July 1, 2019", 1894, "PG", "80 min", "Dramas"),
    ("S12", "Movie", "Kappa Two", "Ram", "Spain", "July 1, 2019", 2019, "PG", "80 min", "Dramas"),
]


@pytest.fixture(scope="module")
def stage_tables(spark):
    rows = spark.createDataFrame(staging_rows(EDGE_ROWS + BAD_ROWS), STAGING_SCHEMA)
    return build_star(cleanse(rows)).star.tables()


def test_rules_find_planted_violations(stage_tables):
    nulls = {(r.table_name, r.column_name): r.violations for r in W.check_not_null(stage_tables).collect()}
    assert nulls == {("dim_content", "title"): 1}
    uniq = {(r.table_name, r.column_name, r.value): r.occurrences for r in W.check_unique(stage_tables).collect()}
    assert uniq == {("dim_content", "show_id", "S12"): 2}
    assert [r.type for r in W.check_domain(stage_tables).collect()] == ["Short"]
    lengths = [(r.table_name, r.column_name, r.value_length) for r in W.check_length(stage_tables).collect()]
    assert lengths == [("dim_director", "director_name", 151)]
    assert [(r.show_id, r.release_year) for r in W.check_year_range(stage_tables).collect()] == [("s15", 1894)]
    assert W.check_foreign_keys(stage_tables).count() == 0
    gate = {r.rule: (r.violations, r.blocking, r.passed) for r in W.quality_gate(stage_tables).collect()}
    assert gate["check_year_range"] == (1, False, False)
    assert gate["check_foreign_keys"] == (0, True, True)


def test_quarantine_reasons(spark):
    rows = cleanse(spark.createDataFrame(staging_rows(EDGE_ROWS + BAD_ROWS), STAGING_SCHEMA))
    kept, rejected = quarantine(rows)
    reasons = {r.show_id: r.reason for r in rejected.collect()}
    assert reasons == {"s11": "missing", "s13": "type", "s14": "length", "s12": "conflict", "S12": "conflict"}
    assert kept.count() == 9 + 1


def test_preview_lists_what_the_deletions_would_touch(spark, tmp_path):
    from reelhouse import jobs

    folder = write_catalog(spark, str(tmp_path))
    at = datetime.datetime(2022, 1, 1)
    # Invented requests: repeated, padded, in another case, without a match, and a country that is also part of lists.
    asked = [(1, "content", "S1 ", at), (2, "content", "s1", at), (3, "director", "RAMON GIL", at), (4, "country", "india", at),
             (5, "date", "December 31, 2021", at), (6, "category", "Nothing", at), (7, "country", None, at)]
    spark.createDataFrame(asked, "removal_id long, dimension string, member string, requested_at timestamp").write.parquet(
        f"{folder}/removals.parquet")
    before = W.published_load(spark, folder).store.versions()
    got = sorted(tuple(r)[:3] for r in jobs.removal_preview(spark, folder).collect())
    assert got == [(1, "content", "s1"), (2, "content", "s1"), (3, "director", "s2"), (3, "director", "s8"), (4, "country", "s3"),
                   (5, "date", "s5"), (5, "date", "s9")]
    assert W.published_load(spark, folder).store.versions() == before
