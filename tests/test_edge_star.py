"""The star and its analyses on ten hand-checked edge rows."""

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import analyses as A
from reelhouse.plans import token_analyses as T
from reelhouse.plans import warehouse as W
from tests.fixtures import write_catalog


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_catalog(spark, folder)


@pytest.fixture(scope="module")
def star(spark, edge_dir):
    return W.published_star(spark, edge_dir)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleansing_drops_corrupt_and_fills(spark, edge_dir):
    rows = jobs.fill_blank_defaults(spark, edge_dir).collect()
    assert len(rows) == 9
    by_id = {r.show_id: r for r in rows}
    assert "s6" not in by_id
    assert by_id["s3"].rating == "UR" and by_id["s4"].rating == "UR"
    assert by_id["s4"].director == "Unknown" and by_id["s5"].country == "Unknown"
    assert by_id["s2"].date_added == " July 15, 2019"


def test_dimension_sizes(spark, edge_dir):
    assert jobs.dim_content(spark, edge_dir).count() == 9
    assert jobs.dim_director(spark, edge_dir).count() == 4
    assert jobs.dim_country(spark, edge_dir).count() == 7
    assert jobs.dim_category(spark, edge_dir).count() == 6
    assert jobs.dim_date(spark, edge_dir).count() == 6
    names = {r.director_name for r in jobs.dim_director(spark, edge_dir).collect()}
    assert names == {"Ram", "Ramón Gil", "Ram, Ana Paz", "Unknown"}


def test_ids_are_dense_in_first_appearance_order(spark, edge_dir):
    rows = jobs.surrogate_key_assignment(spark, edge_dir).orderBy("director_id").collect()
    assert [r.director_id for r in rows] == [1, 2, 3, 4]
    assert [r.director_name for r in rows] == ["Ram", "Ramón Gil", "Ram, Ana Paz", "Unknown"]
    assert [r.first_seq for r in rows] == [1, 2, 3, 4]


def test_fact_lookups_and_purge(spark, edge_dir):
    facts = {r.show_id: r for r in jobs.fact_catalog(spark, edge_dir).collect()}
    assert len(facts) == 9
    assert facts["s4"].country is None and facts["s4"].date_added is None
    assert facts["s2"].date_added.isoformat() == "2019-07-15"
    dups = jobs.duplicate_report(spark, edge_dir).collect()
    assert [(d.show_id, d.title, d.row_num) for d in dups] == [("s7", "ALPHA", 2)]
    purged = {r.show_id for r in jobs.duplicate_purge(spark, edge_dir).collect()}
    assert len(purged) == 8 and "s7" not in purged


def test_clean_lookup_keeps_padded_country(spark, edge_dir):
    facts = {r.show_id: r for r in jobs.fact_catalog_clean_lookup(spark, edge_dir).collect()}
    assert facts["s4"].country == "Spain"


def test_country_summary(star):
    got = {r.country: (r.titles, r.movies, r.series) for r in A.country_summary(star).collect()}
    assert got == {"Spain": (3, 3, 0), "India": (2, 2, 0), "Niger": (2, 0, 2), "Nigeria": (1, 0, 1)}
    top = [(r.country, r.titles) for r in A.top_countries(star, 3).collect()]
    assert top == [("Spain", 3), ("India", 2), ("Niger", 2)]


def test_type_distribution_uses_content_over_facts(star):
    got = {r.type: (r.titles, r.pct) for r in A.type_distribution(star).collect()}
    assert got == {"Movie": (6, 75.0), "TV Show": (3, 37.5)}


def test_coproduction_split(star):
    assert A.coproduction_split(star, "Spain").collect()[0].asDict() == {"titles": 3, "sole": 1, "coproduced": 2}
    empty = A.coproduction_split(star, "Atlantis").collect()[0].asDict()
    assert empty == {"titles": 0, "sole": None, "coproduced": None}


def test_additions_and_seasonality(star):
    assert [(r.year_added, r.titles) for r in A.additions_by_year(star).collect()] == [
        (2021, 3), (2020, 2), (2019, 2)]
    months = [(r.month_name, r.titles, r.popularity_rank) for r in A.monthly_seasonality(star).collect()]
    assert months == [("February", 1, 3), ("July", 2, 2), ("September", 1, 3), ("December", 3, 1)]


def test_substring_rankings(star):
    assert as_dict(A.top_directors(star), "director", "titles") == {"Ram": 4, "Ramón Gil": 2}
    assert as_dict(A.top_categories(star), "category", "titles") == {
        "Dramas": 5, "Comedies": 2, "Movies": 2, "TV Dramas": 2, "International Movies": 1}
    ordered = [r.category for r in A.top_categories(star).collect()]
    assert ordered == ["Dramas", "Comedies", "Movies", "TV Dramas", "International Movies"]


def test_runtime_rating_and_segments(star):
    assert as_dict(A.avg_runtime_by_year(star), "release_year", "avg_minutes") == {2019: 89.5, 2018: 120.5}
    got = {r.rating: (r.movies, r.series) for r in A.rating_breakdown(star).collect()}
    assert got == {"PG": (2, 0), "TV-Y": (0, 2), "UR": (2, 0), "R": (1, 0), "TV-MA": (0, 1)}
    seg = {r.segment: r.titles for r in A.duration_segments(star).collect()}
    assert sorted(seg.values()) == [1, 1, 1, 2, 3]
    assert {r.priority for r in A.duration_segments(star).collect()} == {"Prioridad Baja"}


def test_markets_and_genres(star):
    got = {r.country: (r.movies, r.series) for r in A.market_format_mix(star, ("Spain", "India", "Chile")).collect()}
    assert got == {"Spain": (3, 0), "India": (2, 0)}
    genres = [(r.country, r.category, r.titles) for r in A.top_genres_by_country(star, ("India",)).collect()]
    assert sorted(genres) == [("India", "Comedies", 2), ("India", "Dramas", 1)]


def test_token_mode_differs_from_substring(star):
    got = {r.country: r.titles for r in T.country_summary_token(star).collect()}
    assert got == {"Spain": 3, "India": 2, "Niger": 1, "Nigeria": 1}
    directors = as_dict(T.top_directors_token(star), "director", "titles")
    assert directors == {"Ram": 2, "Ramón Gil": 2, "Ana Paz": 1}
    cats = as_dict(T.top_categories_token(star), "category", "titles")
    assert cats == {"Dramas": 3, "Comedies": 2, "TV Dramas": 2, "Movies": 1, "International Movies": 1}


def test_catalog_view_is_registered(spark, star):
    A.catalog_full(star)
    assert spark.table("catalog_full").count() == 8
    preview = A.view_preview(star, 3).collect()
    assert [r.title for r in preview] == ["Alpha", "Beta", "Gamma"]
