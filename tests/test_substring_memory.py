"""Pieces of names stay on the executors: Spark must not broadcast them through its driver."""

import pytest

from reelhouse.plans import analyses as A
from reelhouse.plans import opened
from reelhouse.plans.report_run import report_queries
from reelhouse.plans.star import Star

SEARCHES = {
    "member_bridge_substring": lambda star: A.dimension_bridge(star, "dim_country", "country_id", "country_name"),
    "country_summary": A.country_summary,
    "top_countries": A.top_countries,
    "top_directors": A.top_directors,
    "market_format_mix": A.market_format_mix,
    "top_genres_by_country": A.top_genres_by_country,
    "analysis_report_run": report_queries,
}


def broadcasts_pieces(df) -> bool:
    """Whether the plan explodes a table below a broadcast."""
    above = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        text = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        if above is not None and depth <= above:
            above = None
        if text.startswith("BroadcastExchange") and above is None:
            above = depth
        if text.startswith("Generate") and above is not None:
            return True
    return False


@pytest.fixture()
def star(spark, tmp_path):
    def names(key, name, *values):
        rows = spark.createDataFrame([(i, v, i) for i, v in enumerate(values, 1)], f"{key} long, {name} string, first_seq long")
        rows.write.parquet(f"{tmp_path}/{name}")  # Spark knows how small a stored table is
        return spark.read.parquet(f"{tmp_path}/{name}")

    content = spark.createDataFrame([(1, "s1", "Movie", "One", "PG", "90 min", "d", 1)],
                                    "content_id long, show_id string, type string, title string, rating string, "
                                    "duration string, description string, first_seq long")
    dates = spark.createDataFrame([], "date_id long, date_added date, year_added int, month_added int, month_name string, "
                                      "quarter int, weekday_name string, first_seq long")
    fact = spark.createDataFrame([(1, 1, 2, 2, 2, None, 2020, 1, 1)],
                                 "fact_id long, content_id long, director_id long, country_id long, category_id long, "
                                 "date_id long, release_year int, source_seq long, first_seq long")
    return Star(content, names("director_id", "director_name", "Ana Ram", "Ana Ram, Bo"),
                names("country_id", "country_name", "Ardu", "Valdoria, North Ardu"),
                names("category_id", "category_name", "Dramas", "Dramas, Comedies"), dates, fact)


@pytest.mark.parametrize("name", SEARCHES)
def test_pieces_of_names_are_not_broadcast(star, monkeypatch, name):
    kept = []
    monkeypatch.setattr(A, "materialise", lambda df: kept.append(df) or df)
    SEARCHES[name](star)
    assert kept and not any(map(broadcasts_pieces, kept))


def test_the_published_summary_view_broadcasts_no_pieces(star):
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)
    assert not broadcasts_pieces(star.fact_catalog.sparkSession.sql(opened.COUNTRY_SUMMARY))
