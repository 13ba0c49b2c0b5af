"""Physical plans of the analyses: no nested loops, no Python evaluation."""

import pytest

from reelhouse.plans import analyses as A
from reelhouse.plans import token_analyses as T
from reelhouse.plans import warehouse as W
from tests.fixtures import write_catalog

ANALYSES = [A.catalog_full, A.country_summary, A.type_distribution, A.top_countries, A.coproduction_split,
            A.additions_by_year, A.monthly_seasonality, A.top_directors, A.top_categories, A.avg_runtime_by_year,
            A.rating_breakdown, A.market_format_mix, A.duration_segments, A.top_genres_by_country,
            A.release_to_addition_lag, A.approx_runtime_percentiles, T.country_summary_token,
            T.top_directors_token, T.top_categories_token, T.market_format_mix_token,
            T.top_genres_by_country_token, T.country_genre_matrix, T.runtime_by_country, T.rating_by_country,
            T.genre_trend_by_year, T.country_growth_by_year]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return W.published_star(spark, write_catalog(spark, str(tmp_path_factory.mktemp("plans"))))


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_plan_has_no_nested_loop_or_python(star, analysis):
    df = analysis(star)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op


def test_top_k_plans_as_take_ordered(star):
    plan = A.top_directors(star)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_per_group_limit_plans_as_window_group_limit(star):
    df = A.top_genres_by_country(star)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
