"""The whole analysis script as one run: every result set stored together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import analyses as A
from reelhouse.plans.star import Star
from reelhouse.sources.storage import VersionedStore, publish


def report_queries(star: Star) -> dict[str, DataFrame]:
    """The result sets of the analysis script, in script order."""
    return {
        "catalog_full_preview": A.view_preview(star),
        "country_summary_preview": A.top_n(A.country_summary(star, register=False), [F.desc("titles"), F.asc("country")], 5),
        "type_distribution": A.type_distribution(star),
        "top_countries": A.top_countries(star),
        "coproduction_split": A.coproduction_split(star),
        "additions_by_year": A.additions_by_year(star),
        "monthly_seasonality": A.monthly_seasonality(star),
        "top_directors": A.top_directors(star),
        "top_categories": A.top_categories(star),
        "avg_runtime_by_year": A.avg_runtime_by_year(star),
        "rating_breakdown": A.rating_breakdown(star),
        "market_format_mix": A.market_format_mix(star),
        "duration_segments": A.duration_segments(star),
        "top_genres_by_country": A.top_genres_by_country(star),
    }


def run_report(star: Star, store: VersionedStore) -> DataFrame:
    """Write every result set as one published version; return (result, rows)."""
    results = report_queries(star)
    version = publish(store, results, meta={"job": "analysis_report_run"})
    frames = None
    for i, name in enumerate(results):
        df = store.read(name, version)
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(i + 1).alias("position"), F.lit(name).alias("result_set"), "rows")
        frames = row if frames is None else frames.unionByName(row)
    return frames
