"""Analyses in token mode: each value a cell lists counts once.

A cell's tokens come from ``token_bridge``; a token's spelling is the one held by
the earliest fact (by source_seq) whose cell lists it. Facts are aggregated per
cell (or per pair of cells) before tokens are joined, so the fact table is
never exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import fold, fold_literal, leading_number
from reelhouse.operators.multivalue import token_bridge
from reelhouse.operators.ranking import top_n, top_n_per_group
from reelhouse.plans.analyses import (
    DEFAULT_GENRE_MARKETS,
    DEFAULT_MARKETS,
    counts_by,
    mean_minutes,
    minutes_by,
    typed_facts,
)
from reelhouse.plans.star import Star

_DIMS = {
    "country": ("dim_country", "country_id", "country_name"),
    "director": ("dim_director", "director_id", "director_name"),
    "category": ("dim_category", "category_id", "category_name"),
}


def cell_tokens(star: Star, dim: str, exclude_unknown: bool = False) -> DataFrame:
    """(cell id, token_key, token) for every cell of a dimension."""
    table, id_col, name_col = _DIMS[dim]
    tokens = token_bridge(getattr(star, table), id_col, name_col)
    if exclude_unknown:
        tokens = tokens.filter(F.col("token_key") != "unknown")
    return tokens.select(id_col, "token_key", "token")


def token_spelling(star: Star, dim: str) -> DataFrame:
    """Per token_key: the spelling in the earliest fact whose cell lists it."""
    _, id_col, _ = _DIMS[dim]
    first = (star.fact_catalog.filter(F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.min(F.struct("source_seq", "first_seq")).alias("_first")))
    tokens = cell_tokens(star, dim).join(first, id_col)
    return tokens.groupBy("token_key").agg(F.min_by("token", "_first").alias("spelling"))


def token_counts(star: Star, dim: str, exclude_unknown: bool) -> DataFrame:
    """Per token: titles, movies and series of facts whose cell lists it."""
    _, id_col, _ = _DIMS[dim]
    per_cell = counts_by(star, id_col)
    tokens = cell_tokens(star, dim, exclude_unknown)
    summed = per_cell.join(tokens, id_col).groupBy("token_key").agg(
        F.sum("titles").cast("long").alias("titles"), F.sum("movies").cast("long").alias("movies"),
        F.sum("series").cast("long").alias("series"))
    return summed.join(token_spelling(star, dim), "token_key")


def country_summary_token(star: Star) -> DataFrame:
    c = token_counts(star, "country", exclude_unknown=True)
    return c.select(F.col("spelling").alias("country"), "titles", "movies", "series").orderBy(
        F.desc("titles"), "country")


def top_directors_token(star: Star, k: int = 10) -> DataFrame:
    c = token_counts(star, "director", exclude_unknown=True)
    return top_n(c.select(F.col("spelling").alias("director"), "titles"), [F.desc("titles"), F.asc("director")], k)


def top_categories_token(star: Star, k: int = 15) -> DataFrame:
    c = token_counts(star, "category", exclude_unknown=False)
    return top_n(c.select(F.col("spelling").alias("category"), "titles"), [F.desc("titles"), F.asc("category")], k)


def _listed(countries: tuple[str, ...]) -> dict[str, str]:
    """Folded key -> spelling of each listed country (first listing wins)."""
    out: dict[str, str] = {}
    for c in countries:
        out.setdefault(fold_literal(c), c)
    return out


def _listed_frame(star: Star, countries: tuple[str, ...]) -> DataFrame:
    spark = star.fact_catalog.sparkSession
    rows = list(_listed(countries).items())
    return spark.createDataFrame(rows, "token_key string, listed string")


def market_format_mix_token(star: Star, countries: tuple[str, ...] = DEFAULT_MARKETS) -> DataFrame:
    per_cell = counts_by(star, "country_id")
    # The listed markets are a handful of parameter values: a broadcast of proven size.
    tokens = cell_tokens(star, "country").join(F.broadcast(_listed_frame(star, countries)), "token_key")
    summed = per_cell.join(tokens, "country_id").groupBy("listed").agg(
        F.sum("movies").cast("long").alias("movies"), F.sum("series").cast("long").alias("series"),
        F.sum("titles").cast("long").alias("titles"))
    return summed.select(F.col("listed").alias("country"), "movies", "series", "titles").orderBy(
        F.desc("titles"), "country")


def _pair_counts(star: Star) -> DataFrame:
    return (star.fact_catalog.filter(F.col("country_id").isNotNull() & F.col("category_id").isNotNull())
            .groupBy("country_id", "category_id").agg(F.count(F.lit(1)).alias("n")))


def top_genres_by_country_token(star: Star, countries: tuple[str, ...] = DEFAULT_GENRE_MARKETS,
                                k: int = 3) -> DataFrame:
    ctokens = cell_tokens(star, "country").join(F.broadcast(_listed_frame(star, countries)), "token_key").select(
        "country_id", "listed")
    gtokens = cell_tokens(star, "category").select("category_id", F.col("token_key").alias("_gk"))
    pairs = _pair_counts(star).join(ctokens, "country_id").join(gtokens, "category_id")
    summed = pairs.groupBy("listed", "_gk").agg(F.sum("n").cast("long").alias("titles"))
    named = summed.join(token_spelling(star, "category").withColumnRenamed("token_key", "_gk"), "_gk")
    named = named.select(F.col("listed").alias("country"), F.col("spelling").alias("category"), "titles")
    return top_n_per_group(named, ["country"], [F.desc("titles"), F.asc("category")], k)


def _listed_with_genres(star: Star, dim: str) -> DataFrame:
    """(``dim``, category, titles): facts that list both a value of ``dim`` (not Unknown) and a genre."""
    _, id_col, _ = _DIMS[dim]
    pairs = (star.fact_catalog.filter(F.col(id_col).isNotNull() & F.col("category_id").isNotNull())
             .groupBy(id_col, "category_id").agg(F.count(F.lit(1)).alias("n")))
    values = cell_tokens(star, dim, exclude_unknown=True).select(id_col, F.col("token_key").alias("_vk"))
    genres = cell_tokens(star, "category").select("category_id", F.col("token_key").alias("_gk"))
    summed = pairs.join(values, id_col).join(genres, "category_id").groupBy("_vk", "_gk").agg(
        F.sum("n").cast("long").alias("titles"))
    value_names = token_spelling(star, dim).select(F.col("token_key").alias("_vk"), F.col("spelling").alias(dim))
    genre_names = token_spelling(star, "category").select(
        F.col("token_key").alias("_gk"), F.col("spelling").alias("category"))
    return summed.join(value_names, "_vk").join(genre_names, "_gk").select(dim, "category", "titles")


def country_genre_matrix(star: Star) -> DataFrame:
    return _listed_with_genres(star, "country")


def director_genre_profile(star: Star) -> DataFrame:
    return _listed_with_genres(star, "director")


def coproduction_partners(star: Star) -> DataFrame:
    """Titles per unordered pair of countries that a cell lists together.

    Pairs are formed within a cell, whose length the star limits, and facts are counted per cell first.
    """
    per_cell = (star.fact_catalog.filter(F.col("country_id").isNotNull())
                .groupBy("country_id").agg(F.count(F.lit(1)).alias("n")))
    listed = cell_tokens(star, "country", exclude_unknown=True).select("country_id", F.col("token_key").alias("_a"))
    pairs = listed.join(listed.withColumnRenamed("_a", "_b"), "country_id").filter(F.col("_a") < F.col("_b"))
    summed = per_cell.join(pairs, "country_id").groupBy("_a", "_b").agg(F.sum("n").cast("long").alias("titles"))
    names = token_spelling(star, "country").select("token_key", "spelling")
    named = summed.join(names.toDF("_a", "_name_a"), "_a").join(names.toDF("_b", "_name_b"), "_b")
    return named.select(F.least("_name_a", "_name_b").alias("country"), F.greatest("_name_a", "_name_b").alias("partner"),
                        "titles").orderBy(F.desc("titles"), "country", "partner")


def runtime_by_country(star: Star) -> DataFrame:
    per_cell = minutes_by(star, "country_id").filter(F.col("country_id").isNotNull())
    tokens = cell_tokens(star, "country", exclude_unknown=True)
    summed = per_cell.join(tokens, "country_id").groupBy("token_key").agg(
        F.sum("_total").alias("_total"), F.sum("_long").alias("_long"), F.sum("_n").cast("long").alias("movies"))
    named = summed.join(token_spelling(star, "country"), "token_key")
    return named.select(F.col("spelling").alias("country"), "movies",
                        mean_minutes(F.col("_total"), F.col("movies"), F.col("_long")).alias("avg_minutes"))


def rating_by_country(star: Star) -> DataFrame:
    from reelhouse.plans.analyses import enriched_facts, rating_groups

    facts = enriched_facts(star).filter(F.col("country_id").isNotNull())
    per_cell = facts.groupBy("country_id", "_rk").agg(F.count(F.lit(1)).alias("n"))
    tokens = cell_tokens(star, "country", exclude_unknown=True).select("country_id", "token_key")
    summed = per_cell.join(tokens, "country_id").groupBy("token_key", "_rk").agg(
        F.sum("n").cast("long").alias("titles"))
    named = summed.join(token_spelling(star, "country"), "token_key").join(rating_groups(star), "_rk")
    return named.select(F.col("spelling").alias("country"), F.col("rating_group").alias("rating"), "titles")


def genre_trend_by_year(star: Star) -> DataFrame:
    """Titles per listed genre and year added, with the genre's share of the year.

    Dated facts only; a fact counts once for each genre its cell lists (token
    mode). ``share_pct`` is the genre's titles times 100 over all titles added
    that year (dated facts, with or without a genre), rounded half up to 2
    decimals, so shares of a year can sum to more than 100.
    """
    from reelhouse.plans.analyses import half_up_ratio

    facts = star.fact_catalog.filter(F.col("date_id").isNotNull())
    years = star.dim_date.select("date_id", "year_added")
    per_date = facts.groupBy("date_id", "category_id").agg(F.count(F.lit(1)).alias("n")).join(years, "date_id")
    totals = per_date.groupBy("year_added").agg(F.sum("n").alias("year_titles"))
    per_cell = per_date.filter(F.col("category_id").isNotNull()).groupBy("category_id", "year_added").agg(
        F.sum("n").alias("n"))
    tokens = cell_tokens(star, "category").select("category_id", "token_key")
    summed = per_cell.join(tokens, "category_id").groupBy("token_key", "year_added").agg(
        F.sum("n").cast("long").alias("titles"))
    named = summed.join(totals, "year_added").join(token_spelling(star, "category"), "token_key")
    return named.select(
        "year_added", F.col("spelling").alias("category"), "titles",
        half_up_ratio(F.col("titles") * F.lit(100), F.col("year_titles"), 2).cast("double").alias("share_pct"),
    ).orderBy(F.desc("year_added"), F.desc("titles"), "category")


def country_growth_by_year(star: Star) -> DataFrame:
    """Titles per listed country and year added, with the change from the year before.

    Dated facts with a country key, token mode (each listed country counts once
    per fact, Unknown left out). ``previous_titles`` is the same country's titles
    in the preceding calendar year (0 when it had none) and ``change`` the
    difference. The previous year comes from a join of the per-(country, year)
    table with itself shifted by one year, so no window collects a country.
    """
    facts = star.fact_catalog.filter(F.col("date_id").isNotNull() & F.col("country_id").isNotNull())
    years = star.dim_date.select("date_id", "year_added")
    per_cell = (facts.groupBy("country_id", "date_id").agg(F.count(F.lit(1)).alias("n")).join(years, "date_id")
                .groupBy("country_id", "year_added").agg(F.sum("n").alias("n")))
    tokens = cell_tokens(star, "country", exclude_unknown=True).select("country_id", "token_key")
    yearly = per_cell.join(tokens, "country_id").groupBy("token_key", "year_added").agg(
        F.sum("n").cast("long").alias("titles"))
    before = yearly.select("token_key", (F.col("year_added") + 1).alias("year_added"),
                           F.col("titles").alias("previous_titles"))
    grown = yearly.join(before, ["token_key", "year_added"], "left").withColumn(
        "previous_titles", F.coalesce("previous_titles", F.lit(0)).cast("long"))
    named = grown.join(token_spelling(star, "country"), "token_key")
    return named.select(F.col("spelling").alias("country"), F.col("year_added").cast("int"), "titles",
                        "previous_titles", (F.col("titles") - F.col("previous_titles")).alias("change")).orderBy(
        "country", "year_added")
