"""Catalogue analyses over a published star.

Every analysis aggregates facts by dimension key first (partial aggregation
before any shuffle), and only then joins the small per-key result to
dimensions or bridges. Facts are never expanded by a bridge before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.classify import classify_duration
from reelhouse.functions.text import fold, fold_literal, leading_double, leading_number
from reelhouse.operators.multivalue import substring_bridge
from reelhouse.operators.ranking import top_n, top_n_per_group
from reelhouse.plans.star import Star
from reelhouse.session import materialise

# Markets and thresholds the catalogue analyses use by default.
DEFAULT_MARKETS = ("Valdoria", "Arcor", "Ardu", "Arhalta", "Belgi")
DEFAULT_GENRE_MARKETS = ("Valdoria", "Arcor", "Ardu")
DEFAULT_COPRODUCTION_COUNTRY = "Ardu"
# Priority tiers of a duration segment by its number of titles.
PRIORITY_LABELS = {"high": "Prioridad Alta en Servidores", "medium": "Prioridad Media", "low": "Prioridad Baja"}

# Audience groups and the rating codes that belong to them; other ratings form a group of their own.
AUDIENCE_GROUPS = {
    "Core Adulto": ("TV-MA", "R", "NC-17"),
    "Core Juvenil/Familiar": ("TV-14", "PG-13", "TV-PG", "PG"),
    "Core Infantil": ("TV-Y", "TV-Y7", "G", "TV-G"),
}
OTHER_AUDIENCE = "Desconocido"


def derived(star: Star) -> dict:
    """Per-star store of derived tables (kept on the star object itself)."""
    cache = star.__dict__.get("_derived")
    if cache is None:
        cache = {}
        star.__dict__["_derived"] = cache
    return cache


def enriched_facts(star: Star) -> DataFrame:
    """Facts joined once with what analyses need from their content row.

    Adds movie/series flags, the content's first_seq-ordered rating spelling and
    rating key, the duration segment and movie minutes (NULL unless a movie
    whose duration mentions minutes), those of over 30 digits apart as doubles. Materialised once per star (a
    checkpoint), so analyses aggregate one table instead of re-joining content.
    """
    cache = derived(star)
    if "enriched" not in cache:
        movie = (fold(F.col("type")) == "movie") & fold(F.col("duration")).contains("min")
        content = star.dim_content.select(
            "content_id",
            *type_flags(F.col("type")),
            F.col("rating").alias("_rating"),
            fold(F.col("rating")).alias("_rk"),
            F.col("first_seq").alias("_content_seq"),
            classify_duration("type", "duration").alias("_segment"),
            F.when(movie, leading_number("duration")).alias("_minutes"),
            F.when(movie & leading_number("duration").isNull(), leading_double("duration")).alias("_long_minutes"),
        )
        cache["enriched"] = materialise(star.fact_catalog.join(content, "content_id"))
    return cache["enriched"]


def type_flags(type_col: Column) -> list[Column]:
    """Movie / series indicators (0 or 1) of a content type, ignoring case and accents."""
    t = fold(type_col)
    return [
        F.when(t == "movie", 1).otherwise(0).alias("_movie"),
        F.when(t == "tv show", 1).otherwise(0).alias("_series"),
    ]


def typed_facts(star: Star, *cols: str) -> DataFrame:
    """Facts with movie/series flags from their content row (plus any fact columns)."""
    return enriched_facts(star).select("content_id", *cols, "_movie", "_series")


def counts_by(star: Star, key: str) -> DataFrame:
    """Per non-NULL ``key``: titles, movies, series and the earliest source_seq."""
    facts = typed_facts(star, key, "source_seq").filter(F.col(key).isNotNull())
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("_movie").alias("movies"),
        F.sum("_series").alias("series"),
        F.min("source_seq").alias("first_seq"),
    )


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half up to ``places`` decimals, exactly.

    Both inputs are non-negative integers. The remainder is taken off before
    dividing, so Spark never rounds a quotient and no half can shift.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)") * F.lit(2 * scale) + denominator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)") * F.lit(2)
    k = (num - num % den) / den
    return (k.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")


def mean_minutes(total: Column, count: Column, long_total: Column | None = None) -> Column:
    """Average rounded half up to 4 decimals, then half up to 1 decimal, as double.

    ``long_total`` is the sum of numbers too long for ``total``. From 10^24 on a double has no decimals left to round, so the
    average is divided as it is.
    """
    num = total.cast("decimal(38,0)") * F.lit(20000) + count.cast("decimal(38,0)")
    den = count.cast("decimal(38,0)") * F.lit(2)
    k4 = ((num - num % den) / den).cast("decimal(38,0)") + F.lit(500)
    k1 = ((k4 - k4 % F.lit(1000)) / F.lit(1000)).cast("decimal(38,0)")
    extra = F.lit(None).cast("double") if long_total is None else long_total
    exact = extra.isNull() & (total < F.lit("1" + "0" * 24).cast("decimal(38,0)"))
    return F.when(exact, (k1 / F.lit(10)).cast("double")).otherwise(
        (F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(extra, F.lit(0.0))) / count.cast("double"))


# -- views -------------------------------------------------------------------------

def catalog_full(star: Star, register: bool = True) -> DataFrame:
    """One readable row per fact, names instead of ids; registered as ``catalog_full``."""
    df = (
        star.fact_catalog.select("fact_id", "content_id", "director_id", "country_id", "category_id", "date_id")
        .join(star.dim_content.select("content_id", "title", "type", "rating", "duration"), "content_id")
        .join(star.dim_director.select("director_id", F.col("director_name").alias("director")), "director_id", "left")
        .join(star.dim_country.select("country_id", F.col("country_name").alias("country")), "country_id", "left")
        .join(star.dim_category.select("category_id", F.col("category_name").alias("category")), "category_id", "left")
        .join(star.dim_date.select("date_id", "date_added"), "date_id", "left")
        .select("fact_id", "title", "type", "director", "country", "category", "rating", "duration", "date_added")
    )
    if register:
        df.createOrReplaceTempView("catalog_full")
    return df


def view_preview(star: Star, n: int = 5) -> DataFrame:
    """The first ``n`` catalogue rows by source_seq, then content first_seq; only their facts are joined."""
    first = star.fact_catalog.orderBy("source_seq", "first_seq", "fact_id").limit(n)
    order = first.select("fact_id", "source_seq", "first_seq")
    rows = catalog_full(star.replace(fact_catalog=first), register=False)
    return rows.join(order, "fact_id").orderBy("source_seq", "first_seq", "fact_id").select(*rows.columns)


def member_names(dim: DataFrame, name: str, exclude_unknown: bool, drop_blank: bool) -> DataFrame:
    """Dimension rows that are single members: no comma, optionally not Unknown / blank."""
    cond = ~F.col(name).contains(",")
    if exclude_unknown:
        cond = cond & (fold(F.col(name)) != "unknown")
    if drop_blank:
        cond = cond & (F.trim(F.col(name)) != "")
    return dim.filter(cond)


def dimension_bridge(star: Star, table: str, id_col: str, name_col: str) -> DataFrame:
    """(cell id, member id) for every cell and every comma-free member it contains.

    Built once per star and dimension and checkpointed: all substring analyses
    filter this one bridge to the members they need.
    """
    cache = derived(star)
    key = ("bridge", table)
    if key not in cache:
        dim = getattr(star, table)
        members = dim.filter(~F.col(name_col).contains(","))
        bridge = substring_bridge(dim, id_col, name_col, members, id_col, name_col).toDF("_cell", "_member")
        cache[key] = materialise(bridge)
    return cache[key]


def bridge_to(star: Star, table: str, id_col: str, name_col: str, members: DataFrame,
              with_commas: bool = False) -> DataFrame:
    """(``_cell``, ``_member``) pairs for the given members of a dimension.

    Members come from the shared bridge, which has those without a comma. Where a
    caller's own list holds a name with a comma, ``with_commas`` matches such names too.
    """
    plain = members.filter(~F.col(name_col).contains(","))
    shared = dimension_bridge(star, table, id_col, name_col).join(
        plain.select(F.col(id_col).alias("_member")), "_member", "left_semi")
    if not with_commas:
        return shared.select("_cell", "_member")
    listed = members.filter(F.col(name_col).contains(","))
    extra = substring_bridge(getattr(star, table), id_col, name_col, listed, id_col, name_col, with_commas=True).toDF(
        "_cell", "_member")
    return shared.select("_cell", "_member").unionByName(extra)


def member_counts(star: Star, dim: DataFrame, id_col: str, name_col: str, members: DataFrame) -> DataFrame:
    """Per member: facts whose cell contains it as a substring (titles, movies, series)."""
    table = {"country_id": "dim_country", "director_id": "dim_director", "category_id": "dim_category"}[id_col]
    bridge = bridge_to(star, table, id_col, name_col, members)
    per_cell = counts_by(star, id_col).withColumnRenamed(id_col, "_cell")
    summed = per_cell.join(bridge, "_cell").groupBy("_member").agg(
        F.sum("titles").alias("titles"), F.sum("movies").alias("movies"), F.sum("series").alias("series"))
    return summed.join(members.select(F.col(id_col).alias("_member"), F.col(name_col).alias("_name")), "_member")


def country_summary(star: Star, register: bool = True) -> DataFrame:
    """Titles, movies and series per member country (substring matching)."""
    members = member_names(star.dim_country, "country_name", exclude_unknown=True, drop_blank=True)
    counts = member_counts(star, star.dim_country, "country_id", "country_name", members)
    df = counts.select(F.col("_name").alias("country"), "titles", "movies", "series").orderBy(
        F.desc("titles"), "country")
    if register:
        df.createOrReplaceTempView("country_summary")
    return df


def top_countries(star: Star, k: int = 10) -> DataFrame:
    summary = country_summary(star, register=False)
    return top_n(summary, [F.desc("titles"), F.asc("country")], k).select("country", "titles")


def coproduction_split(star: Star, country: str = DEFAULT_COPRODUCTION_COUNTRY) -> DataFrame:
    """Facts whose country cell mentions ``country``: all, sole and co-produced."""
    key = fold_literal(country)
    per_cell = star.fact_catalog.filter(F.col("country_id").isNotNull()).groupBy("country_id").agg(
        F.count(F.lit(1)).alias("n"))
    cells = per_cell.join(star.dim_country.select("country_id", "country_name"), "country_id")
    hits = cells.filter(fold(F.col("country_name")).contains(key))
    return hits.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("titles"),
        F.sum(F.when(fold(F.col("country_name")) == key, F.col("n")).otherwise(0)).cast("long").alias("sole"),
        F.sum(F.when(F.col("country_name").contains(","), F.col("n")).otherwise(0)).cast("long").alias("coproduced"),
    )


def _dated(star: Star) -> DataFrame:
    return star.dim_date.select("date_id", "year_added", "month_added", "month_name")


def additions_by_year(star: Star) -> DataFrame:
    per_date = star.fact_catalog.filter(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_date.join(_dated(star), "date_id").groupBy("year_added")
            .agg(F.sum("n").cast("long").alias("titles")).orderBy(F.desc("year_added")))


def additions_by_year_type(star: Star) -> DataFrame:
    per_date = counts_by(star, "date_id")
    return (per_date.join(_dated(star), "date_id").groupBy("year_added")
            .agg(F.sum("movies").cast("long").alias("movies"), F.sum("series").cast("long").alias("series"),
                 F.sum("titles").cast("long").alias("titles"))
            .orderBy(F.desc("year_added")))


def monthly_seasonality(star: Star) -> DataFrame:
    """Titles per calendar month over all years, ranked (ties share a rank)."""
    per_date = star.fact_catalog.filter(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"))
    months = per_date.join(_dated(star), "date_id").groupBy("month_added").agg(
        F.min("month_name").alias("month_name"), F.sum("n").cast("long").alias("titles"))
    # At most twelve rows reach this window.
    ranked = months.withColumn("popularity_rank", F.rank().over(Window.orderBy(F.desc("titles"))).cast("long"))
    return ranked.select("month_added", "month_name", "titles", "popularity_rank").orderBy("month_added")


def monthly_seasonality_by_year(star: Star) -> DataFrame:
    per_date = star.fact_catalog.filter(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"))
    months = per_date.join(_dated(star), "date_id").groupBy("year_added", "month_added").agg(
        F.min("month_name").alias("month_name"), F.sum("n").cast("long").alias("titles"))
    # A year holds at most twelve months, so each window group is tiny.
    w = Window.partitionBy("year_added").orderBy(F.desc("titles"))
    return months.withColumn("rank_in_year", F.rank().over(w).cast("long")).select(
        "year_added", "month_added", "month_name", "titles", "rank_in_year").orderBy("year_added", "month_added")


def additions_by_quarter_weekday(star: Star) -> DataFrame:
    """Titles added per quarter and weekday, all years together; undated facts drop out."""
    per_date = star.fact_catalog.filter(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_date.join(star.dim_date.select("date_id", "quarter", "weekday_name"), "date_id")
            .groupBy("quarter", "weekday_name").agg(F.sum("n").cast("long").alias("titles"))
            .orderBy("quarter", F.desc("titles"), "weekday_name"))


def top_directors(star: Star, k: int = 10) -> DataFrame:
    members = member_names(star.dim_director, "director_name", exclude_unknown=True, drop_blank=False)
    counts = member_counts(star, star.dim_director, "director_id", "director_name", members)
    return top_n(counts.select(F.col("_name").alias("director"), F.col("titles").cast("long")),
                 [F.desc("titles"), F.asc("director")], k)


def top_categories(star: Star, k: int = 15) -> DataFrame:
    members = member_names(star.dim_category, "category_name", exclude_unknown=False, drop_blank=False)
    counts = member_counts(star, star.dim_category, "category_id", "category_name", members)
    return top_n(counts.select(F.col("_name").alias("category"), F.col("titles").cast("long")),
                 [F.desc("titles"), F.asc("category")], k)


def movie_minutes(star: Star, *cols: str) -> DataFrame:
    """Movie facts whose duration mentions minutes, with these: ``minutes``, or ``long_minutes`` where they have over 30 digits."""
    return enriched_facts(star).filter(F.col("_minutes").isNotNull() | F.col("_long_minutes").isNotNull()).select(
        "content_id", *cols, F.col("_minutes").alias("minutes"), F.col("_long_minutes").alias("long_minutes"))


def minutes_by(star: Star, key: str) -> DataFrame:
    """Per ``key``: the sums ``_total`` and ``_long`` of the minutes and the number ``_n`` of movies."""
    return movie_minutes(star, key).groupBy(key).agg(
        F.sum("minutes").alias("_total"), F.sum("long_minutes").alias("_long"), F.count(F.lit(1)).alias("_n"))


def avg_runtime_by_year(star: Star) -> DataFrame:
    return minutes_by(star, "release_year").select("release_year", mean_minutes(
        F.col("_total"), F.col("_n"), F.col("_long")).alias("avg_minutes")).orderBy(F.desc("release_year"))


def rating_groups(star: Star) -> DataFrame:
    """Per rating key: the group's spelling, from the earliest content row with facts."""
    return enriched_facts(star).groupBy("_rk").agg(F.min_by("_rating", "_content_seq").alias("rating_group"))


def rating_breakdown(star: Star) -> DataFrame:
    facts = enriched_facts(star)
    return facts.groupBy("_rk").agg(
        F.min_by("_rating", "_content_seq").alias("rating"),
        F.sum("_movie").cast("long").alias("movies"),
        F.sum("_series").cast("long").alias("series"),
        F.count(F.lit(1)).cast("long").alias("titles"),
    ).select("rating", "movies", "series", "titles").orderBy(F.desc("titles"), "rating")


def audience_groups(star: Star, groups: dict[str, tuple[str, ...]] | None = None,
                    other: str = OTHER_AUDIENCE) -> DataFrame:
    """Movies, series and all titles per audience group; ratings compare whole, ignoring case and accents."""
    audience = F.lit(other)
    for label, ratings in (groups or AUDIENCE_GROUPS).items():
        audience = F.when(F.col("_rk").isin([fold_literal(r) for r in ratings]), label).otherwise(audience)
    return enriched_facts(star).groupBy(audience.alias("audience")).agg(
        F.sum("_movie").cast("long").alias("movies"), F.sum("_series").cast("long").alias("series"),
        F.count(F.lit(1)).cast("long").alias("titles")).orderBy(F.desc("titles"), "audience")


def type_distribution(star: Star) -> DataFrame:
    """Content rows per type as a percentage of published facts (2 decimals, half up)."""
    facts = star.fact_catalog.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_type = star.dim_content.groupBy(fold(F.col("type")).alias("_tk")).agg(
        F.min_by("type", "first_seq").alias("type"), F.count(F.lit(1)).alias("titles"))
    return per_type.select(
        "type", F.col("titles").cast("long"),
        half_up_ratio(F.col("titles") * F.lit(100), facts, 2).cast("double").alias("pct"),
    )


def market_format_mix(star: Star, countries: tuple[str, ...] = DEFAULT_MARKETS) -> DataFrame:
    keys = [fold_literal(c) for c in countries]
    members = member_names(star.dim_country, "country_name", exclude_unknown=False, drop_blank=False).filter(
        fold(F.col("country_name")).isin(keys))
    counts = member_counts(star, star.dim_country, "country_id", "country_name", members)
    return counts.select(F.col("_name").alias("country"), F.col("movies").cast("long"),
                         F.col("series").cast("long"), F.col("titles").cast("long")).orderBy(
        F.desc("titles"), "country")


def duration_segments(star: Star, low: int = 500, high: int = 2000,
                      labels: dict[str, str] | None = None) -> DataFrame:
    lab = {**PRIORITY_LABELS, **(labels or {})}
    seg = enriched_facts(star).groupBy(F.col("_segment").alias("segment")).agg(
        F.count(F.lit(1)).cast("long").alias("titles"))
    priority = (F.when(F.col("titles") > high, lab["high"])
                .when(F.col("titles").between(low, high), lab["medium"])
                .otherwise(lab["low"]))
    return seg.withColumn("priority", priority).orderBy(F.desc("titles"), "segment")


def top_genres_by_country(star: Star, countries: tuple[str, ...] = DEFAULT_GENRE_MARKETS, k: int = 3) -> DataFrame:
    keys = [fold_literal(c) for c in countries]
    country_members = star.dim_country.filter(fold(F.col("country_name")).isin(keys))
    genre_members = member_names(star.dim_category, "category_name", exclude_unknown=False, drop_blank=False)
    cbridge = bridge_to(star, "dim_country", "country_id", "country_name", country_members,
                        with_commas=any("," in c for c in countries)).toDF(
        "country_id", "_cm")
    gbridge = bridge_to(star, "dim_category", "category_id", "category_name", genre_members).toDF(
        "category_id", "_gm")
    pairs = (star.fact_catalog.filter(F.col("country_id").isNotNull() & F.col("category_id").isNotNull())
             .groupBy("country_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    # Keep only cells of the listed countries before expanding by genre members.
    pairs = pairs.join(cbridge, "country_id").join(gbridge, "category_id")
    summed = pairs.groupBy("_cm", "_gm").agg(F.sum("n").cast("long").alias("titles"))
    named = (summed.join(country_members.select(F.col("country_id").alias("_cm"), F.col("country_name").alias("country")), "_cm")
             .join(genre_members.select(F.col("category_id").alias("_gm"), F.col("category_name").alias("category")), "_gm"))
    return top_n_per_group(named, ["country"], [F.desc("titles"), F.asc("category")], k).select(
        "country", "category", "titles")


def duration_classes(spark_df: DataFrame) -> DataFrame:
    """Each distinct (type, duration) pair of a staged table with its segment."""
    pairs = spark_df.select("type", "duration").distinct()
    return pairs.select("type", "duration", classify_duration("type", "duration").alias("segment"))


def release_to_addition_lag(star: Star) -> DataFrame:
    facts = typed_facts(star, "date_id", "release_year").filter(F.col("date_id").isNotNull())
    lagged = facts.join(star.dim_date.select("date_id", "year_added"), "date_id").withColumn(
        "lag_years", (F.col("year_added") - F.col("release_year")).cast("int"))
    return lagged.groupBy("lag_years").agg(
        F.sum("_movie").cast("long").alias("movies"), F.sum("_series").cast("long").alias("series"),
        F.count(F.lit(1)).cast("long").alias("titles")).orderBy("lag_years")


def approx_runtime_percentiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Exact movie counts and approximate median / 90th percentile minutes per year.

    ``percentile_approx`` keeps a bounded sketch per year (rank error about
    1/accuracy), merged map-side, so no year's values are gathered in one task.
    """
    movies = movie_minutes(star, "release_year").withColumn(
        "minutes", F.coalesce("long_minutes", F.col("minutes").cast("double")))
    per_year = movies.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p"))
    return per_year.select("release_year", F.col("movies").cast("long"),
                           F.col("_p")[0].alias("p50_minutes"), F.col("_p")[1].alias("p90_minutes"))
