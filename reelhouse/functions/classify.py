"""Running-time segments of a title, as a native expression and a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import LEADING_DIGITS, fold, fold_sql, leading_double

# Segment labels of the catalogue's duration classifier, in branch order:
# series, short movie (<90 min), standard movie (90-120 min), long movie (>120 min), unknown.
DURATION_LABELS = {
    "series": "Serie de TV",
    "short": "Película Corta (<90 min)",
    "standard": "Película Estándar (90-120 min)",
    "long": "Película Larga (>120 min)",
    "unknown": "Desconocido",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def classify_duration_sql(type_expr: str, duration_expr: str, labels: dict[str, str] | None = None) -> str:
    """SQL text of the classifier; the first matching branch wins.

    TV Show gives the series label whatever the duration; a Movie whose duration
    contains ``min`` is split at 90 and 120 minutes (both inclusive in the
    standard band) using its leading digits (0 when none); anything else,
    NULLs included, is unknown. Type and ``min`` compare ignoring case and accents.
    """
    lab = {**DURATION_LABELS, **(labels or {})}
    t = fold_sql(type_expr)
    d = fold_sql(duration_expr)
    digits = f"regexp_extract({duration_expr}, '{LEADING_DIGITS}', 1)"
    minutes = f"if(length({digits}) > 9, 999999999, cast(concat('0', {digits}) as int))"
    return (
        f"CASE WHEN {t} = 'tv show' THEN {_quote(lab['series'])} "
        f"WHEN {t} = 'movie' AND {d} LIKE '%min%' THEN "
        f"CASE WHEN coalesce({minutes}, 0) < 90 THEN {_quote(lab['short'])} "
        f"WHEN coalesce({minutes}, 0) <= 120 THEN {_quote(lab['standard'])} "
        f"ELSE {_quote(lab['long'])} END "
        f"ELSE {_quote(lab['unknown'])} END"
    )


def classify_duration(type_col: str | Column, duration_col: str | Column,
                      labels: dict[str, str] | None = None) -> Column:
    """Column expression labelling a title by format and running time.

    Same branches as ``classify_duration_sql``; tests keep the two in step.
    """
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    d = F.col(duration_col) if isinstance(duration_col, str) else duration_col
    lab = {**DURATION_LABELS, **(labels or {})}
    ft, fd = fold(t), fold(d)
    minutes = leading_double(d)
    movie = (ft == "movie") & fd.contains("min")
    return (
        F.when(ft == "tv show", F.lit(lab["series"]))
        .when(movie & (minutes < 90), F.lit(lab["short"]))
        .when(movie & (minutes <= 120), F.lit(lab["standard"]))
        .when(movie, F.lit(lab["long"]))
        .otherwise(F.lit(lab["unknown"]))
    )


def register_functions(spark: SparkSession, labels: dict[str, str] | None = None) -> None:
    """Make ``classify_duration(type, duration)`` callable by name in Spark SQL.

    It is a SQL-bodied temporary function, so Catalyst inlines it as a native
    expression; it works in SELECT and GROUP BY alike.
    """
    body = classify_duration_sql("t", "d", labels)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION classify_duration(t STRING, d STRING) "
        f"RETURNS STRING RETURN {body}"
    )
