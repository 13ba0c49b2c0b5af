"""Cleansing of staged rows: corrupt-row removal, default filling, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import clean_country, fold
from reelhouse.session import stored

# Defaults given to missing values after corrupt rows are removed.
DEFAULTS = {"rating": "UR", "director": "Unknown", "country": "Unknown"}

# Declared maximum lengths, in characters, of the star's text columns.
STAR_LENGTH_LIMITS = {
    "dim_content": {"show_id": 20, "type": 20, "title": 250, "rating": 20, "duration": 50},
    "dim_director": {"director_name": 150},
    "dim_country": {"country_name": 100},
    "dim_category": {"category_name": 100},
}

# Values the content type may take (compared ignoring case and accents).
CONTENT_TYPES = ("Movie", "TV Show")

CONTENT_COLUMNS = ("show_id", "type", "title", "rating", "duration", "description")


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Delete rows where ``cond`` is true; rows where it is NULL stay (SQL DELETE)."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def corrupt_rating(col: str = "rating") -> Column:
    """A rating holding a misplaced duration: it contains ``min`` ignoring case and accents."""
    return fold(F.col(col)).contains("min")


def drop_corrupt_rows(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Remove rows whose rating holds a duration; NULL ratings are kept."""
    return delete_where(df, corrupt_rating(rating_col))


def fill_blanks(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL or exactly empty values by defaults; nothing is trimmed first."""
    d = defaults or DEFAULTS
    return df.withColumns(
        {c: F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(v)).otherwise(F.col(c)) for c, v in d.items()}
    )


def cleanse(staging: DataFrame) -> DataFrame:
    """Corrupt rows dropped, then defaults filled: the rows every dimension starts from."""
    return fill_blanks(drop_corrupt_rows(staging))


def content_version_key(prefix: str = "_kv_") -> list[Column]:
    """A 128-bit hash of the folded content columns, as two numbers: rows equal in both are one content version.

    Numbers can be grouped and compared in a hash table; texts as long as descriptions would be sorted first, and spill.
    """
    folded = [part for c in CONTENT_COLUMNS for part in (fold(F.col(c)), F.col(c).isNull())]
    return [F.xxhash64(F.lit(half), *folded).alias(f"{prefix}{half}") for half in (1, 2)]


def quarantine_reasons(rows: DataFrame, limits: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Cleansed rows with ``reason``: NULL for rows kept, else why a row is rejected.

    The first reason wins.

    Reasons: ``missing`` (show_id, type, title or release_year NULL), ``type``
    (neither Movie nor TV Show), ``length`` (a value the star could not hold) and
    ``conflict`` (the show_id has several content versions among the rows still
    kept). The conflict test compares each show_id's smallest and largest
    version in one aggregation, so no group is collected in one task. The few
    show_ids in conflict are stored first, so that the rows aren't shuffled to find them.
    """
    lim = limits or STAR_LENGTH_LIMITS
    content_lim = lim["dim_content"]
    too_long = (
        (F.char_length("show_id") > content_lim["show_id"])
        | (F.char_length("type") > content_lim["type"])
        | (F.char_length("title") > content_lim["title"])
        | (F.char_length("rating") > content_lim["rating"])
        | (F.char_length("duration") > content_lim["duration"])
        | (F.char_length("director") > lim["dim_director"]["director_name"])
        | (F.char_length(clean_country("country")) > lim["dim_country"]["country_name"])
        | (F.char_length(F.trim("listed_in")) > lim["dim_category"]["category_name"])
    )
    types = [t.lower() for t in CONTENT_TYPES]
    reason = (
        F.when(
            F.col("show_id").isNull() | F.col("type").isNull() | F.col("title").isNull()
            | F.col("release_year").isNull(),
            F.lit("missing"),
        )
        .when(~fold(F.col("type")).isin(types), F.lit("type"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("length"))
    )
    tagged = rows.withColumn("_reason", reason)
    first_pass = tagged.filter(F.col("_reason").isNull())
    # Several versions exist exactly when the smallest and largest version differ:
    # one aggregation with map-side partial results, whatever the group sizes.
    # Within one show_id, half of the version key tells versions apart.
    versions = first_pass.select(fold(F.col("show_id")).alias("_k_show"), content_version_key()[0])
    conflicts = stored(versions.groupBy("_k_show").agg(F.min("_kv_1").alias("_first"), F.max("_kv_1").alias("_last"))
                       .filter(F.col("_first") != F.col("_last"))
                       .select("_k_show", F.lit("conflict").alias("_conflict")))
    keyed = tagged.withColumn("_k_show", fold(F.col("show_id")))
    marked = keyed.join(conflicts, "_k_show", "left").select(
        *rows.columns, F.coalesce(F.col("_reason"), F.col("_conflict")).alias("reason"))
    return marked


def split_quarantine(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with reason) from ``quarantine_reasons`` output."""
    kept = marked.filter(F.col("reason").isNull()).drop("reason")
    return kept, marked.filter(F.col("reason").isNotNull())


def quarantine(rows: DataFrame, limits: dict[str, dict[str, int]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split cleansed rows into (kept, rejected-with-reason); see ``quarantine_reasons``."""
    return split_quarantine(quarantine_reasons(rows, limits))
