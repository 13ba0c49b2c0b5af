"""The warehouse load: staging to a checked, published star.

``full_load`` cleanses staging, quarantines rows the schema rejects, builds the
star, reports and purges duplicates, runs the blocking rules and publishes a new
version. ``published_star`` and ``stage_star`` build a star once per session and
input folder and hand the same tables to every analysis.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import quality
from reelhouse.operators.cleansing import (
    CONTENT_TYPES,
    DEFAULTS,
    STAR_LENGTH_LIMITS,
    cleanse,
    quarantine_reasons,
    split_quarantine,
)
from reelhouse.plans.opened import WAREHOUSE_VIEWS
from reelhouse.plans.star import STAR_TABLES, Load, Star, build_star
from reelhouse.session import dataset_root, spread, stored
from reelhouse.sources.storage import VersionedStore, publish
from reelhouse.sources.tables import read_staging, table_state

# Columns that must hold a value in each table of the star.
REQUIRED_COLUMNS = {
    "dim_content": ["show_id", "type", "title", "rating"],
    "dim_director": ["director_name"],
    "dim_country": ["country_name"],
    "dim_category": ["category_name"],
    "dim_date": ["date_id", "date_added", "year_added", "month_added", "month_name", "quarter", "weekday_name"],
    "fact_catalog": ["content_id", "release_year"],
}

# Natural and primary keys per dimension: (column, compared as text).
UNIQUE_KEYS = {
    "dim_content": [("show_id", True), ("content_id", False)],
    "dim_director": [("director_name", True), ("director_id", False)],
    "dim_country": [("country_name", True), ("country_id", False)],
    "dim_category": [("category_name", True), ("category_id", False)],
    "dim_date": [("date_added", False), ("date_id", False)],
}

FOREIGN_KEYS = {
    "content_id": "dim_content",
    "director_id": "dim_director",
    "country_id": "dim_country",
    "category_id": "dim_category",
    "date_id": "dim_date",
}

# Release years a fact may carry; a reporting rule only.
YEAR_RANGE = (1895, 2026)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.null_violations(tables, REQUIRED_COLUMNS)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [quality.key_violations(t, tables[t], c, text) for t, keys in UNIQUE_KEYS.items() for c, text in keys]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.domain_violations(tables["dim_content"], "type", CONTENT_TYPES).select(
        "first_seq", "show_id", "title", "type")


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.length_violations(tables, STAR_LENGTH_LIMITS)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["fact_catalog"]
    return quality.orphans(fact, {k: tables[d] for k, d in FOREIGN_KEYS.items()}, large=("content_id", "director_id", "country_id"))


def check_year_range(tables: dict[str, DataFrame]) -> DataFrame:
    fact = tables["fact_catalog"].join(tables["dim_content"].select("content_id", "show_id", "title"), "content_id")
    return quality.range_violations(fact, "release_year", *YEAR_RANGE).select(
        "show_id", "title", "release_year", "source_seq")


# Every rule, in report order, with whether a violation blocks publication.
RULES = (
    ("check_not_null", check_not_null, True),
    ("check_unique", check_unique, True),
    ("check_domain", check_domain, True),
    ("check_length", check_length, True),
    ("check_foreign_keys", check_foreign_keys, True),
    ("check_year_range", check_year_range, False),
)


def quality_gate(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: violations, blocking, passed — all counted in one job."""
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name, rule, blocking in RULES:
        row = rule(tables).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("rule"), F.col("violations").cast("long"), F.lit(blocking).alias("blocking"))
        counts = row if counts is None else counts.unionByName(row)
    return counts.withColumn("passed", F.col("violations") == 0)


def blocking_failures(tables: dict[str, DataFrame]) -> list[str]:
    """Names of blocking rules with violations (the Spark driver receives at most six rows)."""
    gate = quality_gate(tables).filter(F.col("blocking") & ~F.col("passed")).select("rule")
    return [r["rule"] for r in gate.collect()]


@dataclass
class FullLoad:
    """A published load: its version, the star read back, quarantine and duplicates."""

    store: VersionedStore
    version: int
    star: Star
    quarantine: DataFrame
    duplicates: DataFrame


def full_load(staging: DataFrame, store: VersionedStore, stop_after: int | None = None, source: str | None = None) -> FullLoad:
    """Load staging into a checked star and publish it as a new version, with the views that analysts use.

    ``source`` identifies the staged export; ``loaded_version`` finds the load by it.

    Staging itself is never changed. The duplicate report is produced before the
    purge and published with the star; the blocking rules run on the written
    tables before the manifest is committed.
    """
    marked = stored(quarantine_reasons(cleanse(spread(staging))))
    kept, rejected = split_quarantine(marked)
    run = store.new_run_dir()
    load: Load = build_star(kept, materialise_rows=False, content_path=f"{run}/dim_content")
    tables = dict(load.star.tables())
    tables["quarantine"] = rejected
    tables["duplicate_report"] = load.duplicates

    def checks(read_back: dict[str, DataFrame]) -> list[str]:
        return blocking_failures({t: read_back[t] for t in STAR_TABLES})

    version = publish(store, tables, checks=checks, stop_after=stop_after,
                      meta={"job": "warehouse_full_load", "source": source}, views=WAREHOUSE_VIEWS, run=run, in_place=("dim_content",))
    return open_load(store, version)


def open_load(store: VersionedStore, version: int | None = None) -> FullLoad:
    v = version if version is not None else store.versions()[-1]
    star = Star(**{t: store.read(t, v) for t in STAR_TABLES})
    tables = store.manifest(v)["tables"]
    extra = {t: store.read(t, v) if t in tables else None for t in ("quarantine", "duplicate_report")}
    return FullLoad(store, v, star, extra["quarantine"], extra["duplicate_report"])


_LOADS: dict[tuple[str, str], FullLoad] = {}
_STAGE: dict[tuple[str, str], Load] = {}


def star_store(spark: SparkSession, data_dir: str) -> VersionedStore:
    return VersionedStore(spark, dataset_root(spark, data_dir, "star"))


def load_source(spark: SparkSession, data_dir: str) -> str:
    """Identifies the state of ``catalog_raw`` together with the rules it is loaded by."""
    rules = json.dumps([DEFAULTS, CONTENT_TYPES, STAR_LENGTH_LIMITS], sort_keys=True)
    return f"{table_state(spark, data_dir, 'catalog_raw')}-{hashlib.sha1(rules.encode()).hexdigest()[:10]}"


def loaded_version(store: VersionedStore, source: str) -> int | None:
    """The newest version that a full load of ``source`` published, whatever was removed or merged since."""
    for version in reversed(store.versions()):
        meta = store.manifest(version)["meta"]
        if meta.get("job") == "warehouse_full_load" and meta.get("source") == source:
            return version
    return None


def published_load(spark: SparkSession, data_dir: str, reload: bool = False) -> FullLoad:
    """The load of ``catalog_raw`` in ``data_dir``.

    A session that finds it published opens it; only where it isn't, where the export has changed since, or with
    ``reload``, is it loaded, once per session.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LOADS:
        store, source = star_store(spark, data_dir), load_source(spark, data_dir)
        version = None if reload else loaded_version(store, source)
        _LOADS[key] = (full_load(read_staging(spark, data_dir), store, source=source) if version is None
                       else open_load(store, version))
    return _LOADS[key]


def published_star(spark: SparkSession, data_dir: str) -> Star:
    return published_load(spark, data_dir).star


def stage_star(spark: SparkSession, data_dir: str) -> Load:
    """The star of all cleansed staged rows, with no quarantine (for the rule reports)."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _STAGE:
        _STAGE[key] = build_star(cleanse(spread(read_staging(spark, data_dir))))
    return _STAGE[key]


def load_report(load: FullLoad) -> DataFrame:
    """Row count of every published table and the quarantine, from the written files."""
    frames = None
    for name in STAR_TABLES + ("quarantine",):
        df = load.store.read(name, load.version)
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        frames = row if frames is None else frames.unionByName(row)
    return frames
