"""Catalogue jobs as functions of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``catalog_raw``, ``export_lines``, ``catalog_updates``, ``removals``). Outputs
that jobs write go under the session's warehouse folder
(``spark.sql.warehouse.dir``). Analyses share one published star per session
and input folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.classify import register_functions
from reelhouse.functions.text import fold, parse_added_date
from reelhouse.operators import cleansing
from reelhouse.operators.keys import insert_if_absent
from reelhouse.operators.multivalue import token_bridge
from reelhouse.plans import analyses as A
from reelhouse.plans import removals as R
from reelhouse.plans import token_analyses as T
from reelhouse.plans import warehouse as W
from reelhouse.plans.changes import compare_stars, current_states
from reelhouse.plans.history import apply_states, batch_states, export_states
from reelhouse.plans.incremental import reload_star
from reelhouse.plans.opened import WAREHOUSE_VIEWS, describe_tables, open_warehouse, relation_sizes
from reelhouse.plans.profile import profile_batches
from reelhouse.plans.staged_files import correct_files, record_outcomes, stage_new_files
from reelhouse.plans.star import FACT_VIEW_COLUMNS, STAR_TABLES, resolve_fact
from reelhouse.plans.storage_layout import write_clustered_fact, write_fact_lookup
from reelhouse.session import dataset_root
from reelhouse.sources import tables as S
from reelhouse.sources.storage import append_by_name, init_warehouse, stage


def _star(spark: SparkSession, data_dir: str):
    return W.published_star(spark, data_dir)


# -- analyses over the published star -------------------------------------------------

def catalog_full(spark, data_dir):
    return A.catalog_full(_star(spark, data_dir))


def country_summary(spark, data_dir):
    return A.country_summary(_star(spark, data_dir))


def type_distribution(spark, data_dir):
    return A.type_distribution(_star(spark, data_dir))


def top_countries(spark, data_dir):
    return A.top_countries(_star(spark, data_dir))


def coproduction_split(spark, data_dir):
    return A.coproduction_split(_star(spark, data_dir))


def additions_by_year(spark, data_dir):
    return A.additions_by_year(_star(spark, data_dir))


def additions_by_year_type(spark, data_dir):
    return A.additions_by_year_type(_star(spark, data_dir))


def monthly_seasonality(spark, data_dir):
    return A.monthly_seasonality(_star(spark, data_dir))


def monthly_seasonality_by_year(spark, data_dir):
    return A.monthly_seasonality_by_year(_star(spark, data_dir))


def top_directors(spark, data_dir):
    return A.top_directors(_star(spark, data_dir))


def top_categories(spark, data_dir):
    return A.top_categories(_star(spark, data_dir))


def avg_runtime_by_year(spark, data_dir):
    return A.avg_runtime_by_year(_star(spark, data_dir))


def rating_breakdown(spark, data_dir):
    return A.rating_breakdown(_star(spark, data_dir))


def market_format_mix(spark, data_dir):
    return A.market_format_mix(_star(spark, data_dir))


def duration_segments(spark, data_dir):
    return A.duration_segments(_star(spark, data_dir))


def top_genres_by_country(spark, data_dir):
    return A.top_genres_by_country(_star(spark, data_dir))


def view_preview(spark, data_dir):
    return A.view_preview(_star(spark, data_dir))


def release_to_addition_lag(spark, data_dir):
    return A.release_to_addition_lag(_star(spark, data_dir))


def approx_runtime_percentiles(spark, data_dir):
    return A.approx_runtime_percentiles(_star(spark, data_dir))


def member_bridge_substring(spark, data_dir):
    """Country cells paired with each single member country they contain."""
    star = _star(spark, data_dir)
    dim = star.dim_country
    members = dim.filter(~F.col("country_name").contains(","))
    pairs = A.dimension_bridge(star, "dim_country", "country_id", "country_name")
    cells = dim.select(F.col("country_id").alias("_cell"), F.col("country_name").alias("cell"))
    names = members.select(F.col("country_id").alias("_member"), F.col("country_name").alias("member"))
    return pairs.join(cells, "_cell").join(names, "_member").select("cell", "member")


def member_bridge_token(spark, data_dir):
    """Country cells split into their listed values."""
    dim = _star(spark, data_dir).dim_country
    tokens = token_bridge(dim, "country_id", "country_name")
    return tokens.join(dim, "country_id").select(F.col("country_name").alias("cell"), "token")


def country_summary_token(spark, data_dir):
    return T.country_summary_token(_star(spark, data_dir))


def top_directors_token(spark, data_dir):
    return T.top_directors_token(_star(spark, data_dir))


def top_categories_token(spark, data_dir):
    return T.top_categories_token(_star(spark, data_dir))


def top_genres_by_country_token(spark, data_dir):
    return T.top_genres_by_country_token(_star(spark, data_dir))


def market_format_mix_token(spark, data_dir):
    return T.market_format_mix_token(_star(spark, data_dir))


def country_genre_matrix(spark, data_dir):
    return T.country_genre_matrix(_star(spark, data_dir))


def runtime_by_country(spark, data_dir):
    return T.runtime_by_country(_star(spark, data_dir))


def rating_by_country(spark, data_dir):
    return T.rating_by_country(_star(spark, data_dir))


def genre_trend_by_year(spark, data_dir):
    return T.genre_trend_by_year(_star(spark, data_dir))


def country_growth_by_year(spark, data_dir):
    return T.country_growth_by_year(_star(spark, data_dir))


def director_genre_profile(spark, data_dir):
    return T.director_genre_profile(_star(spark, data_dir))


def coproduction_partners(spark, data_dir):
    return T.coproduction_partners(_star(spark, data_dir))


def audience_groups(spark, data_dir):
    return A.audience_groups(_star(spark, data_dir))


def additions_by_quarter_weekday(spark, data_dir):
    return A.additions_by_quarter_weekday(_star(spark, data_dir))


# -- staging, cleansing and the stage star ---------------------------------------------

def classify_duration(spark, data_dir):
    """Segment of every distinct (type, duration) pair; also callable as SQL."""
    register_functions(spark)
    return A.duration_classes(S.read_staging(spark, data_dir))


def drop_corrupt_rows(spark, data_dir):
    return cleansing.drop_corrupt_rows(S.read_staging(spark, data_dir))


def fill_blank_defaults(spark, data_dir):
    return cleansing.cleanse(S.read_staging(spark, data_dir))


def unparsed_dates_report(spark, data_dir):
    rows = cleansing.cleanse(S.read_staging(spark, data_dir))
    present = F.col("date_added").isNotNull() & (F.trim("date_added") != "")
    return rows.filter(present & parse_added_date("date_added").isNull()).select(
        "source_seq", "show_id", "date_added")


def _stage(spark, data_dir):
    return W.stage_star(spark, data_dir)


def dim_content(spark, data_dir):
    return _stage(spark, data_dir).star.dim_content


def dim_director(spark, data_dir):
    return _stage(spark, data_dir).star.dim_director.select("director_id", "director_name")


def dim_country(spark, data_dir):
    return _stage(spark, data_dir).star.dim_country.select("country_id", "country_name")


def dim_category(spark, data_dir):
    return _stage(spark, data_dir).star.dim_category.select("category_id", "category_name")


def dim_date(spark, data_dir):
    return _stage(spark, data_dir).star.dim_date.drop("first_seq")


def surrogate_key_assignment(spark, data_dir):
    return _stage(spark, data_dir).star.dim_director.select("director_name", "director_id", "first_seq")


def fact_catalog(spark, data_dir):
    load = _stage(spark, data_dir)
    return resolve_fact(load.fact_before_purge, load.star).select(*FACT_VIEW_COLUMNS)


def fact_catalog_clean_lookup(spark, data_dir):
    from reelhouse.plans.star import build_fact

    load = _stage(spark, data_dir)
    s = load.star
    rows = cleansing.cleanse(S.read_staging(spark, data_dir))
    fact = build_fact(rows, s.dim_content, s.dim_director, s.dim_country, s.dim_category, s.dim_date,
                      clean_lookup=True)
    return resolve_fact(fact, s).select(*FACT_VIEW_COLUMNS)


def duplicate_report(spark, data_dir):
    return _stage(spark, data_dir).duplicates.select("fact_id", "show_id", "title", "release_year", "row_num")


def duplicate_purge(spark, data_dir):
    load = _stage(spark, data_dir)
    return resolve_fact(load.star.fact_catalog, load.star).select(*FACT_VIEW_COLUMNS)


def approx_member_counts(spark, data_dir, rsd: float = 0.01):
    """Approximate distinct listed directors, countries and genres in one scan.

    Every row's three cells are split into folded tokens, tagged with their
    dimension and exploded once; HyperLogLog++ sketches (``rsd`` relative
    standard deviation) are merged map-side per dimension.
    """
    rows = cleansing.cleanse(S.read_staging(spark, data_dir))

    def tokens(col: str, dim: str):
        pieces = F.transform(F.split(F.col(col), ","), lambda p: F.trim(p))
        kept = F.filter(pieces, lambda p: p != "")
        return F.transform(kept, lambda p: F.struct(F.lit(dim).alias("dimension"), p.alias("token")))

    tagged = rows.select(F.explode(F.concat(
        F.coalesce(tokens("director", "director"), F.array()),
        F.coalesce(tokens("country", "country"), F.array()),
        F.coalesce(tokens("listed_in", "category"), F.array()),
    )).alias("t")).select("t.dimension", fold(F.col("t.token")).alias("key"))
    return tagged.groupBy("dimension").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_members"))


# -- integrity rules over the stage star -----------------------------------------------

def _stage_tables(spark, data_dir):
    return _stage(spark, data_dir).star.tables()


def check_not_null(spark, data_dir):
    return W.check_not_null(_stage_tables(spark, data_dir))


def check_unique(spark, data_dir):
    return W.check_unique(_stage_tables(spark, data_dir))


def check_domain(spark, data_dir):
    return W.check_domain(_stage_tables(spark, data_dir))


def check_length(spark, data_dir):
    return W.check_length(_stage_tables(spark, data_dir))


def check_year_range(spark, data_dir):
    return W.check_year_range(_stage_tables(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    """Orphaned fact keys after removals delete members from the dimensions only."""
    star = _stage(spark, data_dir).star
    trimmed = R.delete_members_from_dimensions(star, S.read_removals(spark, data_dir))
    return W.check_foreign_keys(trimmed.tables())


def quality_gate_summary(spark, data_dir):
    return W.quality_gate(_stage_tables(spark, data_dir))


# -- loads, publication and removals ----------------------------------------------------

def warehouse_full_load(spark, data_dir):
    return W.load_report(W.published_load(spark, data_dir, reload=True))


def warehouse_reopen(spark, data_dir):
    """The relations of the published warehouse with their sizes, opened in a new session from its location."""
    load = W.published_load(spark, data_dir)
    opened = open_warehouse(spark.newSession(), load.store.root, load.version)
    return relation_sizes(opened, {**dict.fromkeys((*STAR_TABLES, "quarantine"), "table"), **dict.fromkeys(WAREHOUSE_VIEWS, "view")})


def warehouse_init(spark, data_dir):
    """Empty the star of a warehouse that holds a staged export too; describes every table afterwards."""
    load, store = W.published_load(spark, data_dir), _fresh_store(spark, data_dir, "warehouse_init")
    stage(store, S.read_staging(spark, data_dir), table="catalog_raw")
    staged, star = store.manifest(), load.store.manifest(load.version)
    store.commit({**star["tables"], **staged["tables"]}, {"job": "warehouse_full_load"}, {**star["schemas"], **staged["schemas"]},
                 star["views"], staged["high_water"])
    init_warehouse(store, S.STAR_SCHEMAS, keep=("catalog_raw",))
    lineage = ("first_seq", "source_seq")
    return describe_tables(store, {t: [c for c in store.schema(t).names if c not in lineage] for t in ("catalog_raw", *S.STAR_SCHEMAS)})


def append_updates(spark, data_dir):
    """Staging after the rows of all later export batches were appended to the base export by column name."""
    store = _fresh_store(spark, data_dir, "appended_staging")
    stage(store, S.read_staging(spark, data_dir))
    append_by_name(store, S.read_table(spark, data_dir, "catalog_updates"), ["received_at"])
    return store.read("staging")


def delete_cascade(spark, data_dir):
    load = W.published_load(spark, data_dir)
    result = R.apply_requests(load.star, S.read_removals(spark, data_dir), content=True, members=False)
    R.publish_star(load.store, result.star, {"job": "delete_cascade", "from_version": load.version})
    return result.content_report


def delete_set_null(spark, data_dir):
    load = W.published_load(spark, data_dir)
    result = R.apply_requests(load.star, S.read_removals(spark, data_dir), content=False, members=True)
    R.publish_star(load.store, result.star, {"job": "delete_set_null", "from_version": load.version})
    return result.member_report


def apply_removals(spark, data_dir):
    load = W.published_load(spark, data_dir)
    result = R.apply_requests(load.star, S.read_removals(spark, data_dir))
    version = R.publish_star(load.store, result.star, {"job": "apply_removals", "from_version": load.version})
    published = W.open_load(load.store, version).star
    return R.size_report(load.star, published, result.cleared_facts)


def removal_preview(spark, data_dir):
    """The published titles that each removal request would touch, for review; nothing is deleted."""
    star = _star(spark, data_dir)
    keys = {"content": "content_id", **{name: key for name, (_, key, _) in R.MEMBER_DIMENSIONS.items()}}
    path = f"{dataset_root(spark, data_dir, 'fact_lookup')}/{uuid.uuid4().hex[:12]}"
    lookup = write_fact_lookup(star.fact_catalog, keys, path, columns=("content_id", "release_year"))
    return R.preview_requests(star, lookup, S.read_removals(spark, data_dir))


def removal_request_dedup(spark, data_dir):
    return R.dedupe_requests(S.read_removals(spark, data_dir))


def _fresh_store(spark, data_dir, job: str):
    """A store of its own for one run of a job (each run gets a new folder)."""
    from reelhouse.sources.storage import VersionedStore

    return VersionedStore(spark, f"{dataset_root(spark, data_dir, job)}/{uuid.uuid4().hex[:12]}")


def staging_reload(spark, data_dir, mode: str = "overwrite"):
    """Stage catalog_raw twice (with a stopped run between) and return staging.

    Overwrite replaces what staging holds, so the result equals the export as a
    multiset however often it runs; append adds the export instead.
    """
    from reelhouse.sources.storage import RunStopped, VersionedStore, stage

    store = VersionedStore(spark, dataset_root(spark, data_dir, "staging"))
    export = S.read_staging(spark, data_dir)
    stage(store, export, mode)
    try:
        stage(store, export, mode, stop_midway=True)
    except RunStopped:
        pass
    stage(store, export, mode)
    return store.read("staging")


def snapshot_publish(spark, data_dir):
    """Publish the load into a fresh store after a stopped first attempt.

    The stopped run leaves no current version; the rerun publishes a complete
    one. Returns the row counts of the current version.
    """
    from reelhouse.sources.storage import RunStopped

    store = _fresh_store(spark, data_dir, "snapshot_publish")
    staging = S.read_staging(spark, data_dir)
    try:
        W.full_load(staging, store, stop_after=3)
    except RunStopped:
        pass
    if store.versions():
        raise RuntimeError("a stopped publish must not become current")
    load = W.full_load(staging, store)
    return W.load_report(W.open_load(store, load.version))


def clustered_fact_write(spark, data_dir, rows_per_file: int = 1_000_000):
    """Write the published fact sorted by release year then content id, read it back.

    Range partitioning on (release_year, content_id) gives each file a narrow
    release-year range, and Parquet min/max statistics let a year filter skip
    files and row groups.
    """
    load = W.published_load(spark, data_dir)
    path = f"{dataset_root(spark, data_dir, 'clustered_fact')}/{uuid.uuid4().hex[:12]}"
    written = write_clustered_fact(load.star.fact_catalog, path, rows_per_file)
    resolved = resolve_fact(written, load.star)
    return resolved.select("fact_id", "show_id", "title", "director", "country", "category", "date_added",
                           "release_year")


def _ingest_export(spark, data_dir):
    from reelhouse.sources.csv_export import parse_export
    from reelhouse.sources.storage import VersionedStore, publish

    parsed = parse_export(S.read_table(spark, data_dir, "export_lines"))
    store = VersionedStore(spark, dataset_root(spark, data_dir, "csv_staging"))
    version = publish(store, {"staging": parsed.staged, "bad_records": parsed.bad_records},
                      meta={"job": "catalog_csv_ingest"})
    return store, version


def catalog_csv_ingest(spark, data_dir):
    store, version = _ingest_export(spark, data_dir)
    return store.read("staging", version)


def csv_bad_records(spark, data_dir):
    store, version = _ingest_export(spark, data_dir)
    return store.read("bad_records", version)


def catalog_csv_ingest_incremental(spark, data_dir):
    """Staging after the base export files and then the files of later deliveries, each file read once."""
    store = _fresh_store(spark, data_dir, "staged_files")
    stage_new_files(store, S.read_table(spark, data_dir, "export_lines"))
    stage_new_files(store, S.read_table(spark, data_dir, "export_deliveries"))
    return store.read("staging")


def export_load_audit(spark, data_dir):
    """Load all export files into a star of their own and account for every record of each file."""
    store = _fresh_store(spark, data_dir, "audited_files")
    stage_new_files(store, S.read_table(spark, data_dir, "export_lines"))
    staged = store.read("staging")
    load = W.full_load(staged, _fresh_store(spark, data_dir, "audited_star"))
    return record_outcomes(staged, store.read("bad_records"), load)


def corrected_staging(spark, data_dir):
    """Staging after every file that was delivered again has corrected the records it holds."""
    store = _fresh_store(spark, data_dir, "corrected_files")
    correct_files(store, S.read_table(spark, data_dir, "export_lines"))
    correct_files(store, S.read_table(spark, data_dir, "export_deliveries"))
    return store.read("staging").select("delivery_id", "file_name", "line_no", *S.CATALOG_COLUMNS)


def export_batch_profile(spark, data_dir):
    """The base export (batch 0) and each later batch, profiled column by column."""
    base = S.read_staging(spark, data_dir).select(F.lit(0).cast("long").alias("batch_id"), *S.CATALOG_COLUMNS)
    return profile_batches(base.unionByName(S.read_updates(spark, data_dir).select(*base.columns)), F.col("batch_id"))


def content_history(spark, data_dir):
    """Every state each title had, with the batches between which it was valid."""
    store = _fresh_store(spark, data_dir, "content_history")
    apply_states(store, export_states(S.read_staging(spark, data_dir)))
    apply_states(store, batch_states(S.read_updates(spark, data_dir)))
    return store.read("content_history")


def published_changes(spark, data_dir):
    """What the later batches change in the published catalogue: titles added and removed, and every changed value."""
    load, staging = W.published_load(spark, data_dir), S.read_staging(spark, data_dir)
    states = current_states(content_history(spark, data_dir), staging)
    version = reload_star(states, load, {"job": "published_changes", "from_version": load.version})
    return compare_stars(load.star, W.open_load(load.store, version).star)


def update_repeat_report(spark, data_dir):
    """Export rows sent more than once (equal in all 14 columns), with their copies."""
    updates = S.read_updates(spark, data_dir)
    counted = updates.groupBy(*S.UPDATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select("batch_id", "show_id", "exported_at", "received_at",
                                                       F.col("copies").cast("long"))


def dimension_insert_if_absent(spark, data_dir):
    """Directors of the export batches added to the director dimension if new."""
    existing = _stage(spark, data_dir).star.dim_director
    updates = cleansing.fill_blanks(cleansing.drop_corrupt_rows(S.read_updates(spark, data_dir)))
    candidates = updates.select(F.col("director").alias("director_name"), "batch_id", "exported_at", "received_at")
    merged = insert_if_absent(existing.select("director_id", "director_name"), "director_id", "director_name",
                              candidates, ["batch_id", "exported_at", "received_at"])
    return merged.select("director_name", "director_id", "is_new")


def analysis_report_run(spark, data_dir):
    """Run every analysis on the published star and store each result set."""
    from reelhouse.plans.report_run import run_report

    return run_report(_star(spark, data_dir), _fresh_store(spark, data_dir, "analysis_report"))


def incremental_batch_merge(spark, data_dir):
    """Newest state per title from base export and batches, reloaded into the star."""
    from reelhouse.plans.incremental import merge_and_reload

    load = W.published_load(spark, data_dir)
    merged = merge_and_reload(S.read_staging(spark, data_dir), S.read_updates(spark, data_dir), load,
                              dataset_root(spark, data_dir, "merged_staging"))
    return merged
