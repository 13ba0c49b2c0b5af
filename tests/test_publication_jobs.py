"""The staging and publication jobs end to end on the edge rows."""

from reelhouse import jobs
from reelhouse.plans import warehouse as W
from tests.fixtures import EDGE_ROWS, write_catalog


def test_staging_reload_equals_export(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    staged = sorted(tuple(r) for r in jobs.staging_reload(spark, folder).collect())
    exported = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/catalog_raw.parquet").collect())
    assert staged == exported and len(staged) == len(EDGE_ROWS)


def test_snapshot_after_stop_equals_full_load(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    snapshot = {r.table_name: r.row_count for r in jobs.snapshot_publish(spark, folder).collect()}
    full = {r.table_name: r.row_count for r in W.load_report(W.published_load(spark, folder)).collect()}
    assert snapshot == full
    assert full["fact_catalog"] == 8 and full["quarantine"] == 0


def test_clustered_fact_holds_the_published_facts(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    got = jobs.clustered_fact_write(spark, folder)
    assert got.columns == ["fact_id", "show_id", "title", "director", "country", "category", "date_added", "release_year"]
    # s6 has a corrupt rating and s7 repeats s1.
    assert sorted(r.show_id for r in got.collect()) == ["s1", "s10", "s2", "s3", "s4", "s5", "s8", "s9"]


def test_preview_and_report_of_a_small_catalogue(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    assert [r.title for r in jobs.view_preview(spark, folder).collect()] == ["Alpha", "Beta", "Gamma", "Delta", "Epsilon"]
    report = {r.result_set: (r.position, r.rows) for r in jobs.analysis_report_run(spark, folder).collect()}
    assert len(report) == 14
    assert report["catalog_full_preview"] == (1, 5) and report["type_distribution"] == (3, 2)
    # Eight facts added in 2019, 2020 and 2021, one of them undated.
    assert report["additions_by_year"][1] == 3
