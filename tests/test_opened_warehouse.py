"""A published warehouse opened, emptied and appended to, without loading it again."""

import pytest

from reelhouse import jobs
from reelhouse.plans import warehouse as W
from reelhouse.plans.opened import WAREHOUSE_VIEWS, open_warehouse
from reelhouse.sources import tables as S
from reelhouse.sources.storage import RunStopped, VersionedStore, append_by_name, init_warehouse, stage
from tests.fixtures import EDGE_ROWS, write_catalog


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_new_session_needs_only_the_location(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    load = W.published_load(spark, folder)
    before = load.store.versions()
    with pytest.raises(RunStopped):
        W.full_load(S.read_staging(spark, folder), load.store, stop_after=4)
    session = spark.newSession()
    opened = open_warehouse(session, load.store.root)
    assert set(WAREHOUSE_VIEWS) < set(opened) and load.store.versions() == before
    assert rows(session.table("catalog_full")) == rows(jobs.catalog_full(spark, folder))
    # By hand: Ram, Spain and India recur inside longer cells, Niger inside Nigeria.
    assert [tuple(r) for r in session.table("country_summary").collect()] == [
        ("Spain", 3, 3, 0), ("India", 2, 2, 0), ("Niger", 2, 0, 2), ("Nigeria", 1, 0, 1)]
    assert rows(session.table("country_summary")) == rows(jobs.country_summary(spark, folder))
    assert rows(jobs.warehouse_reopen(spark, folder)) == rows(jobs.warehouse_reopen(spark, folder))
    with pytest.raises(FileNotFoundError):
        open_warehouse(session, str(tmp_path / "nothing"))


def test_analyses_reopen_what_is_published(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    load = W.published_load(spark, folder)
    W._LOADS.clear()  # as in a session that starts later
    again = W.published_load(spark, folder)
    assert again.version == load.version and again.store.versions() == load.store.versions()
    W._LOADS.clear()
    assert W.published_load(spark, folder, reload=True).version > load.version
    assert W.loaded_version(load.store, "another export") is None


def test_init_empties_the_star_and_keeps_staging(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path))
    described = jobs.warehouse_init(spark, folder).collect()
    assert {r.table_rows for r in described if r.table_name == "catalog_raw"} == {len(EDGE_ROWS)}
    assert {r.table_rows for r in described if r.table_name != "catalog_raw"} == {0}
    required = {}
    for r in described:
        if r.required:
            required.setdefault(r.table_name, set()).add(r.column_name)
    firsts = {t: {ddl.split()[0]} for t, ddl in S.STAR_SCHEMAS.items()}
    assert required == {t: firsts[t] | set(W.REQUIRED_COLUMNS[t]) for t in firsts}
    assert {(r.column_name, r.data_type) for r in described if r.table_name == "dim_date"} == {
        ("date_id", "long"), ("date_added", "date"), ("year_added", "int"), ("month_added", "int"),
        ("month_name", "string"), ("quarter", "int"), ("weekday_name", "string")}

    store = VersionedStore(spark, str(tmp_path / "store"))
    stage(store, S.read_staging(spark, folder))
    for _ in range(2):
        init_warehouse(store, S.STAR_SCHEMAS, keep=("staging",))
        assert store.read("staging").count() == len(EDGE_ROWS) and store.read("dim_date").count() == 0
    assert store.manifest()["high_water"] == {"staging": 10}


def test_append_goes_by_name_and_numbers_on(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    stage(store, spark.createDataFrame([("s1", "A", 7), ("s1", "A", 7)], "show_id string, title string, source_seq long"))
    later = spark.createDataFrame([("T3", 30, "x", "s3"), ("T2", 20, "x", "s1"), (None, 40, "x", "s4")],
                                  "TITLE string, at int, extra string, show_id string").repartition(3)
    with pytest.raises(RunStopped):
        append_by_name(store, later, ["at"], stop_midway=True)
    append_by_name(store, later, ["at"])
    assert rows(store.read("staging")) == rows(spark.createDataFrame(
        [("s1", "A", 7), ("s1", "A", 7), ("s1", "T2", 8), ("s3", "T3", 9), ("s4", None, 10)], store.read("staging").schema))
    append_by_name(store, spark.createDataFrame([("s5", 1)], "show_id string, at int"), ["at"])
    assert store.read("staging").filter("show_id = 's5'").first().source_seq == 11

    init_warehouse(store, {"members": "member_id bigint NOT NULL, name string NOT NULL"})
    with pytest.raises(ValueError, match="name"):
        append_by_name(store, spark.createDataFrame([(1,)], "other int"), ["other"], table="members", sequence="member_id")


def test_a_wrong_value_stops_the_append(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    stage(store, spark.createDataFrame([(2019, 0)], "release_year int, source_seq long"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        append_by_name(store, spark.createDataFrame([("soon",)], "release_year string"), ["release_year"])
    assert store.read("staging").count() == 1
