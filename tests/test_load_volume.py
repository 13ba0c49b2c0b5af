"""What a load shuffles and stores: numbers where texts aren't needed, and compressed tables."""

import pytest

from reelhouse.operators.cleansing import CONTENT_COLUMNS, content_version_key
from reelhouse.plans.star import build_member_dimensions


def test_content_versions_are_told_apart_by_two_numbers(spark):
    rows = [("s1", "Movie", "Élan", "PG", None, "A"), ("S1", "MOVIE", "elan", "pg", None, "a"),
            ("s1", "Movie", "Élan", "PG", "A", None), ("s1", "Movie", "Élan", None, "PG", "A")]
    keys = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CONTENT_COLUMNS)).select(*content_version_key())
    assert [kind for _, kind in keys.dtypes] == ["bigint", "bigint"]
    same, again, moved, other = map(tuple, keys.collect())
    assert same == again and len({same, moved, other}) == 3


def test_a_member_is_spelled_as_on_its_earliest_row(spark):
    rows = [("Ram", "Ardu", "Dramas", None, i) for i in range(300)] + [("RAM", "Ardü", "Dramas", None, -1)]
    staged = spark.createDataFrame(rows, "director string, country string, listed_in string, date_added string, source_seq long")
    members = build_member_dimensions(staged)
    assert [tuple(r) for r in members["dim_director"].collect()] == [(1, "RAM", -1)]
    assert [tuple(r) for r in members["dim_country"].collect()] == [(1, "Ardü", -1)]


def _staged(spark):
    from reelhouse.sources.tables import STAGING_SCHEMA
    from tests.fixtures import staging_rows

    return spark.createDataFrame(staging_rows(), STAGING_SCHEMA)


def test_facts_pass_the_load_without_texts(spark, monkeypatch):
    from reelhouse.operators.cleansing import cleanse
    from reelhouse.plans import star

    numbered = []
    with_dense_id = star.with_dense_id
    monkeypatch.setattr(star, "with_dense_id", lambda df, name, order: numbered.append((name, df)) or with_dense_id(df, name, order))
    load = star.build_star(cleanse(_staged(spark)))
    facts = dict(numbered)["fact_id"]
    assert not [c for c, kind in facts.dtypes if kind == "string"]
    assert [(r.show_id, r.title, r.row_num) for r in load.duplicates.collect()] == [("s7", "ALPHA", 2)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", ["_k_dir", "_k_cty"])
def test_names_that_grow_with_the_catalogue_are_not_broadcast_to_facts(spark, monkeypatch, key):
    from reelhouse.operators.cleansing import cleanse
    from reelhouse.plans import star

    numbered = []
    with_dense_id = star.with_dense_id
    monkeypatch.setattr(star, "with_dense_id", lambda df, name, order: numbered.append((name, df)) or with_dense_id(df, name, order))
    star.build_star(cleanse(_staged(spark)))
    joins = [line for line in _plan(dict(numbered)["fact_id"]).splitlines() if "Join" in line and f"[{key}#" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_the_check_of_member_keys_broadcasts_only_small_dimensions(spark, scratch_dir):
    from reelhouse.plans.warehouse import FOREIGN_KEYS, check_foreign_keys

    tables = {}
    spark.createDataFrame([(1,) * 5], ", ".join(f"{k} long" for k in FOREIGN_KEYS)).write.parquet(f"{scratch_dir}/keys")
    for name in ("fact_catalog", *FOREIGN_KEYS.values()):
        tables[name] = spark.read.parquet(f"{scratch_dir}/keys")
    joins = [line for line in _plan(check_foreign_keys(tables)).splitlines() if "LeftAnti" in line]
    merged = {key for key in FOREIGN_KEYS for line in joins if "SortMergeJoin" in line and f"[{key}#" in line}
    assert merged == {"content_id", "director_id", "country_id"}


def test_resolved_facts_shuffle_no_titles_for_other_names(spark, monkeypatch):
    from reelhouse.operators.cleansing import cleanse
    from reelhouse.plans import star

    load = star.build_star(cleanse(_staged(spark)))
    resolved = star.resolve_fact(load.fact_before_purge, load.star)
    joins = [line.split("Join", 1)[1] for line in resolved._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "Join LeftOuter" in line]
    inner = [next(k for k in ("content", "director", "country", "category", "date") if f"{k}_id#" in j) for j in reversed(joins)]
    assert inner.index("country") < inner.index("director") < inner.index("content")
    found = {r.source_seq: (r.show_id, r.title, r.director, r.country) for r in resolved.collect()}
    assert found[2] == ("s2", "Beta", "Ramón Gil", "Spain, India") and len(found) == 9


def test_titles_that_share_only_a_hash_are_no_duplicates(spark, monkeypatch):
    from pyspark.sql import functions as F

    from reelhouse.plans import star

    monkeypatch.setattr(star, "title_hash", lambda: F.lit(1).cast("long").alias(star.TITLE_HASH))
    content = spark.createDataFrame([(1, "s1", "One"), (2, "s2", "Two"), (3, "s3", "ONE"), (4, "s4", None), (5, "s5", None)],
                                    "content_id long, show_id string, title string")
    fact = spark.createDataFrame([(i, i, None, None, None, None, 2020, i, i) for i in range(1, 6)],
                                 "fact_id long, content_id long, director_id long, country_id long, category_id long, "
                                 "date_id long, release_year int, source_seq long, first_seq long")
    found = star.find_duplicates(fact, content).collect()
    assert sorted((r.fact_id, r.show_id, r.row_num) for r in found) == [(3, "s3", 2), (5, "s5", 2)]


def test_each_member_dimension_is_a_table_of_its_own(spark):
    members = build_member_dimensions(_staged(spark))
    files = [set(table.inputFiles()) for table in members.values()]
    assert all(files) and len(set.union(*files)) == sum(map(len, files))


def test_a_load_writes_its_content_once(spark, scratch_dir, monkeypatch):
    from reelhouse.plans.warehouse import full_load
    from reelhouse.sources import storage

    copied = []
    write_table = storage.write_table
    monkeypatch.setattr(storage, "write_table", lambda df, path: copied.append(path.rsplit("/", 1)[1]) or write_table(df, path))
    load = full_load(_staged(spark), storage.VersionedStore(spark, scratch_dir))
    assert "fact_catalog" in copied and "dim_content" not in copied
    assert load.star.dim_content.count() == 9 and load.store.table_paths("dim_content")[0].startswith(scratch_dir)


def test_repeats_are_found_without_shuffling_all_facts(spark, monkeypatch):
    from reelhouse.operators.cleansing import cleanse
    from reelhouse.plans import star

    load = star.build_star(cleanse(_staged(spark)))
    kept = []
    monkeypatch.setattr(star, "stored", lambda df, path=None, keep=star.stored: kept.append(df) or keep(df, path))
    found = star.find_duplicates(load.fact_before_purge, load.star.dim_content)
    assert [(r.show_id, r.title, r.row_num) for r in found.collect()] == [("s7", "ALPHA", 2)]
    shared, similar = kept
    plan = similar._jdf.queryExecution().executedPlan().toString()
    assert shared.columns == [star.TITLE_HASH, "director_id", "release_year"] and similar.count() == 2
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan


def test_content_is_numbered_by_half_of_its_hash(spark, monkeypatch):
    from reelhouse.plans import star

    numbered = []
    with_dense_id = star.with_dense_id
    monkeypatch.setattr(star, "with_dense_id", lambda df, name, order: numbered.append(df.columns) or with_dense_id(df, name, order))
    content = star.build_content(_staged(spark))
    assert numbered == [["first_seq", "_kv_1"]]
    assert sorted(r.content_id for r in content.collect()) == list(range(1, content.count() + 1))


def test_stored_and_published_tables_are_packed_tightly(spark, scratch_dir):
    from reelhouse.session import stored
    from reelhouse.sources.storage import write_table

    for i, write in enumerate((stored, write_table)):
        write(_staged(spark), f"{scratch_dir}/packed-{i}")
        files = spark.read.parquet(f"{scratch_dir}/packed-{i}").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)
