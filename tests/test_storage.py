"""Versioned storage: manifests committed last, stopped runs invisible, nothing overwritten."""

import pytest

from reelhouse.sources.storage import PublishRejected, RunStopped, VersionedStore, publish, stage


def test_stage_overwrite_append_and_stopped_run(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/staging")
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    stage(store, a, "overwrite")
    stage(store, a, "overwrite")
    assert sorted(r.x for r in store.read("staging").collect()) == [1, 1, 2]
    with pytest.raises(RunStopped):
        stage(store, b, "overwrite", stop_midway=True)
    assert sorted(r.x for r in store.read("staging").collect()) == [1, 1, 2]
    stage(store, b, "append")
    assert sorted(r.x for r in store.read("staging").collect()) == [1, 1, 2, 3]
    first = store.versions()[0]
    assert sorted(r.x for r in store.read("staging", first).collect()) == [1, 1, 2]


def test_publish_all_or_nothing(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/star")
    tables = {"t1": spark.createDataFrame([(1,)], "x int"), "t2": spark.createDataFrame([(2,)], "y int")}
    with pytest.raises(RunStopped):
        publish(store, tables, stop_after=1)
    assert store.versions() == []
    with pytest.raises(PublishRejected):
        publish(store, tables, checks=lambda read_back: ["check_unique"])
    assert store.versions() == []
    v = publish(store, tables, checks=lambda read_back: [])
    assert store.versions() == [v]
    assert store.read("t2").collect()[0].y == 2
