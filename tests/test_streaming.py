"""Streaming jobs over landing files: restarts resume without loss or doubles."""

import datetime as dt

from reelhouse.sources.tables import UPDATE_SCHEMA
from reelhouse.streaming import batches


def ts(day, hour=0):
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=day, hours=hour)


def row(batch, show_id, exported, received, rating="PG"):
    return (batch, exported, received, show_id, "Movie", "T" + str(show_id), "D", "C", "July 1, 2019", 2019,
            rating, "90 min", "Dramas", "x")


# Invented export rows in arrival order. r3 is sent twice (copy in a later file);
# r5 belongs to batch 1 but arrives after batch-2 rows (a late row).
R1 = row(1, "a", ts(0), ts(0, 1))
R2 = row(1, "b", ts(0), ts(0, 2))
R3 = row(2, "a", ts(31), ts(31, 1), rating="R")
R4 = row(2, "c", ts(31), ts(31, 2))
R5 = row(1, "b", ts(0, 3), ts(40), rating="TV-MA")
R6 = row(2, None, ts(31), ts(41))
FILES = [[R1, R2], [R3, R4], [R3, R5, R6]]


def land(spark, folder, files):
    for rows in files:
        spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_twice(spark, scratch, job):
    landing = f"{scratch}/landing"
    land(spark, landing, FILES[:2])
    job(landing, scratch)
    land(spark, landing, FILES[2:])
    job(landing, scratch)
    return job(landing, scratch)


def test_ingest_exactly_once(spark, scratch_dir):
    out = run_twice(spark, scratch_dir, lambda l, s: batches.ingest(spark, l, f"{s}/staging", f"{s}/ckpt"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted({R1, R2, R3, R4, R5, R6})


def test_latest_state(spark, scratch_dir):
    out = run_twice(spark, scratch_dir,
                    lambda l, s: batches.latest_state(spark, l, f"{s}/state", f"{s}/ckpt"))
    got = {r.show_id: (r.batch_id, r.rating, r.exported_at) for r in out.collect()}
    # b's late batch-1 row is newer than its first batch-1 row (later export time).
    assert got == {"a": (2, "R", ts(31)), "b": (1, "TV-MA", ts(0, 3)), "c": (2, "PG", ts(31))}


def test_batch_additions(spark, scratch_dir):
    known = spark.createDataFrame([("c",)], "show_id string")
    out = run_twice(spark, scratch_dir,
                    lambda l, s: batches.batch_additions(spark, l, known, f"{s}/state", f"{s}/ckpt"))
    got = {r.batch_id: (r.rows, r.titles, r.new_titles) for r in out.collect()}
    assert got == {1: (3, 2, 2), 2: (3, 2, 0)}


def test_late_rows(spark, scratch_dir):
    out = run_twice(spark, scratch_dir, lambda l, s: batches.late_rows(spark, l, f"{s}/state", f"{s}/ckpt"))
    got = [(r.batch_id, r.show_id, r.delay_seconds) for r in out.collect()]
    assert got == [(1, "b", int((ts(40) - ts(0, 3)).total_seconds()))]


def test_many_small_parts_become_one_and_results_stay(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(batches, "MOST_PARTS", 2)
    latest = run_twice(spark, scratch_dir, lambda l, s: batches.latest_state(spark, l, f"{s}/latest", f"{s}/ckpt"))
    assert {r.show_id: r.rating for r in latest.collect()} == {"a": "R", "b": "TV-MA", "c": "PG"}
    store = batches.EpochTables(spark, f"{scratch_dir}/latest").store
    assert len(store.table_paths("latest")) == 1


def test_a_title_found_later_in_a_lower_batch_is_new_there(spark, scratch_dir):
    # Invented rows: z arrives in batch 3, then late in batch 2, then in batch 1 together with a new title.
    landing, known = f"{scratch_dir}/landing", spark.createDataFrame([("k",)], "show_id string")
    steps = [[row(3, "z", ts(60), ts(60, 1)), row(3, "k", ts(60), ts(60, 1))], [row(2, "z", ts(31), ts(61))],
             [row(1, "z", ts(0), ts(62)), row(1, "y", ts(0), ts(62))]]
    for rows in steps:
        land(spark, landing, [rows])
        out = batches.batch_additions(spark, landing, known, f"{scratch_dir}/state", f"{scratch_dir}/ckpt")
    got = {r.batch_id: (r.rows, r.titles, r.new_titles) for r in out.collect()}
    assert got == {1: (2, 2, 2), 2: (1, 1, 0), 3: (2, 2, 0)}


def test_copies_are_told_from_rows_that_differ_in_little(spark):
    # Invented rows that differ in one microsecond, or in NULL and empty text.
    first = row(1, "a", ts(0), ts(0, 1))
    near = [first, first, (1, first[1], first[2] + dt.timedelta(microseconds=1), *first[3:]), (*first[:-1], ""), (*first[:-1], None)]
    rows = spark.createDataFrame(near, UPDATE_SCHEMA)
    assert rows.select(batches.row_digest()).distinct().count() == 4
