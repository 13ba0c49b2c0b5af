"""Generic operators checked against brute-force versions on built rows."""

import random

from pyspark.sql import functions as F

from reelhouse.operators.keys import insert_if_absent, prefix_sums, with_dense_id, with_group_position
from reelhouse.operators.multivalue import substring_bridge, token_bridge
from reelhouse.functions.text import fold_literal


def test_group_position_matches_row_number_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of all rows; NULL is a group of its own.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((g, rng.randint(0, 500), i))
    df = spark.createDataFrame(rows, "g string, o int, id int").repartition(5)
    got = {r.id: r.row_num for r in with_group_position(df, ["g"], ["o", "id"], num_partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(members, 1):
            expected[r[2]] = pos
    assert got == expected


def test_longer_pieces_keep_candidates_near_the_matches(spark):
    rng = random.Random(9)
    syllables = ["ar", "du", "bel", "cor", "val", "dor", "ia", "mi"]
    names = sorted({"".join(rng.choice(syllables) for _ in range(5)) + " " + "".join(rng.choice(syllables) for _ in range(4))
                    for _ in range(1500)})
    cells = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    bridge = substring_bridge(cells, "id", "name", cells.withColumnRenamed("id", "mid"), "mid", "name")
    assert bridge.count() == len(names)
    pieces = [{n[i:i + 16] for i in range(len(n) - 15)} for n in names]
    assert sum(min(sum(p in other for other in pieces) for p in own) for own in pieces[:200] if own) <= 1.5 * 200


def test_prefix_sums_of_values(spark):
    rows = [("f", i, i % 3) for i in range(1, 200)] + [("e", i, 1) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "f string, n int, q int")
    out = prefix_sums(df, ["f"], ["n"], {"cum": F.col("q").cast("long")}, num_partitions=6).collect()
    got = {(r.f, r.n): r.cum for r in out}
    for f, n, _ in rows:
        assert got[(f, n)] == sum(q for ff, nn, q in rows if ff == f and nn <= n)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i}", (i * 7919) % 1000) for i in range(1000)]
    a = spark.createDataFrame(rows, "k string, seq int").repartition(3)
    b = spark.createDataFrame(list(reversed(rows)), "k string, seq int").repartition(11)
    ida = {r.k: r.id for r in with_dense_id(a, "id", ["seq", "k"], num_partitions=4).collect()}
    idb = {r.k: r.id for r in with_dense_id(b, "id", ["seq", "k"], num_partitions=9).collect()}
    assert ida == idb
    assert sorted(ida.values()) == list(range(1, 1001))
    assert ida[min(rows, key=lambda r: (r[1], r[0]))[0]] == 1


def test_substring_bridge_matches_nested_loop(spark):
    rng = random.Random(3)
    alphabet = ["a", "b", "á", "B", " ", ",", "%", "_"]
    names = {""}
    while len(names) < 120:
        names.add("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))))
    names = sorted(names)
    cells = spark.createDataFrame(list(enumerate(names)), "id int, name string")
    members = cells.filter(~F.col("name").contains(","))
    got = {(r.id, r.mid) for r in substring_bridge(cells, "id", "name", members.withColumnRenamed("id", "mid"),
                                                       "mid", "name").collect()}
    expected = set()
    for ci, c in enumerate(names):
        for mi, m in enumerate(names):
            if "," not in m and fold_literal(m) in fold_literal(c):
                expected.add((ci, mi))
    assert got == expected


def test_token_bridge_keeps_first_spelling_once(spark):
    cells = spark.createDataFrame([(1, " Ardu, ARDÜ ,, Ardubel,"), (2, ""), (3, None), (4, "X")],
                                  "id int, name string")
    got = sorted((r.id, r.token, r.token_key) for r in token_bridge(cells, "id", "name").collect())
    assert got == [(1, "Ardu", "ardu"), (1, "Ardubel", "ardubel"), (4, "X", "x")]


def test_insert_if_absent_keeps_ids_and_continues(spark):
    dim = spark.createDataFrame([(1, "Ram"), (2, "Ana")], "id long, name string")
    cands = spark.createDataFrame([("RAM", 1), ("Zoe", 3), ("zoé", 2), ("Bob", 3), ("Ana", 5)],
                                  "name string, o int")
    got = {r.name: (r.id, r.is_new) for r in insert_if_absent(dim, "id", "name", cands, ["o"]).collect()}
    assert got == {"Ram": (1, False), "Ana": (2, False), "zoé": (3, True), "Bob": (4, True)}


def test_content_keys_are_checked_without_a_broadcast(spark, scratch_dir):
    from reelhouse.operators.quality import orphans

    spark.range(5).toDF("content_id").write.parquet(f"{scratch_dir}/dim")
    dim, fact = spark.read.parquet(f"{scratch_dir}/dim"), spark.range(7).toDF("content_id")
    found = orphans(fact, {"content_id": dim}, large=("content_id",))
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("content_id", 2)]
