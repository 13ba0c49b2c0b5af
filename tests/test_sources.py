"""CSV files through Spark's reader, empty warehouse tables and appends by name."""

from pyspark.sql import functions as F

from reelhouse.sources.storage import VersionedStore, append_rows, init_warehouse
from reelhouse.sources.tables import STAR_SCHEMAS, read_catalog_csv

HEADER = "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description"


def test_read_catalog_csv(spark, scratch_dir):
    # Invented export files with CRLF line ends, a doubled quote, a quoted newline,
    # a blank line and an extra cast column that is dropped.
    first = (HEADER + "\r\n"
             + 's1,Movie,"Say ""hi""",Ram,"A, B","Spain, India","July 1, 2019",2019,PG,90 min,Dramas,"one\r\ntwo"\r\n'
             + "\r\n"
             + "s2,TV Show,T2,,,,,20x9,,1 Season,,\r\n")
    # The second file has its columns in another order and no cast.
    second = "title,show_id,type,release_year\r\n" + "T3,s3,Movie,2001\r\n"
    folder = f"{scratch_dir}/exports"
    import os

    os.makedirs(folder)
    for name, text in (("a.csv", first), ("b.csv", second)):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = {r.show_id: r for r in read_catalog_csv(spark, folder).collect()}
    assert set(rows) == {"s1", "s2", "s3"}
    assert rows["s1"].title == 'Say "hi"' and rows["s1"].country == "Spain, India"
    assert rows["s1"].description.replace("\r\n", "\n") == "one\ntwo" and rows["s1"].release_year == 2019
    assert rows["s2"].director is None and rows["s2"].release_year is None
    assert (rows["s3"].title, rows["s3"].type, rows["s3"].release_year, rows["s3"].country) == ("T3", "Movie", 2001, None)
    assert [rows[k].source_seq for k in ("s1", "s2", "s3")] == [0, 1, 2]


def test_init_warehouse_and_append(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/wh")
    v = init_warehouse(store, STAR_SCHEMAS)
    assert all(store.read(t, v).count() == 0 for t in STAR_SCHEMAS)
    director = store.read("dim_director", v)
    added = append_rows(director, spark.createDataFrame([("Ram", 1)], "director_name string, director_id int"))
    row = added.collect()[0]
    assert (row.director_id, row.director_name, row.first_seq) == (1, "Ram", None)
    assert dict(added.dtypes)["director_id"] == "bigint"
