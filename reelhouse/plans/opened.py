"""Opening a published warehouse in a new session, from its manifest alone.

A load publishes, next to its tables, the SQL of the views that analysts use. Opening registers
the tables of a version as temporary views under their names and then runs that SQL, so
nothing is staged, loaded or published again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import fold_sql
from reelhouse.sources.storage import VersionedStore

CATALOG_FULL = """
SELECT f.fact_id, c.title, c.type, d.director_name AS director, k.country_name AS country,
       g.category_name AS category, c.rating, c.duration, t.date_added
FROM fact_catalog f
JOIN dim_content c ON c.content_id = f.content_id
LEFT JOIN dim_director d ON d.director_id = f.director_id
LEFT JOIN dim_country k ON k.country_id = f.country_id
LEFT JOIN dim_category g ON g.category_id = f.category_id
LEFT JOIN dim_date t ON t.date_id = f.date_id
"""

# A member counts every cell that contains it. It has no comma, so it lies within one listed value: each distinct value is cut
# into its substrings once (5,050 at most, as published country cells have up to 100 characters), and members are joined on them.
# The hints keep Spark from broadcasting the substrings, which it takes to be as small as the values.
COUNTRY_SUMMARY = f"""
WITH per_cell AS (
  SELECT f.country_id, count(*) AS titles, count_if({fold_sql('c.type')} = 'movie') AS movies,
         count_if({fold_sql('c.type')} = 'tv show') AS series
  FROM fact_catalog f JOIN dim_content c ON c.content_id = f.content_id
  WHERE f.country_id IS NOT NULL GROUP BY f.country_id
), named AS (
  SELECT country_id, country_name, {fold_sql('country_name')} AS name FROM dim_country
), listed AS (
  SELECT country_id, explode(split(name, ',')) AS value FROM named
), pieces AS (
  SELECT value, explode(array_distinct(flatten(transform(sequence(1, char_length(value)), start ->
         transform(sequence(1, char_length(value) - start + 1), size -> substr(value, start, size)))))) AS name
  FROM (SELECT DISTINCT value FROM listed WHERE value <> '')
), members AS (
  SELECT country_name, name FROM named WHERE instr(name, ',') = 0 AND trim(name) NOT IN ('') AND name <> 'unknown'
), found AS (
  SELECT /*+ MERGE(p) */ p.value, m.country_name FROM pieces p JOIN members m ON m.name = p.name
), pairs AS (
  SELECT /*+ MERGE(h) */ DISTINCT l.country_id, h.country_name FROM listed l JOIN found h ON h.value = l.value
)
SELECT /*+ MERGE(p) */ p.country_name AS country, sum(n.titles) AS titles, sum(n.movies) AS movies, sum(n.series) AS series
FROM per_cell n JOIN pairs p ON p.country_id = n.country_id
GROUP BY p.country_name ORDER BY titles DESC, country
"""

WAREHOUSE_VIEWS = {"catalog_full": CATALOG_FULL, "country_summary": COUNTRY_SUMMARY}


def open_warehouse(spark: SparkSession, location: str, version: int | None = None) -> dict[str, DataFrame]:
    """Make the tables and views of a published version ready to query in ``spark``, under their own names.

    Opens the newest complete version under ``location`` unless ``version`` names an earlier one. A version that a stopped load left
    unfinished has no manifest and is never opened. Returns the relations by name, tables before views.
    """
    store = VersionedStore(spark, location)
    doc = store.manifest(version)
    if doc is None:
        raise FileNotFoundError(f"no published version under {location}")
    opened = {name: store.read(name, doc["version"]) for name in doc["tables"]}
    for name, table in opened.items():
        table.createOrReplaceTempView(name)
    for name, sql in doc.get("views", {}).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
        opened[name] = spark.table(name)
    return opened


def relation_sizes(opened: dict[str, DataFrame], kinds: dict[str, str]) -> DataFrame:
    """(relation, kind, row_count) for each relation named in ``kinds``."""
    return reduce(DataFrame.unionAll, [
        opened[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        for name, kind in kinds.items()])


def describe_tables(store: VersionedStore, columns: dict[str, list[str]]) -> DataFrame:
    """(table_name, column_name, data_type, required, table_rows) of stored tables, for the columns listed of each."""
    names = {"bigint": "long"}
    described = []
    for table, listed in columns.items():
        schema = store.schema(table)
        fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(names.get(kind := schema[c].dataType.simpleString(), kind)).alias(
            "data_type"), F.lit(not schema[c].nullable).alias("required")) for c in listed])
        counted = store.read(table).agg(F.count(F.lit(1)).alias("table_rows"))
        described.append(counted.select(F.lit(table).alias("table_name"), F.inline(fields), "table_rows"))
    return reduce(DataFrame.unionAll, described)
