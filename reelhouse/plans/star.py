"""Star-schema build: five dimensions, the fact, duplicate report and purge.

All text keys compare through ``fold`` (case and accents ignored, spaces count).
Each dimension member keeps the spelling of its earliest staged row by
``source_seq`` and gets a dense id in order of first appearance.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import clean_country, fold, parse_added_date
from reelhouse.operators.cleansing import CONTENT_COLUMNS, content_version_key
from reelhouse.operators.keys import first_by_order, with_dense_id, with_group_position
from reelhouse.session import stored

STAR_TABLES = ("dim_content", "dim_director", "dim_country", "dim_category", "dim_date", "fact_catalog")


@dataclass
class Star:
    """The warehouse tables. ``fact_catalog`` holds the facts after the purge."""

    dim_content: DataFrame
    dim_director: DataFrame
    dim_country: DataFrame
    dim_category: DataFrame
    dim_date: DataFrame
    fact_catalog: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "Star":
        t = self.tables()
        t.update(changes)
        return Star(**t)


def build_content(rows: DataFrame, path: str | None = None) -> DataFrame:
    """One row per distinct content version, spelled as on its earliest row.

    Versions are found and numbered by their hashes alone; only then do the earliest rows bring the texts, which
    are shuffled once. From then on half of the hash will do, as it only has to tell apart versions that begin at the
    same source_seq. Copies of a row share its source_seq, so a version can have several earliest rows.
    The table is written to ``path``, if given.
    """
    begun = ["first_seq", "_kv_1"]
    keyed = rows.select(*CONTENT_COLUMNS, F.col("source_seq").alias("first_seq"), *content_version_key())
    first = keyed.groupBy("_kv_1", "_kv_2").agg(F.min("first_seq").alias("first_seq"))
    ided = with_dense_id(first.select(*begun), "content_id", begun)
    earliest = keyed.drop("_kv_2").join(ided, begun).groupBy(*begun, "content_id").agg(
        F.min(F.struct(*CONTENT_COLUMNS)).alias("_first"))
    return stored(earliest.select("content_id", *[F.col(f"_first.{c}").alias(c) for c in CONTENT_COLUMNS], "first_seq"), path)


# Member dimensions built from one cell each: name, id column, name column.
MEMBER_DIMENSIONS = (
    ("dim_director", "director_id", "director_name"),
    ("dim_country", "country_id", "country_name"),
    ("dim_category", "category_id", "category_name"),
)


def member_cells(rows: DataFrame) -> dict[str, F.Column]:
    """The cell each member dimension takes from a staged row."""
    return {
        "dim_director": F.col("director"),
        "dim_country": clean_country("country"),
        "dim_category": F.trim(F.col("listed_in")),
    }


def build_member_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """Director, country, genre and date dimensions from one aggregation.

    All cells are tagged with their dimension and grouped once by (dimension,
    folded cell); one id assignment numbers them in (dimension, first_seq,
    name) order and each dimension's ids are shifted to start at 1. This does
    the work of four separate builds with one shuffle and one id pass. Each
    dimension is stored by itself, so that Spark plans joins with its own size.
    """
    cells = member_cells(rows)
    parts = [
        rows.select(F.lit(table).alias("_dim"), cells[table].alias("_name"), "source_seq")
        for table, _, _ in MEMBER_DIMENSIONS
    ]
    parsed = parse_added_date("date_added")
    parts.append(rows.select(F.lit("dim_date").alias("_dim"), F.date_format(parsed, "yyyy-MM-dd").alias("_name"),
                             "source_seq"))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    # Each spelling once, in a hash table, before spellings are folded and compared: that takes a sort.
    spelled = tagged.filter(F.col("_name").isNotNull()).groupBy("_dim", "_name").agg(F.min("source_seq").alias("source_seq"))
    first = first_by_order(spelled.withColumn("_k", fold(F.col("_name"))), ["_dim", "_k"], ["source_seq", "_name"], ["_name"])
    first = first.select("_dim", "_name", F.col("first_source_seq").alias("first_seq"))
    ided = with_dense_id(first, "_gid", ["_dim", "first_seq", "_name"])
    # Four rows, one per dimension: the smallest global id of each.
    starts = ided.groupBy("_dim").agg(F.min("_gid").alias("_start"))
    local = ided.join(F.broadcast(starts), "_dim").withColumn("_id", F.col("_gid") - F.col("_start") + 1)
    out = {}
    for table, id_col, name_col in MEMBER_DIMENSIONS:
        out[table] = stored(local.filter(F.col("_dim") == table).select(
            F.col("_id").alias(id_col), F.col("_name").alias(name_col), "first_seq"))
    d = F.to_date(F.col("_name"))
    out["dim_date"] = stored(local.filter(F.col("_dim") == "dim_date").select(
        F.col("_id").alias("date_id"),
        d.alias("date_added"),
        F.year(d).alias("year_added"),
        F.month(d).alias("month_added"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        "first_seq",
    ))
    return out


def build_fact(rows: DataFrame, content: DataFrame, director: DataFrame, country: DataFrame,
               category: DataFrame, dates: DataFrame, clean_lookup: bool = False,
               carry_title: bool = False) -> DataFrame:
    """Resolve each staged row to its content version(s) and optional members.

    Content is required (inner join on show_id, one fact per content version);
    director, country, genre and date are left lookups. By default countries and
    genres are looked up as staged, so a padded cell finds no member;
    ``clean_lookup`` applies the dimensions' own cleaning first. Members come
    before content: large dimensions are joined by a shuffle of all rows, and each
    one leaves the next with a number in place of a text. Dates and genres, mostly few
    enough to be broadcast, come first. Names of directors and countries grow with the catalogue: compressed files
    of a few MB become hash tables of many times that in the Spark driver's memory, so they are merged instead. With
    ``carry_title`` the facts keep the hash of their title, by which ``find_duplicates`` compares them.
    """
    country_key = clean_country("country") if clean_lookup else F.col("country")
    category_key = F.trim(F.col("listed_in")) if clean_lookup else F.col("listed_in")
    staged = rows.filter(F.col("show_id").isNotNull()).select(
        "source_seq",
        "release_year",
        fold(F.col("show_id")).alias("_k_show"),
        fold(F.col("director")).alias("_k_dir"),
        fold(country_key).alias("_k_cty"),
        fold(category_key).alias("_k_cat"),
        parse_added_date("date_added").alias("_k_date"),
    )
    facts = (
        staged.join(dates.select("date_id", F.col("date_added").alias("_k_date")), "_k_date", "left")
        .join(category.select("category_id", fold(F.col("category_name")).alias("_k_cat")), "_k_cat", "left")
        .join(director.select("director_id", fold(F.col("director_name")).alias("_k_dir")).hint("merge"), "_k_dir", "left")
        .join(country.select("country_id", fold(F.col("country_name")).alias("_k_cty")).hint("merge"), "_k_cty", "left")
        .join(content.select("content_id", "first_seq", fold(F.col("show_id")).alias("_k_show"), title_hash()), "_k_show")
    )
    carried = [TITLE_HASH] if carry_title else []
    facts = facts.select("content_id", "first_seq", "director_id", "country_id", "category_id", "date_id",
                         "release_year", "source_seq", *carried)
    ided = with_dense_id(facts, "fact_id", ["source_seq", "first_seq", "content_id"])
    return ided.select("fact_id", *FACT_COLUMNS[1:], *carried)


# Columns of the published fact table.
FACT_COLUMNS = ("fact_id", "content_id", "director_id", "country_id", "category_id", "date_id",
                "release_year", "source_seq", "first_seq")


DUPLICATE_KEY = ["_k_title", "director_id", "release_year"]
DUPLICATE_ORDER = ["source_seq", "first_seq", "fact_id"]
TITLE_HASH = "_title_hash"


def title_hash() -> F.Column:
    """A hash of the folded title: equal titles share it, and so, rarely, may others."""
    return F.xxhash64(fold(F.col("title"))).alias(TITLE_HASH)


def find_duplicates(fact: DataFrame, content: DataFrame) -> DataFrame:
    """Facts that repeat an earlier fact's (title, director, release year).

    Facts are first compared by the hash of their title. Only those that share it with another
    get their title and are numbered; numbering is skew-safe, so one very large group is spread over many tasks.
    What is shared is stored, and so are its facts: while they are few, neither all facts nor all content is shuffled to find them.
    """
    hashed = fact if TITLE_HASH in fact.columns else fact.join(content.select("content_id", title_hash()), "content_id")
    key = [TITLE_HASH, *DUPLICATE_KEY[1:]]
    sizes = stored(hashed.groupBy(*key).count().filter(F.col("count") > 1).drop("count"))
    on = None
    for c in key:
        cond = hashed[c].eqNullSafe(sizes[c])
        on = cond if on is None else on & cond
    similar = stored(hashed.join(sizes, on, "left_semi").drop(TITLE_HASH))
    titles = content.select("content_id", "show_id", "title").join(similar.select("content_id").distinct(), "content_id", "left_semi")
    titled = similar.join(titles, "content_id").withColumn("_k_title", fold(F.col("title")))
    numbered = with_group_position(titled, DUPLICATE_KEY, DUPLICATE_ORDER, "row_num")
    return numbered.filter(F.col("row_num") >= 2).select(*FACT_COLUMNS, "show_id", "title", "row_num")


def keep_first(fact: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The fact without the reported repeats (the first of each group stays)."""
    return fact.join(duplicates.select("fact_id"), "fact_id", "left_anti")


@dataclass
class Load:
    """Everything a star load produces before publication."""

    star: Star
    fact_before_purge: DataFrame
    duplicates: DataFrame


def build_star(rows: DataFrame, clean_lookup: bool = False, checkpoint: bool = True,
               materialise_rows: bool = True, content_path: str | None = None) -> Load:
    """Build the dimensions, the fact, the duplicate report and the purged fact.

    ``rows`` are cleansed staged rows. With ``checkpoint`` the rows and the
    duplicate report are stored once, as several
    later steps read them; dimensions and facts already end in a checkpoint
    (their id assignment) followed by a broadcast of one row per partition.
    Content, the largest table, is written to ``content_path``, if given, so that a publication needn't copy it.
    """
    def keep(df: DataFrame) -> DataFrame:
        return stored(df) if checkpoint else df

    # Every builder reads the rows: materialise them once (unless the caller did).
    if materialise_rows:
        rows = keep(rows)
    content = build_content(rows, content_path)
    members = build_member_dimensions(rows)
    director, country = members["dim_director"], members["dim_country"]
    category, dates = members["dim_category"], members["dim_date"]
    wide = build_fact(rows, content, director, country, category, dates, clean_lookup, carry_title=True)
    fact = wide.select(*FACT_COLUMNS)
    dups = keep(find_duplicates(wide, content))
    purged = keep_first(fact, dups)
    star = Star(content, director, country, category, dates, purged)
    return Load(star, fact, dups)


def resolve_fact(fact: DataFrame, star: Star) -> DataFrame:
    """Facts with names instead of ids: show_id, title, director, country, genre, date.

    Where dimensions are too large to broadcast, each join shuffles all texts joined before it; the longest come last.
    """
    return (
        fact.join(star.dim_country.select("country_id", F.col("country_name").alias("country")), "country_id", "left")
        .join(star.dim_director.select("director_id", F.col("director_name").alias("director")), "director_id", "left")
        .join(star.dim_content.select("content_id", "show_id", "title"), "content_id", "left")
        .join(star.dim_category.select("category_id", F.col("category_name").alias("category")), "category_id", "left")
        .join(star.dim_date.select("date_id", "date_added"), "date_id", "left")
    )


FACT_VIEW_COLUMNS = ["fact_id", "show_id", "title", "director", "country", "category", "date_added",
                     "release_year", "source_seq"]
