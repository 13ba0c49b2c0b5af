"""Small invented catalogue rows shared by the tests (all content is made up)."""

from reelhouse.sources.tables import STAGING_SCHEMA

# Ten edge rows: case and accent twins, padded and blank cells, a corrupt rating,
# a leap day, substring-only names. source_seq is the number in show_id.
EDGE_ROWS = [
    ("s1", "Movie", "Alpha", "Ram", "Spain", "September 5, 2020", 2019, "PG", "89 min", "Dramas"),
    ("s2", "Movie", "Beta", "Ramón Gil", "Spain, India", " July 15, 2019", 2019, "R", "90 min", "Dramas, Comedies"),
    ("s3", "Movie", "Gamma", "Ram, Ana Paz", "India", "July 1, 2019", 2018, "", "120 min", "Comedies"),
    ("s4", "Movie", "Delta", "", ", Spain", "", 2018, None, "121 min", "Movies"),
    ("s5", "TV Show", "Epsilon", None, None, "December 31, 2021", 2021, "TV-MA", "2 Seasons", "TV Dramas"),
    ("s6", "Movie", "Zeta", "Ram", "India", "July 1, 2019", 2017, "74 min", None, "Movies"),
    ("s7", "Movie", "ALPHA", "RAM", "Spain", "September 5, 2020", 2019, "PG", "89 min", "Dramas"),
    ("s8", "Movie", "Eta", "Ramon Gil", "Spain,", "February 29, 2020", 2020, "PG", None, "International Movies"),
    ("s9", "TV Show", "Theta", "", "Niger", "December 31, 2021", 2021, "TV-Y", "1 Season", "Dramas"),
    ("s10", "TV Show", "Iota", "", "Nigeria", "December 1, 2021", 2021, "TV-Y", "1 Season", "TV Dramas"),
]


def staging_rows(rows=EDGE_ROWS):
    out = []
    for r in rows:
        show_id, type_, title, director, country, date_added, year, rating, duration, listed = r
        seq = int(show_id[1:])
        out.append((show_id, type_, title, director, country, date_added, year, rating, duration, listed, None, seq))
    return out


def write_catalog(spark, folder, rows=None, name="catalog_raw"):
    df = spark.createDataFrame(staging_rows(rows or EDGE_ROWS), STAGING_SCHEMA)
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder
