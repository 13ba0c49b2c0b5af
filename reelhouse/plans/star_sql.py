"""The star and its analyses restated in plain SQL for DuckDB.

These statements recompute, independently of the Spark jobs, what the jobs
return; tests run them over the same input tables and compare the results.
They need only ``catalog_raw`` (and ``removals`` where named) as tables. Ids
are not compared, so the SQL identifies members by their folded names.
"""

from __future__ import annotations

from reelhouse.functions.text import MONTH_NAMES


def _fold(x: str) -> str:
    return f"lower(strip_accents({x}))"


_DATE_RE = "^(?i)(" + "|".join(MONTH_NAMES) + ") [0-9]{1,2}, [0-9]{4}$"


def _parse_date(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_matches({t}, '{_DATE_RE}') THEN try_strptime({t}, '%B %d, %Y')::DATE END)"


def _clean_country(x: str) -> str:
    return f"ltrim(ltrim(trim({x}, ' '), ','), ' ')"


_MINUTES = "coalesce(try_cast(nullif(regexp_extract(duration, '^ *([0-9]+)', 1), '') AS HUGEINT), 0)"


def star_ctes(quarantine: bool) -> str:
    """WITH-clause building cleansed rows, dimensions and facts (before and after the purge)."""
    f = _fold
    rows = (
        f"""first_pass AS (SELECT * FROM (SELECT *, CASE
        WHEN show_id IS NULL OR type IS NULL OR title IS NULL OR release_year IS NULL THEN 'missing'
        WHEN {f('type')} NOT IN ('movie', 'tv show') THEN 'type'
        WHEN length(show_id) > 20 OR length(type) > 20 OR length(title) > 250 OR length(rating) > 20
          OR length(duration) > 50 OR length(director) > 150 OR length({_clean_country('country')}) > 100
          OR length(trim(listed_in, ' ')) > 100 THEN 'length' END AS reason FROM staged) WHERE reason IS NULL),
    conflicts AS (SELECT k FROM (SELECT DISTINCT {f('show_id')} AS k, {f('type')}, {f('title')}, {f('rating')},
        {f('duration')}, {f('description')} FROM first_pass) GROUP BY k HAVING count(*) > 1),
    rows AS (SELECT * EXCLUDE (reason) FROM first_pass WHERE {f('show_id')} NOT IN (SELECT k FROM conflicts))"""
        if quarantine else "rows AS (SELECT * FROM staged)"
    )
    return f"""WITH
    staged AS (SELECT show_id, type, title,
        CASE WHEN director IS NULL OR director = '' THEN 'Unknown' ELSE director END AS director,
        CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
        date_added, release_year,
        CASE WHEN rating IS NULL OR rating = '' THEN 'UR' ELSE rating END AS rating,
        duration, listed_in, description, source_seq
      FROM catalog_raw WHERE NOT coalesce({f('rating')} LIKE '%min%', false)),
    {rows},
    content AS (SELECT min(source_seq) AS first_seq,
        arg_min(struct_pack(show_id, type, title, rating, duration, description), source_seq) AS c
      FROM rows GROUP BY {f('show_id')}, {f('type')}, {f('title')}, {f('rating')}, {f('duration')}, {f('description')}),
    dim_content AS (SELECT first_seq, c.show_id AS show_id, c.type AS type, c.title AS title, c.rating AS rating,
        c.duration AS duration, c.description AS description FROM content),
    dim_director AS (SELECT {f('director')} AS k, arg_min(director, source_seq) AS director_name
      FROM rows WHERE director IS NOT NULL GROUP BY 1),
    dim_country AS (SELECT {f(_clean_country('country'))} AS k, arg_min({_clean_country('country')}, source_seq)
        AS country_name FROM rows WHERE country IS NOT NULL GROUP BY 1),
    dim_category AS (SELECT {f("trim(listed_in, ' ')")} AS k, arg_min(trim(listed_in, ' '), source_seq)
        AS category_name FROM rows WHERE listed_in IS NOT NULL GROUP BY 1),
    dim_date AS (SELECT DISTINCT {_parse_date('date_added')} AS date_added FROM rows
      WHERE {_parse_date('date_added')} IS NOT NULL),
    fact0 AS (SELECT r.source_seq, r.release_year, c.first_seq, c.show_id, c.title, c.type, c.rating, c.duration,
        d.k AS director_k, d.director_name AS director, co.k AS country_k, co.country_name AS country,
        ca.k AS category_k, ca.category_name AS category, dt.date_added,
        CASE WHEN {f('c.type')} = 'movie' THEN 1 ELSE 0 END AS movie,
        CASE WHEN {f('c.type')} = 'tv show' THEN 1 ELSE 0 END AS series
      FROM rows r JOIN dim_content c ON {f('r.show_id')} = {f('c.show_id')}
      LEFT JOIN dim_director d ON {f('r.director')} = d.k
      LEFT JOIN dim_country co ON {f('r.country')} = co.k
      LEFT JOIN dim_category ca ON {f('r.listed_in')} = ca.k
      LEFT JOIN dim_date dt ON {_parse_date('r.date_added')} = dt.date_added
      WHERE r.show_id IS NOT NULL),
    fact_all AS (SELECT *, row_number() OVER (ORDER BY source_seq, first_seq) AS fid FROM fact0),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY {f('title')}, director_k, release_year
        ORDER BY source_seq, first_seq, fid) AS row_num FROM fact_all),
    facts AS (SELECT * FROM numbered WHERE row_num = 1)"""


def _tokens(dim: str, name: str) -> str:
    """Distinct folded tokens per cell of a dimension, first spelling in the cell."""
    return f"""(SELECT cell, tk, arg_min(tok, pos) AS tok FROM (
        SELECT {name} AS cell, trim(piece, ' ') AS tok, {_fold("trim(piece, ' ')")} AS tk, pos FROM (
          SELECT {name}, unnest(string_split({name}, ',')) AS piece,
                 generate_subscripts(string_split({name}, ','), 1) AS pos FROM {dim}))
      WHERE tok <> '' GROUP BY cell, tk)"""


def _spelling(col: str, tokens: str) -> str:
    return f"""(SELECT t.tk, arg_min(t.tok, struct_pack(s := f.source_seq, q := f.first_seq)) AS spelling
      FROM facts f JOIN {tokens} t ON f.{col} = t.cell GROUP BY t.tk)"""


PUBLISHED = star_ctes(quarantine=True)
STAGE = star_ctes(quarantine=False)

ADDITIONS_BY_YEAR_SQL = PUBLISHED + """
SELECT year(date_added)::INT AS year_added, count(*)::BIGINT AS titles FROM facts
WHERE date_added IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""

ADDITIONS_BY_YEAR_TYPE_SQL = PUBLISHED + """
SELECT year(date_added)::INT AS year_added, sum(movie)::BIGINT AS movies, sum(series)::BIGINT AS series,
  count(*)::BIGINT AS titles FROM facts WHERE date_added IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""

MONTHLY_SEASONALITY_SQL = PUBLISHED + """
SELECT month_added, month_name, titles, (rank() OVER (ORDER BY titles DESC))::BIGINT AS popularity_rank FROM (
  SELECT month(date_added)::INT AS month_added, monthname(min(date_added)) AS month_name, count(*)::BIGINT AS titles
  FROM facts WHERE date_added IS NOT NULL GROUP BY 1) ORDER BY month_added"""

MONTHLY_SEASONALITY_BY_YEAR_SQL = PUBLISHED + """
SELECT year_added, month_added, month_name, titles,
  (rank() OVER (PARTITION BY year_added ORDER BY titles DESC))::BIGINT AS rank_in_year FROM (
  SELECT year(date_added)::INT AS year_added, month(date_added)::INT AS month_added,
    monthname(min(date_added)) AS month_name, count(*)::BIGINT AS titles
  FROM facts WHERE date_added IS NOT NULL GROUP BY 1, 2)"""

TYPE_DISTRIBUTION_SQL = PUBLISHED + f"""
SELECT type, titles, ((titles * 20000 + n) // (2 * n)) / 100.0 AS pct FROM (
  SELECT arg_min(type, first_seq) AS type, count(*)::BIGINT AS titles, (SELECT count(*) FROM facts) AS n
  FROM dim_content GROUP BY {_fold('type')})"""

COPRODUCTION_SPLIT_SQL = PUBLISHED + f"""
SELECT count(*)::BIGINT AS titles,
  sum(CASE WHEN {_fold('country')} = 'ardu' THEN 1 ELSE 0 END)::BIGINT AS sole,
  sum(CASE WHEN contains(country, ',') THEN 1 ELSE 0 END)::BIGINT AS coproduced
FROM facts WHERE country_k IS NOT NULL AND contains({_fold('country')}, 'ardu')"""


def _member_counts(col: str, key: str, dim: str, name: str, member_filter: str) -> str:
    return f"""(SELECT m.{name} AS member, count(*)::BIGINT AS titles, sum(f.movie)::BIGINT AS movies,
        sum(f.series)::BIGINT AS series
      FROM facts f JOIN (SELECT k AS mk, {name} FROM {dim} WHERE {member_filter}) m
        ON contains({_fold('f.' + col)}, m.mk)
      WHERE f.{key} IS NOT NULL GROUP BY m.{name})"""


_COUNTRY_MEMBERS = "NOT contains(country_name, ',') AND k <> 'unknown' AND trim(country_name, ' ') <> ''"

COUNTRY_SUMMARY_SQL = PUBLISHED + f"""
SELECT member AS country, titles, movies, series
FROM {_member_counts('country', 'country_k', 'dim_country', 'country_name', _COUNTRY_MEMBERS)}
ORDER BY titles DESC"""

TOP_COUNTRIES_SQL = PUBLISHED + f"""
SELECT member AS country, titles
FROM {_member_counts('country', 'country_k', 'dim_country', 'country_name', _COUNTRY_MEMBERS)}
ORDER BY titles DESC, country LIMIT 10"""

TOP_DIRECTORS_SQL = PUBLISHED + f"""
SELECT member AS director, titles
FROM {_member_counts('director', 'director_k', 'dim_director', 'director_name',
                     "NOT contains(director_name, ',') AND k <> 'unknown'")}
ORDER BY titles DESC, director LIMIT 10"""

TOP_CATEGORIES_SQL = PUBLISHED + f"""
SELECT member AS category, titles
FROM {_member_counts('category', 'category_k', 'dim_category', 'category_name', "NOT contains(category_name, ',')")}
ORDER BY titles DESC, category LIMIT 15"""

_MARKETS = "('valdoria', 'arcor', 'ardu', 'arhalta', 'belgi')"

MARKET_FORMAT_MIX_SQL = PUBLISHED + f"""
SELECT member AS country, movies, series, titles
FROM {_member_counts('country', 'country_k', 'dim_country', 'country_name',
                     "NOT contains(country_name, ',') AND k IN " + _MARKETS)}
ORDER BY titles DESC"""

AVG_RUNTIME_BY_YEAR_SQL = PUBLISHED + f"""
SELECT release_year, (((s * 20000 + n) // (2 * n) + 500) // 1000) / 10.0 AS avg_minutes FROM (
  SELECT release_year, sum({_MINUTES}) AS s, count(*) AS n FROM facts
  WHERE {_fold('type')} = 'movie' AND contains({_fold('duration')}, 'min') GROUP BY 1)
ORDER BY release_year DESC"""

RATING_BREAKDOWN_SQL = PUBLISHED + f"""
SELECT arg_min(rating, first_seq) AS rating, sum(movie)::BIGINT AS movies, sum(series)::BIGINT AS series,
  count(*)::BIGINT AS titles FROM facts GROUP BY {_fold('rating')} ORDER BY titles DESC"""

_SEGMENT = f"""CASE WHEN {_fold('type')} = 'tv show' THEN 'Serie de TV'
  WHEN {_fold('type')} = 'movie' AND contains({_fold('duration')}, 'min') THEN
    CASE WHEN {_MINUTES} < 90 THEN 'Película Corta (<90 min)'
         WHEN {_MINUTES} <= 120 THEN 'Película Estándar (90-120 min)'
         ELSE 'Película Larga (>120 min)' END
  ELSE 'Desconocido' END"""

DURATION_SEGMENTS_SQL = PUBLISHED + f"""
SELECT segment, titles, CASE WHEN titles > 2000 THEN 'Prioridad Alta en Servidores'
  WHEN titles BETWEEN 500 AND 2000 THEN 'Prioridad Media' ELSE 'Prioridad Baja' END AS priority FROM (
  SELECT {_SEGMENT} AS segment, count(*)::BIGINT AS titles FROM facts GROUP BY 1) ORDER BY titles DESC"""

CLASSIFY_DURATION_SQL = f"""
SELECT type, duration, {_SEGMENT} AS segment FROM (SELECT DISTINCT type, duration FROM catalog_raw)"""

TOP_GENRES_BY_COUNTRY_SQL = PUBLISHED + f"""
SELECT country, category, titles FROM (
  SELECT c.country_name AS country, g.category_name AS category, count(*)::BIGINT AS titles,
    row_number() OVER (PARTITION BY c.country_name ORDER BY count(*) DESC, g.category_name) AS rn
  FROM facts f
  JOIN (SELECT k, country_name FROM dim_country WHERE k IN ('valdoria', 'arcor', 'ardu')) c
    ON contains({_fold('f.country')}, c.k)
  JOIN (SELECT k, category_name FROM dim_category WHERE NOT contains(category_name, ',')) g
    ON contains({_fold('f.category')}, g.k)
  WHERE f.country_k IS NOT NULL AND f.category_k IS NOT NULL
  GROUP BY c.country_name, g.category_name) WHERE rn <= 3"""

MEMBER_BRIDGE_SUBSTRING_SQL = PUBLISHED + f"""
SELECT c.country_name AS cell, m.country_name AS member FROM dim_country c
JOIN (SELECT k, country_name FROM dim_country WHERE NOT contains(country_name, ',')) m ON contains(c.k, m.k)"""

MEMBER_BRIDGE_TOKEN_SQL = PUBLISHED + f"""
SELECT cell, tok AS token FROM {_tokens('dim_country', 'country_name')}"""

_CT = _tokens("dim_country", "country_name")
_GT = _tokens("dim_category", "category_name")
_DT = _tokens("dim_director", "director_name")


def _token_counts(col: str, tokens: str, exclude_unknown: bool) -> str:
    cond = "WHERE t.tk <> 'unknown'" if exclude_unknown else ""
    return f"""(SELECT s.spelling AS name, x.titles, x.movies, x.series FROM (
        SELECT t.tk, count(*)::BIGINT AS titles, sum(f.movie)::BIGINT AS movies, sum(f.series)::BIGINT AS series
        FROM facts f JOIN {tokens} t ON f.{col} = t.cell {cond} GROUP BY t.tk) x
      JOIN {_spelling(col, tokens)} s ON s.tk = x.tk)"""


COUNTRY_SUMMARY_TOKEN_SQL = PUBLISHED + f"""
SELECT name AS country, titles, movies, series FROM {_token_counts('country', _CT, True)}"""

TOP_DIRECTORS_TOKEN_SQL = PUBLISHED + f"""
SELECT name AS director, titles FROM {_token_counts('director', _DT, True)} ORDER BY titles DESC, director LIMIT 10"""

TOP_CATEGORIES_TOKEN_SQL = PUBLISHED + f"""
SELECT name AS category, titles FROM {_token_counts('category', _GT, False)} ORDER BY titles DESC, category LIMIT 15"""

MARKET_FORMAT_MIX_TOKEN_SQL = PUBLISHED + f"""
SELECT l.name AS country, sum(f.movie)::BIGINT AS movies, sum(f.series)::BIGINT AS series, count(*)::BIGINT AS titles
FROM facts f JOIN {_CT} t ON f.country = t.cell
JOIN (VALUES ('valdoria', 'Valdoria'), ('arcor', 'Arcor'), ('ardu', 'Ardu'), ('arhalta', 'Arhalta'), ('belgi', 'Belgi'))
  l(tk, name) ON l.tk = t.tk
GROUP BY l.name ORDER BY titles DESC"""

TOP_GENRES_BY_COUNTRY_TOKEN_SQL = PUBLISHED + f"""
SELECT country, category, titles FROM (
  SELECT l.name AS country, s.spelling AS category, count(*)::BIGINT AS titles,
    row_number() OVER (PARTITION BY l.name ORDER BY count(*) DESC, s.spelling) AS rn
  FROM facts f JOIN {_CT} ct ON f.country = ct.cell
  JOIN (VALUES ('valdoria', 'Valdoria'), ('arcor', 'Arcor'), ('ardu', 'Ardu')) l(tk, name) ON l.tk = ct.tk
  JOIN {_GT} gt ON f.category = gt.cell
  JOIN {_spelling('category', _GT)} s ON s.tk = gt.tk
  WHERE f.country_k IS NOT NULL AND f.category_k IS NOT NULL
  GROUP BY l.name, s.spelling) WHERE rn <= 3"""

COUNTRY_GENRE_MATRIX_SQL = PUBLISHED + f"""
SELECT cs.spelling AS country, gs.spelling AS category, count(*)::BIGINT AS titles
FROM facts f JOIN {_CT} ct ON f.country = ct.cell JOIN {_GT} gt ON f.category = gt.cell
JOIN {_spelling('country', _CT)} cs ON cs.tk = ct.tk JOIN {_spelling('category', _GT)} gs ON gs.tk = gt.tk
WHERE ct.tk <> 'unknown' AND f.country_k IS NOT NULL AND f.category_k IS NOT NULL
GROUP BY cs.spelling, gs.spelling"""

RUNTIME_BY_COUNTRY_SQL = PUBLISHED + f"""
SELECT s.spelling AS country, x.n::BIGINT AS movies, (((x.m * 20000 + x.n) // (2 * x.n) + 500) // 1000) / 10.0
  AS avg_minutes FROM (
  SELECT t.tk, count(*) AS n, sum({_MINUTES}) AS m FROM facts f JOIN {_CT} t ON f.country = t.cell
  WHERE t.tk <> 'unknown' AND {_fold('f.type')} = 'movie' AND contains({_fold('f.duration')}, 'min')
  GROUP BY t.tk) x JOIN {_spelling('country', _CT)} s ON s.tk = x.tk"""

RATING_BY_COUNTRY_SQL = PUBLISHED + f"""
SELECT s.spelling AS country, r.rating, count(*)::BIGINT AS titles
FROM facts f JOIN {_CT} t ON f.country = t.cell
JOIN (SELECT {_fold('rating')} AS rk, arg_min(rating, first_seq) AS rating FROM facts GROUP BY 1) r
  ON r.rk = {_fold('f.rating')}
JOIN {_spelling('country', _CT)} s ON s.tk = t.tk
WHERE t.tk <> 'unknown' GROUP BY s.spelling, r.rating"""

GENRE_TREND_BY_YEAR_SQL = PUBLISHED + f"""
SELECT x.y AS year_added, s.spelling AS category, x.titles, ((x.titles * 20000 + t.n) // (2 * t.n)) / 100.0 AS share_pct
FROM (SELECT year(f.date_added)::INT AS y, g.tk, count(*)::BIGINT AS titles FROM facts f JOIN {_GT} g ON f.category = g.cell
      WHERE f.date_added IS NOT NULL AND f.category_k IS NOT NULL GROUP BY 1, 2) x
JOIN (SELECT year(date_added)::INT AS y, count(*) AS n FROM facts WHERE date_added IS NOT NULL GROUP BY 1) t ON t.y = x.y
JOIN {_spelling('category', _GT)} s ON s.tk = x.tk"""

COUNTRY_GROWTH_BY_YEAR_SQL = PUBLISHED + f"""
SELECT s.spelling AS country, y.y AS year_added, y.titles, coalesce(p.titles, 0)::BIGINT AS previous_titles,
  (y.titles - coalesce(p.titles, 0))::BIGINT AS change
FROM (SELECT year(f.date_added)::INT AS y, t.tk, count(*)::BIGINT AS titles FROM facts f JOIN {_CT} t ON f.country = t.cell
      WHERE f.date_added IS NOT NULL AND f.country_k IS NOT NULL AND t.tk <> 'unknown' GROUP BY 1, 2) y
LEFT JOIN (SELECT year(f.date_added)::INT AS y, t.tk, count(*)::BIGINT AS titles FROM facts f JOIN {_CT} t
      ON f.country = t.cell WHERE f.date_added IS NOT NULL AND f.country_k IS NOT NULL GROUP BY 1, 2) p
  ON p.tk = y.tk AND p.y = y.y - 1
JOIN {_spelling('country', _CT)} s ON s.tk = y.tk"""

DIRECTOR_GENRE_PROFILE_SQL = PUBLISHED + f"""
SELECT ds.spelling AS director, gs.spelling AS category, count(*)::BIGINT AS titles
FROM facts f JOIN {_DT} d ON f.director = d.cell JOIN {_GT} g ON f.category = g.cell
JOIN {_spelling('director', _DT)} ds ON ds.tk = d.tk JOIN {_spelling('category', _GT)} gs ON gs.tk = g.tk
WHERE d.tk <> 'unknown' GROUP BY d.tk, g.tk, ds.spelling, gs.spelling"""

COPRODUCTION_PARTNERS_SQL = PUBLISHED + f"""
SELECT a.spelling AS country, b.spelling AS partner, count(*)::BIGINT AS titles
FROM facts f JOIN {_CT} x ON f.country = x.cell JOIN {_CT} y ON f.country = y.cell
JOIN {_spelling('country', _CT)} a ON a.tk = x.tk JOIN {_spelling('country', _CT)} b ON b.tk = y.tk
WHERE x.tk <> 'unknown' AND y.tk <> 'unknown' AND x.tk <> y.tk AND a.spelling < b.spelling
GROUP BY x.tk, y.tk, a.spelling, b.spelling"""

AUDIENCE_GROUPS_SQL = PUBLISHED + f"""
SELECT CASE WHEN {_fold('rating')} IN ('tv-ma', 'r', 'nc-17') THEN 'Core Adulto'
    WHEN {_fold('rating')} IN ('tv-14', 'pg-13', 'tv-pg', 'pg') THEN 'Core Juvenil/Familiar'
    WHEN {_fold('rating')} IN ('tv-y', 'tv-y7', 'g', 'tv-g') THEN 'Core Infantil' ELSE 'Desconocido' END AS audience,
  sum(movie)::BIGINT AS movies, sum(series)::BIGINT AS series, count(*)::BIGINT AS titles FROM facts GROUP BY 1"""

ADDITIONS_BY_QUARTER_WEEKDAY_SQL = PUBLISHED + """
SELECT quarter(date_added)::INT AS quarter, dayname(date_added) AS weekday_name, count(*)::BIGINT AS titles
FROM facts WHERE date_added IS NOT NULL GROUP BY 1, 2"""

RELEASE_TO_ADDITION_LAG_SQL = PUBLISHED + """
SELECT (year(date_added) - release_year)::INT AS lag_years, sum(movie)::BIGINT AS movies,
  sum(series)::BIGINT AS series, count(*)::BIGINT AS titles FROM facts WHERE date_added IS NOT NULL GROUP BY 1"""

CATALOG_FULL_SQL = PUBLISHED + """
SELECT fid AS fact_id, title, type, director, country, category, rating, duration, date_added FROM facts"""

VIEW_PREVIEW_SQL = PUBLISHED + """
SELECT fid AS fact_id, title, type, director, country, category, rating, duration, date_added FROM facts
ORDER BY source_seq, first_seq, fid LIMIT 5"""

DIM_DIRECTOR_SQL = STAGE + "\nSELECT director_name FROM dim_director"
DIM_COUNTRY_SQL = STAGE + "\nSELECT country_name FROM dim_country"
DIM_CATEGORY_SQL = STAGE + "\nSELECT category_name FROM dim_category"
DIM_CONTENT_SQL = STAGE + "\nSELECT show_id, type, title, rating, duration, description, first_seq FROM dim_content"
DIM_DATE_SQL = STAGE + """
SELECT date_added, year(date_added)::INT AS year_added, month(date_added)::INT AS month_added,
  monthname(date_added) AS month_name, quarter(date_added)::INT AS quarter, dayname(date_added) AS weekday_name
FROM dim_date"""

FACT_CATALOG_SQL = STAGE + """
SELECT show_id, title, director, country, category, date_added, release_year, source_seq FROM fact_all"""

DUPLICATE_REPORT_SQL = STAGE + """
SELECT show_id, title, release_year, row_num::BIGINT AS row_num FROM numbered WHERE row_num > 1"""

DUPLICATE_PURGE_SQL = STAGE + """
SELECT show_id, title, director, country, category, date_added, release_year, source_seq FROM facts"""

DROP_CORRUPT_ROWS_SQL = f"""
SELECT * FROM catalog_raw WHERE NOT coalesce({_fold('rating')} LIKE '%min%', false)"""

FILL_BLANK_DEFAULTS_SQL = STAGE + "\nSELECT * FROM staged"

UNPARSED_DATES_REPORT_SQL = STAGE + f"""
SELECT source_seq, show_id, date_added FROM staged
WHERE date_added IS NOT NULL AND trim(date_added, ' ') <> '' AND {_parse_date('date_added')} IS NULL"""

CHECK_YEAR_RANGE_SQL = STAGE + """
SELECT show_id, title, release_year, source_seq FROM facts WHERE release_year NOT BETWEEN 1895 AND 2026"""

CHECK_DOMAIN_SQL = STAGE + f"""
SELECT first_seq, show_id, title, type FROM dim_content
WHERE type IS NOT NULL AND {_fold('type')} NOT IN ('movie', 'tv show')"""

UPDATE_REPEAT_REPORT_SQL = """
SELECT batch_id, show_id, exported_at, received_at, count(*)::BIGINT AS copies FROM catalog_updates
GROUP BY batch_id, exported_at, received_at, show_id, type, title, director, country, date_added, release_year,
  rating, duration, listed_in, description HAVING count(*) > 1"""

REMOVAL_REQUEST_DEDUP_SQL = f"""
SELECT dimension, r.member, r.removal_id AS first_removal_id, r.requested_at AS first_requested_at,
  requests::BIGINT AS requests FROM (
  SELECT dimension, arg_min(struct_pack(member := trim(member, ' '), removal_id, requested_at),
    struct_pack(t := requested_at, i := removal_id)) AS r, count(*) AS requests
  FROM removals WHERE member IS NOT NULL GROUP BY dimension, {_fold("trim(member, ' ')")})"""


_CATALOG = "show_id, type, title, director, country, date_added, release_year, rating, duration, listed_in, description"

INCREMENTAL_BATCH_MERGE_SQL = f"""
WITH states AS (
  SELECT {_CATALOG}, 0::BIGINT AS batch_id, NULL::TIMESTAMPTZ AS exported_at, NULL::TIMESTAMPTZ AS received_at,
    source_seq FROM catalog_raw WHERE show_id IS NOT NULL
  UNION ALL
  SELECT {_CATALOG}, batch_id, exported_at, received_at, NULL::BIGINT AS source_seq
  FROM catalog_updates WHERE show_id IS NOT NULL)
SELECT {_CATALOG}, batch_id AS last_batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY batch_id DESC, exported_at DESC NULLS LAST,
    received_at DESC NULLS LAST, source_seq DESC NULLS LAST,
    {", ".join(c + " DESC NULLS LAST" for c in _CATALOG.split(", "))}) AS rn FROM states) WHERE rn = 1"""

SURROGATE_KEY_ASSIGNMENT_SQL = STAGE + """
SELECT director_name, (row_number() OVER (ORDER BY first_seq, director_name))::BIGINT AS director_id, first_seq
FROM (SELECT arg_min(director, struct_pack(s := source_seq, d := director)) AS director_name,
        min(source_seq) AS first_seq FROM rows GROUP BY """ + _fold("director") + ")"

CHECK_NOT_NULL_SQL = STAGE + """
SELECT table_name, column_name, violations FROM (
  SELECT 'dim_content' AS table_name, 'show_id' AS column_name, count(*) FILTER (show_id IS NULL) AS violations FROM dim_content
  UNION ALL SELECT 'dim_content', 'type', count(*) FILTER (type IS NULL) FROM dim_content
  UNION ALL SELECT 'dim_content', 'title', count(*) FILTER (title IS NULL) FROM dim_content
  UNION ALL SELECT 'dim_content', 'rating', count(*) FILTER (rating IS NULL) FROM dim_content
  UNION ALL SELECT 'fact_catalog', 'release_year', count(*) FILTER (release_year IS NULL) FROM facts)
WHERE violations > 0"""

CHECK_LENGTH_SQL = STAGE + """
SELECT * FROM (
  SELECT 'dim_content' AS table_name, 'show_id' AS column_name, show_id AS value, length(show_id)::INT AS value_length,
    20 AS max_length FROM dim_content
  UNION ALL SELECT 'dim_content', 'type', type, length(type)::INT, 20 FROM dim_content
  UNION ALL SELECT 'dim_content', 'title', title, length(title)::INT, 250 FROM dim_content
  UNION ALL SELECT 'dim_content', 'rating', rating, length(rating)::INT, 20 FROM dim_content
  UNION ALL SELECT 'dim_content', 'duration', duration, length(duration)::INT, 50 FROM dim_content
  UNION ALL SELECT 'dim_director', 'director_name', director_name, length(director_name)::INT, 150 FROM dim_director
  UNION ALL SELECT 'dim_country', 'country_name', country_name, length(country_name)::INT, 100 FROM dim_country
  UNION ALL SELECT 'dim_category', 'category_name', category_name, length(category_name)::INT, 100 FROM dim_category)
WHERE value_length > max_length"""

CHECK_UNIQUE_SQL = STAGE + f"""
SELECT 'dim_content' AS table_name, 'show_id' AS column_name, min(show_id) AS value, count(*)::BIGINT AS occurrences
FROM dim_content WHERE show_id IS NOT NULL GROUP BY {_fold('show_id')} HAVING count(*) > 1"""


def statements() -> dict[str, str]:
    """Query name -> DuckDB statement over the input tables."""
    return {
        "additions_by_year": ADDITIONS_BY_YEAR_SQL,
        "additions_by_year_type": ADDITIONS_BY_YEAR_TYPE_SQL,
        "monthly_seasonality": MONTHLY_SEASONALITY_SQL,
        "monthly_seasonality_by_year": MONTHLY_SEASONALITY_BY_YEAR_SQL,
        "type_distribution": TYPE_DISTRIBUTION_SQL,
        "coproduction_split": COPRODUCTION_SPLIT_SQL,
        "country_summary": COUNTRY_SUMMARY_SQL,
        "top_countries": TOP_COUNTRIES_SQL,
        "top_directors": TOP_DIRECTORS_SQL,
        "top_categories": TOP_CATEGORIES_SQL,
        "market_format_mix": MARKET_FORMAT_MIX_SQL,
        "avg_runtime_by_year": AVG_RUNTIME_BY_YEAR_SQL,
        "rating_breakdown": RATING_BREAKDOWN_SQL,
        "duration_segments": DURATION_SEGMENTS_SQL,
        "classify_duration": CLASSIFY_DURATION_SQL,
        "top_genres_by_country": TOP_GENRES_BY_COUNTRY_SQL,
        "member_bridge_substring": MEMBER_BRIDGE_SUBSTRING_SQL,
        "member_bridge_token": MEMBER_BRIDGE_TOKEN_SQL,
        "country_summary_token": COUNTRY_SUMMARY_TOKEN_SQL,
        "top_directors_token": TOP_DIRECTORS_TOKEN_SQL,
        "top_categories_token": TOP_CATEGORIES_TOKEN_SQL,
        "market_format_mix_token": MARKET_FORMAT_MIX_TOKEN_SQL,
        "top_genres_by_country_token": TOP_GENRES_BY_COUNTRY_TOKEN_SQL,
        "country_genre_matrix": COUNTRY_GENRE_MATRIX_SQL,
        "runtime_by_country": RUNTIME_BY_COUNTRY_SQL,
        "rating_by_country": RATING_BY_COUNTRY_SQL,
        "release_to_addition_lag": RELEASE_TO_ADDITION_LAG_SQL,
        "genre_trend_by_year": GENRE_TREND_BY_YEAR_SQL,
        "country_growth_by_year": COUNTRY_GROWTH_BY_YEAR_SQL,
        "director_genre_profile": DIRECTOR_GENRE_PROFILE_SQL,
        "coproduction_partners": COPRODUCTION_PARTNERS_SQL,
        "audience_groups": AUDIENCE_GROUPS_SQL,
        "additions_by_quarter_weekday": ADDITIONS_BY_QUARTER_WEEKDAY_SQL,
        "catalog_full": CATALOG_FULL_SQL,
        "view_preview": VIEW_PREVIEW_SQL,
        "dim_director": DIM_DIRECTOR_SQL,
        "dim_country": DIM_COUNTRY_SQL,
        "dim_category": DIM_CATEGORY_SQL,
        "dim_content": DIM_CONTENT_SQL,
        "dim_date": DIM_DATE_SQL,
        "fact_catalog": FACT_CATALOG_SQL,
        "duplicate_report": DUPLICATE_REPORT_SQL,
        "duplicate_purge": DUPLICATE_PURGE_SQL,
        "drop_corrupt_rows": DROP_CORRUPT_ROWS_SQL,
        "fill_blank_defaults": FILL_BLANK_DEFAULTS_SQL,
        "unparsed_dates_report": UNPARSED_DATES_REPORT_SQL,
        "check_year_range": CHECK_YEAR_RANGE_SQL,
        "check_domain": CHECK_DOMAIN_SQL,
        "update_repeat_report": UPDATE_REPEAT_REPORT_SQL,
        "removal_request_dedup": REMOVAL_REQUEST_DEDUP_SQL,
        "incremental_batch_merge": INCREMENTAL_BATCH_MERGE_SQL,
        "surrogate_key_assignment": SURROGATE_KEY_ASSIGNMENT_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_length": CHECK_LENGTH_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
    }
