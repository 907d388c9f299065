"""DuckDB reference queries for the ``profile`` jobs with exact results."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    finite,
    integer,
    names,
    records,
    build_query,
    truncate,
)
from reelrank.sources.schemas import CATALOG_COLUMNS

_NUMERIC_COLUMNS = ("revenue", "runtime", "vote_average", "vote_count")


def _unpivot(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT row_order, '{name}' AS column_name, {finite(f'{name}::DOUBLE')} AS x FROM {table}"
        for name in columns
    )


PREVIEW_CATALOG = f"""
SELECT (row_number() OVER (ORDER BY row_order) - 1)::INTEGER AS position, row_order, id, title,
  {names("genres")} AS genres, release_date, vote_count
FROM movies_metadata QUALIFY position < 30"""

VOTE_COUNT_SERIES = build_query(
    CATALOG,
    """
    SELECT row_number() OVER (ORDER BY row_order) - 1 AS position, row_order, vote_count
    FROM catalog""",
)

STAGE_SHAPES = build_query(
    CATALOG,
    CORPUS,
    """
    SELECT 'raw_catalog' AS stage, count(*) AS n_rows, 24 AS n_cols FROM catalog
    UNION ALL SELECT 'clean_catalog', count(id), 10 FROM catalog
    UNION ALL SELECT 'qualified', count(*), 8 FROM ranking
    UNION ALL SELECT 'corpus', count(*), 8 FROM corpus""",
)

PROFILE_CATALOG = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
      count(*) AS n_rows, count({finite(name) if data_type == "double" else name}) AS non_null
    FROM movies_metadata"""
    for column_no, (name, data_type) in enumerate(CATALOG_COLUMNS.items(), 1)
)

NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
  max(x) AS max_value
FROM (SELECT unnest({list(_NUMERIC_COLUMNS)}) AS column_name)
LEFT JOIN ({_unpivot("movies_metadata", _NUMERIC_COLUMNS)}) USING (column_name) GROUP BY column_name"""

CORRELATION_MATRIX = build_query(
    CATALOG,
    f"cells AS ({_unpivot('catalog', (*_NUMERIC_COLUMNS, 'year'))})",
    f"labels AS (SELECT unnest({[*_NUMERIC_COLUMNS, 'year']}) AS name)",
    """
    SELECT col_a, col_b, count(a + b) AS n_rows, nullif(corr(a, b), 'NaN'::DOUBLE) AS corr
    FROM (SELECT a.name AS col_a, b.name AS col_b FROM labels a, labels b) LEFT JOIN (
      SELECT a.column_name AS col_a, b.column_name AS col_b, a.x AS a, b.x AS b
      FROM cells a JOIN cells b USING (row_order)
    ) USING (col_a, col_b) GROUP BY col_a, col_b""",
)

RATING_BY_VOTE_COUNT = build_query(
    CATALOG,
    """
    SELECT vote_count, count(*) AS n_rows, count(vote_average) AS n_rated,
      avg(vote_average) AS mean_rating
    FROM catalog WHERE vote_count <= 100 GROUP BY vote_count""",
)

DISTINCT_GENRES = build_query(
    CATALOG,
    """
    SELECT genre,
      row_number() OVER (ORDER BY min([row_order, list_position(genres, genre)])) AS first_seen,
      count(*) AS n_rows, count(id) AS n_valid_id,
      count(vote_average) FILTER (vote_count >= m) AS n_qualified
    FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM catalog), priors GROUP BY genre""",
)

PARSE_RECORD_LISTS = f"""
SELECT row_order, column_name,
  CASE WHEN listed IS NULL THEN 'missing' WHEN {records("listed")} IS NULL THEN 'unreadable'
       ELSE 'ok' END AS status,
  {names("listed")} AS names
FROM movies_metadata UNPIVOT INCLUDE NULLS (
  listed FOR column_name IN (genres, production_companies, production_countries, spoken_languages))
"""

REPEATED_ID_AUDIT = f"""
SELECT id, count(*) AS n_rows, min(row_order) AS first_row_order,
  count(DISTINCT (
    title, genres, release_date, overview, tagline, popularity, vote_average, vote_count
  )) AS n_versions,
  min(coalesce(vote_count, 0)) AS min_votes, max(coalesce(vote_count, 0)) AS max_votes
FROM (SELECT * REPLACE ({integer("id")} AS id) FROM movies_metadata)
WHERE id IS NOT NULL GROUP BY id HAVING n_rows > 1"""

LINK_AUDIT = build_query(
    CATALOG,
    f"links AS (SELECT movie_id, {truncate('tmdb_id')} AS film_id FROM links_full)",
    """
    SELECT movie_id, film_id, movie_id IN (SELECT movie_id FROM links_small) AS in_small,
      count(row_order) AS n_matches, min(row_order) AS row_order,
      count(film_id) OVER (PARTITION BY film_id) AS n_links,
      CASE WHEN film_id IS NULL THEN 'no_id' WHEN n_matches = 0 THEN 'unmatched'
           WHEN n_matches = 1 THEN 'ok' ELSE 'ambiguous' END AS status
    FROM links LEFT JOIN catalog ON id = film_id GROUP BY movie_id, film_id""",
)
