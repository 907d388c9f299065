"""DuckDB reference queries for the ``ingest`` jobs."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    IS_LINKED,
    LATEST_RATINGS,
    UPDATED_FILMS,
    integer,
    integer_field,
    names,
    number,
    records,
    build_query,
    term_counts,
    text_field,
    typed,
    truncate,
)
from reelrank.sources.deliveries import LINK_COLUMNS
from reelrank.sources.schemas import CATALOG_COLUMNS

_FILM_COLUMNS = (
    "title, genres, year, overview, tagline, popularity, vote_average, vote_count"
)

_CSV_FIELD = r'(?:"(?:[^"]|"")*")?[^,\n]*'

DELIVERY_AUDIT = build_query(
    f"""
    files AS (
      SELECT file_id, file_name, kind,
        if(kind = 'links', {list(LINK_COLUMNS)}, {list(CATALOG_COLUMNS)}) AS expected,
        replace(ltrim(coalesce(content, ''), chr(65279)), chr(13) || chr(10), chr(10)) AS body,
        regexp_extract_all(body, '{_CSV_FIELD}(?:,{_CSV_FIELD})*') AS lines
      FROM export_files WHERE kind IN ('metadata', 'links'))""",
    f"""
    records AS (
      SELECT file_id, line, regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1) AS fields,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
      FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
      WHERE line <> '')""",
    """
    headed AS (
      SELECT file_id, file_name, kind, expected,
        list_transform(coalesce(fields, []), lambda name: trim(name, '"')) AS names
      FROM files LEFT JOIN (SELECT * FROM records WHERE is_header) USING (file_id))""",
    """
    SELECT file_id, file_name, kind, count(line) AS n_records,
      count(*) FILTER (len(fields) < len(names)) AS n_short,
      count(*) FILTER (len(fields) > len(names)) AS n_long,
      count(*) FILTER (contains(line, chr(10))) AS n_multiline,
      list_sort(list_filter(expected, lambda name: name NOT IN names)) AS missing_columns,
      list_sort(list_distinct(list_filter(names, lambda name: name NOT IN expected)))
        AS extra_columns
    FROM headed LEFT JOIN (SELECT * FROM records WHERE NOT is_header) USING (file_id)
    GROUP BY file_id, file_name, kind, expected, names""",
)

CLEAN_CATALOG = build_query(
    CATALOG, f"SELECT row_order, id, {_FILM_COLUMNS} FROM catalog WHERE id IS NOT NULL"
)

INVALID_ID_ROWS = f"""
SELECT row_order, id AS raw_id, title, genres, release_date FROM movies_metadata
WHERE {integer("id")} IS NULL"""

_COLUMN_NAMES = list(CATALOG_COLUMNS)
_CASTS_BY_TYPE = {"string": str, "double": number, "bigint": integer}
_RECOVERED_COLUMNS = ", ".join(
    f"{_CASTS_BY_TYPE[CATALOG_COLUMNS[target_col]](f'tail.{source_col}')} AS {target_col}"
    for target_col, source_col in zip(_COLUMN_NAMES[10:], _COLUMN_NAMES[1:])
)


def _all_null(alias: str, columns: list[str]) -> str:
    return f"({' AND '.join(f'{alias}.{name} IS NULL' for name in columns)})"


REPAIR_SPLIT_RECORDS = build_query(
    f"""
    mended AS (
      SELECT head.row_order, tail.row_order AS tail_row_order, head.id, head.genres, {_RECOVERED_COLUMNS},
        coalesce(head.overview || chr(10) || tail.adult, head.overview, tail.adult) AS overview
      FROM (SELECT *, lead(row_order) OVER (ORDER BY row_order) AS next FROM movies_metadata) head
      JOIN movies_metadata tail ON tail.row_order = head.next
      WHERE {integer("head.id")} IS NOT NULL AND {_all_null("head", _COLUMN_NAMES[10:])}
        AND {integer("tail.id")} IS NULL AND {_all_null("tail", _COLUMN_NAMES[14:])}
        AND NOT {_all_null("tail", _COLUMN_NAMES[:14])})""",
    f"SELECT row_order, tail_row_order, id, {_FILM_COLUMNS} FROM ({typed('mended')})",
)

EXPLODE_GENRES = build_query(
    CATALOG,
    """
    SELECT row_order, generate_subscripts(genres, 1)::INTEGER AS genre_no,
      unnest(genres) AS genre, title
    FROM catalog
    UNION ALL SELECT row_order, 0, NULL, title FROM catalog WHERE genres = []""",
)

FLATTEN_CREDITS = build_query(
    f"""
    listed AS (
      SELECT id, true AS acts, unnest({records("cast_list")}) AS role FROM movie_credits
      UNION ALL SELECT id, false, unnest({records("crew_list")}) FROM movie_credits)""",
    f"""
    SELECT {integer("id")} AS film_id, {integer_field("role", "id")} AS person_id,
      CASE WHEN acts THEN 'Actor' ELSE {text_field("role", "job")} END AS job,
      min({text_field("role", "name")}) AS name,
      min({integer_field("role", "order")}) FILTER (acts) AS billing
    FROM listed WHERE film_id IS NOT NULL AND person_id IS NOT NULL AND job IS NOT NULL
    GROUP BY ALL""",
)

CURRENT_RATINGS = build_query(
    LATEST_RATINGS, "SELECT user_id, movie_id, rating, rated_at, n_votes FROM standing"
)

FILM_PROFILES = build_query(
    CATALOG,
    LATEST_RATINGS,
    f"""
    people AS (
      SELECT film_id AS id, list(name ORDER BY person_id) FILTER (job = 'Director') AS directors,
        list(name ORDER BY billing NULLS LAST, person_id) FILTER (job = 'Actor') AS actors
      FROM ({FLATTEN_CREDITS}) WHERE name IS NOT NULL GROUP BY film_id)""",
    f"""
    tags AS (
      SELECT id, list(DISTINCT tag ORDER BY tag) AS keywords FROM (
        SELECT {integer("id")} AS id, unnest({names("keywords")}) AS tag FROM movie_keywords)
      GROUP BY id)""",
    f"""
    opinions AS (
      SELECT id, count(*) AS n_raters, avg(rating) AS mean_rating FROM (
        SELECT {truncate("tmdb_id")} AS id, rating FROM standing JOIN links_full USING (movie_id)
        QUALIFY row_number() OVER (PARTITION BY id, user_id ORDER BY rated_at DESC, rating DESC) = 1
      ) GROUP BY id)""",
    """
    SELECT id, title, year, genres, rank::BIGINT AS chart_rank,
      coalesce(directors, []) AS directors, coalesce(actors, []) AS actors,
      coalesce(keywords, []) AS keywords, coalesce(n_raters, 0) AS n_raters, mean_rating
    FROM films LEFT JOIN (SELECT row_order, rank FROM ranking) USING (row_order)
    LEFT JOIN people USING (id) LEFT JOIN tags USING (id) LEFT JOIN opinions USING (id)""",
)

CATALOG_UPSERT = build_query(
    CATALOG, UPDATED_FILMS, f"SELECT id, update_id, {_FILM_COLUMNS} FROM updated_films"
)

VOCABULARY_REFRESH = build_query(
    CATALOG,
    UPDATED_FILMS,
    f"old_terms AS ({term_counts('films', 'id', 'description')})",
    f"new_terms AS ({term_counts('updated_films', 'id', 'description')})",
    f"""
    SELECT term, count(*) FILTER (is_old) AS old_df, count(*) FILTER (NOT is_old) AS new_df
    FROM (SELECT *, true AS is_old FROM old_terms UNION ALL SELECT *, false FROM new_terms)
    WHERE {IS_LINKED} GROUP BY term HAVING old_df <> new_df""",
)
