"""DuckDB SQL reference queries for the jobs in ``recommendations``."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    IS_LINKED,
    RECOMMENDATIONS,
    RESOLVED_REQUESTS,
    TEXT_INDEX,
    UPDATED_FILMS,
    best_matches,
    place,
    priors,
    score,
    build_query,
)

_INDEX_CTES = (CATALOG, CORPUS, TEXT_INDEX)
_RECOMMENDATION_COLUMNS = (
    "row_order, title, vote_count, vote_average, year, weighted_rating"
)

SEARCH_TITLES = build_query(
    CATALOG,
    """
    SELECT row_order, title, year FROM catalog
    WHERE regexp_matches(title, '^the .* of |veldwarden|é', 'i')""",
)

RESOLVE_TITLES = build_query(
    CATALOG,
    CORPUS,
    RESOLVED_REQUESTS,
    """
    SELECT request_id, resolved.status, seed, title
    FROM resolved LEFT JOIN corpus ON row_order = seed""",
)

UNREACHABLE_TITLES = build_query(
    CATALOG,
    CORPUS,
    """
    patterns AS MATERIALIZED (
      SELECT DISTINCT title AS pattern FROM corpus
      WHERE try(regexp_matches('', title)) IS NOT NULL)""",
    """
    found AS (
      SELECT pattern, min(row_order) AS seed, min_by(title, row_order) AS seed_title
      FROM patterns LEFT JOIN corpus ON regexp_matches(title, pattern, 'i') GROUP BY pattern)""",
    """
    SELECT row_order, title, CASE
      WHEN title IS NULL THEN 'no_title' WHEN pattern IS NULL THEN 'invalid_pattern'
      WHEN seed IS NULL THEN 'not_found' WHEN seed_title = title THEN 'same_title'
      ELSE 'other_title' END AS reason, seed, seed_title
    FROM corpus LEFT JOIN found ON pattern = title WHERE seed IS DISTINCT FROM row_order""",
)

DESCRIPTION_SEARCH = build_query(
    *_INDEX_CTES,
    f"hits AS ({best_matches('(SELECT DISTINCT * FROM title_requests)', 'request_id', 'pattern')})",
    """
    SELECT request_id, rank, row_order, title, cosine FROM hits JOIN corpus USING (row_order)
    WHERE rank <= 10""",
)

SIMILAR_ITEMS = build_query(
    *_INDEX_CTES,
    RECOMMENDATIONS,
    f"""
    SELECT rank, seed, {_RECOMMENDATION_COLUMNS} FROM recommendations
    WHERE seed = (SELECT min(row_order) FROM corpus WHERE title ILIKE '%veldwarden%')""",
)

SIMILAR_ITEMS_FOR_ALL = build_query(
    *_INDEX_CTES,
    RECOMMENDATIONS,
    f"SELECT seed, rank, {_RECOMMENDATION_COLUMNS} FROM recommendations",
)


def _build_recommendations_query(films_table: str) -> str:
    return build_query(
        f"priors AS ({priors(films_table)})",
        f"corpus AS (SELECT * REPLACE (id AS row_order) FROM {films_table} WHERE {IS_LINKED})",
        TEXT_INDEX,
        RECOMMENDATIONS,
        "SELECT *, seed AS film_id, row_order AS recommended_id FROM recommendations",
    )


REFRESH_RECOMMENDATIONS = build_query(
    CATALOG,
    UPDATED_FILMS,
    f"old_lists AS ({_build_recommendations_query('films')})",
    f"new_lists AS ({_build_recommendations_query('updated_films')})",
    """
    SELECT film_id, recommended_id, a.rank AS old_rank, b.rank AS new_rank, b.weighted_rating, CASE
      WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
      WHEN old_rank = new_rank THEN 'same' ELSE 'moved' END AS change
    FROM old_lists a FULL JOIN new_lists b USING (film_id, recommended_id)""",
)

SIMILAR_ITEMS_LOCAL_PRIORS = build_query(
    *_INDEX_CTES,
    """
    gated AS (
      SELECT seed, row_order, cosine, vote_count, vote_average,
        round(quantile_cont(vote_count, 0.6) OVER (PARTITION BY seed), 9) AS m,
        avg(vote_average) OVER (PARTITION BY seed) AS c
      FROM related JOIN corpus ON neighbor = row_order)""",
    f"""
    SELECT seed, {place(score(), "row_order", "seed")} AS rank, row_order, cosine,
      {score()} AS weighted_rating
    FROM gated WHERE vote_count >= m AND vote_average IS NOT NULL QUALIFY rank <= 10""",
)

ANSWER_TITLE_REQUESTS = build_query(
    *_INDEX_CTES,
    RECOMMENDATIONS,
    RESOLVED_REQUESTS,
    f"""
    SELECT request_id, rank, status, seed, {_RECOMMENDATION_COLUMNS}
    FROM resolved LEFT JOIN recommendations USING (seed)""",
)

ANSWER_FROM_STORED_INDEX = build_query(
    f"by_title AS (SELECT * FROM ({ANSWER_TITLE_REQUESTS}) WHERE rank IS NOT NULL)",
    f"""
    found AS (
      SELECT request_id, rank, 'title' AS source, seed, row_order, title, weighted_rating AS score
      FROM by_title
      UNION ALL SELECT request_id, rank, 'description', NULL, row_order, title, cosine
      FROM ({DESCRIPTION_SEARCH}) ANTI JOIN by_title USING (request_id))""",
    """
    SELECT * REPLACE (coalesce(source, 'none') AS source)
    FROM (SELECT DISTINCT request_id FROM title_requests) LEFT JOIN found USING (request_id)""",
)

CORPUS_GAPS = build_query(
    CATALOG,
    CORPUS,
    RESOLVED_REQUESTS,
    """
    meant AS (
      SELECT pattern, min(row_order) AS row_order FROM patterns
      JOIN catalog ON regexp_matches(title, pattern, 'i') WHERE id IS NOT NULL GROUP BY pattern)""",
    """
    SELECT row_number() OVER (ORDER BY count(*) DESC, row_order) AS rank, row_order, id, title,
      count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
      max(requested_at) AS last_requested_at
    FROM resolved JOIN (SELECT DISTINCT request_id, pattern FROM title_requests) USING (request_id)
    JOIN meant USING (pattern) JOIN catalog USING (row_order)
    WHERE resolved.status = 'not_found' GROUP BY row_order, id, title""",
)
