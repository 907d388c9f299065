"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from reelrank.plans.charts_sql import TOP_BY_GENRE
from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    GENRE_RANKING,
    MOVIE_FILMS,
    RECOMMENDATIONS,
    RESOLVED_REQUESTS,
    LATEST_RATINGS,
    TEXT_INDEX,
    UPDATED_FILMS,
    best_matches,
    place,
    ranking,
    build_query,
)

GENRE_RESPONSES = f"""
SELECT request_id, rank, requested_at, row_order, title, year
FROM (SELECT DISTINCT * FROM genre_requests) LEFT JOIN ({TOP_BY_GENRE}) USING (genre)"""

TITLE_RESPONSES = build_query(
    CATALOG,
    CORPUS,
    TEXT_INDEX,
    RECOMMENDATIONS,
    RESOLVED_REQUESTS,
    """
    SELECT request_id, rank, requested_at, status, seed, row_order, title, weighted_rating
    FROM resolved LEFT JOIN recommendations USING (seed)""",
)

UPDATED_TOP_CHART = build_query(
    CATALOG,
    UPDATED_FILMS,
    f"""
    SELECT rank, id, title, vote_count, vote_average, weighted_rating
    FROM ({ranking("updated_films", "id")}) WHERE rank <= 250""",
)

NEW_FILM_NEIGHBORS = build_query(
    CATALOG,
    CORPUS,
    TEXT_INDEX,
    UPDATED_FILMS,
    """
    arrivals AS (
      SELECT * FROM updates ANTI JOIN corpus USING (id)
      WHERE id IS NOT NULL AND removed IS NOT TRUE)""",
    f"""
    SELECT update_id, rank, id, row_order AS neighbor, cosine
    FROM ({best_matches("arrivals", "update_id", "description")}) JOIN arrivals USING (update_id)
    WHERE rank <= 30""",
)

VOTE_TOTALS = build_query(
    LATEST_RATINGS,
    """
    SELECT movie_id, count(*) AS vote_count, avg(rating) AS vote_average,
      max(rated_at) AS last_rated_at
    FROM standing GROUP BY movie_id""",
)

WEEKLY_CHARTS = build_query(
    LATEST_RATINGS,
    f"""
    SELECT week_start, {place("count(DISTINCT user_id)", "movie_id", "week_start")} AS rank,
      movie_id, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, date_trunc('week', rated_at)::DATE AS week_start FROM votes)
    GROUP BY week_start, movie_id QUALIFY rank <= 20""",
)

REQUEST_SESSIONS = build_query(
    """
    requests AS (
      SELECT 'genre' AS kind, request_id, user_id, requested_at FROM genre_requests
      UNION SELECT 'title', request_id, user_id, requested_at FROM title_requests)""",
    """
    gaps AS (
      SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at)
        AS gap
      FROM requests WHERE user_id IS NOT NULL)""",
    """
    numbered AS (
      SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY requested_at) AS sitting
      FROM gaps)""",
    """
    SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
      count(*) FILTER (kind = 'genre') AS n_genre_requests,
      count(*) FILTER (kind = 'title') AS n_title_requests
    FROM numbered GROUP BY user_id, sitting""",
)

FOLLOW_UP_COUNTS = build_query(
    CATALOG,
    GENRE_RANKING,
    MOVIE_FILMS,
    LATEST_RATINGS,
    """
    shown AS (
      SELECT genre, movie_id, rank FROM genre_ranking JOIN movie_films USING (row_order)
      WHERE rank <= 20)""",
    """
    SELECT request_id, asked.user_id, count(DISTINCT movie_id) AS n_rated,
      count(DISTINCT movie_id) FILTER (rank IS NOT NULL) AS n_followed
    FROM genre_requests asked
    LEFT JOIN votes ON votes.user_id = asked.user_id
      AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
    LEFT JOIN shown USING (genre, movie_id)
    WHERE asked.user_id IS NOT NULL GROUP BY request_id, asked.user_id""",
)
