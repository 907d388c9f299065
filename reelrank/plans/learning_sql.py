"""DuckDB reference query for the ``learning`` job with exact results."""

from reelrank.plans.inputs_sql import LATEST_RATINGS, build_query


def _bias_iteration_ctes(iteration: int) -> str:
    return f"""
    movies_{iteration} AS MATERIALIZED (
      SELECT movie_id, count(*) AS n, sum(excess - bias) / (10 + count(*)) AS bias
      FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
    users_{iteration} AS MATERIALIZED (
      SELECT user_id, count(*) AS n, sum(excess - bias) / (15 + count(*)) AS bias
      FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)"""


RATING_BIASES = build_query(
    LATEST_RATINGS,
    "centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS excess FROM standing)",
    "users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred)",
    *(_bias_iteration_ctes(iteration) for iteration in range(1, 11)),
    """
    SELECT 'movie' AS kind, movie_id AS entity_id, n AS n_ratings, bias FROM movies_10
    UNION ALL SELECT 'user', * FROM users_10""",
)
