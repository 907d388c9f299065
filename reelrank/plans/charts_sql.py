"""DuckDB SQL equivalents of the jobs in ``charts``."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    GENRE_RANKING,
    MOVIE_FILMS,
    LATEST_RATINGS,
    UPDATED_FILMS,
    place,
    ranking,
    score,
    build_query,
    truncate,
)

_GENRE_PRIORS = f"""
entries AS (
  SELECT * REPLACE ({truncate("vote_average")} AS vote_average), unnest(genres) AS genre FROM catalog),
genre_priors AS (
  SELECT genre, count(*) AS n_entries, round(quantile_cont(vote_count, 0.85), 9) AS m,
    avg(vote_average) AS c
  FROM entries GROUP BY genre)"""

_THRESHOLDS = " UNION ALL ".join(f"""
    SELECT {percentile} AS percentile, avg(vote_average) AS c,
      {truncate(f"round(quantile_cont(vote_count, {percentile / 100}), 9)")} AS m
    FROM catalog""" for percentile in (50, 60, 75, 85, 90, 95, 99))

TOP_CHART = build_query(
    CATALOG,
    """
    SELECT rank, row_order, title, year, genres, popularity, vote_average, vote_count,
      weighted_rating
    FROM ranking WHERE rank <= 250""",
)

FULL_RANKING = build_query(
    CATALOG,
    "SELECT rank::BIGINT AS rank, row_order, title, year, genres, weighted_rating FROM ranking",
)

CHART_PRIORS = build_query(
    CATALOG,
    """
    SELECT (SELECT count(*) FROM catalog) AS n_rows, m, c,
      (SELECT count(*) FROM catalog WHERE vote_count >= m) AS n_enough_votes,
      (SELECT count(*) FROM ranking) AS n_qualified,
      (SELECT count(*) FROM catalog WHERE vote_count > 433) AS n_over_433
    FROM priors""",
)

CHART_THRESHOLD_SWEEP = build_query(
    CATALOG,
    f"thresholds AS ({_THRESHOLDS})",
    f"""
    ranked AS (
      SELECT percentile, row_order, {place(score(), "row_order", "percentile")} AS rank
      FROM catalog, thresholds WHERE vote_count >= m AND vote_average IS NOT NULL)""",
    """
    usual AS (
      SELECT row_order, true AS is_usual FROM ranked WHERE percentile = 95 AND rank <= 250)""",
    """
    SELECT percentile, m, count(rank) AS n_qualified, arg_min(row_order, rank) AS best_row_order,
      (count(is_usual) FILTER (rank <= 250))::INTEGER AS n_shared
    FROM thresholds LEFT JOIN ranked USING (percentile) LEFT JOIN usual USING (row_order)
    GROUP BY percentile, m""",
)

TOP_BY_GENRE = build_query(
    CATALOG,
    GENRE_RANKING,
    """
    SELECT genre, rank, row_order, title, year, weighted_rating FROM genre_ranking
    WHERE rank <= 20""",
)

GENRE_CHART = f"SELECT * EXCLUDE (genre) FROM ({TOP_BY_GENRE}) WHERE genre = 'Crime'"

DECADE_GENRE_CHARTS = build_query(
    CATALOG,
    GENRE_RANKING,
    "dated AS (SELECT * EXCLUDE (rank), year // 10 * 10 AS decade FROM genre_ranking)",
    f"""
    SELECT genre, decade, {place("weighted_rating", "row_order", "genre, decade")} AS rank,
      row_order, title, weighted_rating
    FROM dated WHERE decade IS NOT NULL QUALIFY rank <= 20""",
)

ANSWER_GENRE_REQUESTS = f"""
SELECT request_id, rank, row_order, title, year
FROM (SELECT DISTINCT * FROM genre_requests) LEFT JOIN ({TOP_BY_GENRE}) USING (genre)"""

CHART_EXPORT = build_query(
    CATALOG,
    GENRE_RANKING,
    """
    SELECT 'overall' AS chart, rank, row_order, title, weighted_rating FROM ranking WHERE rank <= 15
    UNION ALL
    SELECT 'top10:' || genre, rank, row_order, title, weighted_rating FROM genre_ranking
    WHERE rank <= 10 AND genre IN ('Crime', 'Action', 'Romance')
    UNION ALL
    SELECT 'top20:' || genre, rank, row_order, title, weighted_rating FROM genre_ranking
    WHERE rank <= 20""",
)

GENRE_PRIORS = build_query(CATALOG, _GENRE_PRIORS, "SELECT * FROM genre_priors")

GENRE_LOCAL_CHART = build_query(
    CATALOG,
    _GENRE_PRIORS,
    f"""
    SELECT genre, {place(score(), "row_order", "genre")} AS rank, row_order, title, year,
      vote_count, vote_average, popularity, {score()} AS wr
    FROM entries JOIN genre_priors USING (genre)
    WHERE vote_count >= m AND vote_average IS NOT NULL QUALIFY rank <= 250""",
)

CHART_MOVERS = build_query(
    CATALOG,
    UPDATED_FILMS,
    f"earlier AS (SELECT id, rank AS old_rank FROM ({ranking('films', 'id')}) WHERE rank <= 250)",
    f"""
    later AS (
      SELECT id, rank AS new_rank FROM ({ranking("updated_films", "id")}) WHERE rank <= 250)""",
    """
    SELECT id, old_rank, new_rank, CASE
      WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
      WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down'
      ELSE 'same' END AS movement
    FROM earlier FULL JOIN later USING (id)""",
)

REGULAR_VOTER_CHART = build_query(
    CATALOG,
    MOVIE_FILMS,
    LATEST_RATINGS,
    """
    totals AS (
      SELECT movie_id, count(*) AS vote_count, avg(rating) AS vote_average
      FROM (SELECT * FROM standing QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
      GROUP BY movie_id)""",
    f"""
    SELECT rank, movie_id, title, vote_count, vote_average, weighted_rating
    FROM ({ranking("totals", "movie_id")})
    LEFT JOIN (SELECT movie_id, title FROM movie_films) USING (movie_id) WHERE rank <= 250""",
)
