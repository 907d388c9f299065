"""DuckDB reference queries for the ``personal`` jobs."""

from reelrank.plans.ingest_sql import FLATTEN_CREDITS
from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    GENRE_RANKING,
    MOVIE_FILMS,
    LATEST_RATINGS,
    TEXT_INDEX,
    place,
    build_query,
)

_RATED_FILMS = """
rated AS (
  SELECT user_id, id, row_order AS seed, genres, max(rating) >= 4 AS is_liked
  FROM standing JOIN movie_films USING (movie_id) GROUP BY user_id, id, row_order, genres)"""

_CO_RATING = f"""
units AS (
  SELECT *, rating / sqrt(sum(rating ^ 2) OVER (PARTITION BY movie_id)) AS weight FROM known),
co_rated AS (
  SELECT a.movie_id, {place("sum(a.weight * b.weight)", "b.movie_id", "a.movie_id")} AS rank,
    b.movie_id AS neighbor_id, count(*) AS n_common, sum(a.weight * b.weight) AS cosine
  FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING n_common >= 3 QUALIFY rank <= 30),
picks AS (
  SELECT user_id, {place("sum(cosine)", "movie_id", "user_id")} AS rank, movie_id,
    sum(cosine) AS score, count(*) AS n_sources
  FROM (
    SELECT user_id, neighbor_id AS movie_id, cosine FROM known JOIN co_rated USING (movie_id)
    WHERE rating >= 4
  ) ANTI JOIN known USING (user_id, movie_id) GROUP BY user_id, movie_id QUALIFY rank <= 10)"""

_KNOWN_RATINGS = "known AS (SELECT * FROM standing)"

PERSONAL_GENRE_PICKS = build_query(
    CATALOG,
    GENRE_RANKING,
    MOVIE_FILMS,
    LATEST_RATINGS,
    _RATED_FILMS,
    """
    favourites AS (
      SELECT user_id, genre
      FROM (SELECT user_id, unnest(list_distinct(genres)) AS genre FROM rated WHERE is_liked)
      GROUP BY user_id, genre
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)""",
    f"""
    SELECT user_id, {place("weighted_rating", "row_order", "user_id")} AS rank, genre, row_order,
      weighted_rating
    FROM favourites JOIN (SELECT * EXCLUDE (rank) FROM genre_ranking) USING (genre)
    ANTI JOIN rated USING (user_id, id) QUALIFY rank <= 10""",
)

CONTENT_PICKS_FOR_USERS = build_query(
    CATALOG,
    CORPUS,
    TEXT_INDEX,
    MOVIE_FILMS,
    LATEST_RATINGS,
    _RATED_FILMS,
    """
    offers AS (
      SELECT user_id, row_order, corpus.id, cosine
      FROM rated JOIN candidates USING (seed) JOIN corpus ON row_order = neighbor
      WHERE is_liked AND cosine > 0)""",
    f"""
    SELECT user_id, {place("sum(cosine)", "row_order", "user_id")} AS rank, row_order,
      sum(cosine) AS score, count(*) AS n_sources
    FROM offers ANTI JOIN rated USING (user_id, id)
    GROUP BY user_id, row_order QUALIFY rank <= 10""",
)

CO_RATING_NEIGHBORS = build_query(
    LATEST_RATINGS, _KNOWN_RATINGS, _CO_RATING, "SELECT * FROM co_rated"
)

CO_RATING_PICKS = build_query(
    LATEST_RATINGS, _KNOWN_RATINGS, _CO_RATING, "SELECT * FROM picks"
)

FINAL_RECOMMENDATIONS = build_query(
    CATALOG,
    MOVIE_FILMS,
    LATEST_RATINGS,
    _RATED_FILMS,
    """
    users AS (
      SELECT user_id FROM ratings UNION SELECT user_id FROM genre_requests
      UNION SELECT user_id FROM title_requests)""",
    f"""
    entries AS (
      SELECT user_id, id, rank AS content_rank
      FROM ({CONTENT_PICKS_FOR_USERS}) JOIN catalog USING (row_order)
      UNION ALL BY NAME SELECT user_id, id, rank AS co_rating_rank
      FROM ({CO_RATING_PICKS}) JOIN movie_films USING (movie_id)
      UNION ALL BY NAME SELECT user_id, id, rank::BIGINT AS chart_rank
      FROM users, ranking WHERE user_id IS NOT NULL)""",
    """
    ranks AS (
      SELECT user_id, id, min(content_rank) AS content_rank, min(co_rating_rank) AS co_rating_rank,
        min(chart_rank) AS chart_rank
      FROM entries ANTI JOIN rated USING (user_id, id) GROUP BY user_id, id)""",
    """
    fused AS (
      SELECT *, coalesce(1 / (60 + content_rank), 0) + coalesce(1 / (60 + co_rating_rank), 0)
        + coalesce(1 / (60 + chart_rank), 0) AS score
      FROM ranks)""",
    f"""
    SELECT user_id, {place("score", "id", "user_id")} AS rank, id AS film_id, title, score,
      content_rank, co_rating_rank, chart_rank
    FROM fused JOIN films USING (id) QUALIFY rank <= 10""",
)

RECOMMENDER_BACKTEST = build_query(
    LATEST_RATINGS,
    """
    held_out AS (
      SELECT user_id, arg_max(movie_id, (rated_at, movie_id)) AS movie_id FROM standing
      GROUP BY user_id HAVING count(*) >= 5)""",
    "known AS (SELECT * FROM standing ANTI JOIN held_out USING (user_id, movie_id))",
    _CO_RATING,
    """
    popular AS (
      SELECT user_id, movie_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank
      FROM (
        SELECT * FROM (SELECT user_id FROM held_out),
          (SELECT movie_id, count(*) AS n FROM known GROUP BY movie_id)
      ) ANTI JOIN known USING (user_id, movie_id) QUALIFY rank <= 10)""",
    " UNION ALL ".join(
        f"""
        SELECT '{method}' AS method, count(*) AS n_users, count(rank) AS n_hits,
          avg((rank IS NOT NULL)::DOUBLE) AS hit_rate, avg(coalesce(1 / rank, 0)) AS mrr
        FROM held_out LEFT JOIN {table} USING (user_id, movie_id)"""
        for method, table in (("most_rated", "popular"), ("co_rating", "picks"))
    ),
)

FAVOURITE_PEOPLE_PICKS = build_query(
    CATALOG,
    MOVIE_FILMS,
    LATEST_RATINGS,
    _RATED_FILMS,
    f"""
    people AS (
      SELECT DISTINCT film_id AS id, person_id FROM ({FLATTEN_CREDITS})
      WHERE job IN ('Director', 'Actor')),
    favourites AS (
      SELECT user_id, person_id, count(*) AS weight FROM rated JOIN people USING (id)
      WHERE is_liked GROUP BY user_id, person_id HAVING weight >= 2)""",
    f"""
    SELECT user_id, {place("sum(weight)", "vote_count DESC, row_order", "user_id")} AS rank,
      row_order, sum(weight)::BIGINT AS score,
      first(person_id ORDER BY weight DESC, person_id) AS person_id
    FROM favourites JOIN people USING (person_id) JOIN films USING (id)
    ANTI JOIN rated USING (user_id, id)
    GROUP BY user_id, row_order, vote_count QUALIFY rank <= 10""",
)
