"""DuckDB reference queries for the ``insights`` jobs."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    RECOMMENDATIONS,
    TEXT_INDEX,
    integer_field,
    place,
    records,
    build_query,
)

_RECOMMENDATION_CTES = (CATALOG, CORPUS, TEXT_INDEX, RECOMMENDATIONS)

_EDGES_CTE = """
steps AS (
  SELECT seed, row_order, rank, count(*) OVER (PARTITION BY seed) AS degree FROM recommendations
  WHERE seed <> row_order)"""

CANDIDATE_STATS = build_query(
    *_RECOMMENDATION_CTES,
    """
    SELECT seed, count(*)::INTEGER AS n_candidates, local_m, avg(vote_average) AS local_c,
      (count(vote_average) FILTER (vote_count >= local_m))::INTEGER AS n_passing
    FROM gated GROUP BY seed, local_m""",
)

SIMILARITY_REASONS = build_query(
    *_RECOMMENDATION_CTES,
    """
    shared AS (
      SELECT seed, listed.row_order, a.term, a.weight * b.weight AS contribution
      FROM recommendations listed JOIN weights a ON a.row_order = seed
      JOIN weights b ON b.row_order = listed.row_order AND b.term = a.term)""",
    f"""
    SELECT seed, row_order, {place("contribution", "term", "seed, row_order")} AS rank, term,
      contribution, contribution / sum(contribution) OVER (PARTITION BY seed, row_order) AS share
    FROM shared QUALIFY rank <= 3""",
)

RECOMMENDATION_EXPOSURE = build_query(
    *_RECOMMENDATION_CTES,
    _EDGES_CTE,
    """
    offers AS (
      SELECT seed, neighbor AS row_order, cosine FROM candidates WHERE seed <> neighbor)""",
    """
    SELECT row_order, title, vote_count, count(seed) AS n_candidate,
      count(*) FILTER (cosine = 0) AS n_filler, count(rank) AS n_recommended, min(rank) AS best_rank
    FROM corpus LEFT JOIN offers USING (row_order) LEFT JOIN steps USING (seed, row_order)
    GROUP BY row_order, title, vote_count""",
)

NEIGHBOR_GENRE_AGREEMENT = build_query(
    *_RECOMMENDATION_CTES,
    """
    SELECT sim_rank, count(*) AS n_pairs, avg(cosine) AS mean_cosine,
      avg(list_has_any(a.genres, b.genres)::DOUBLE) AS share_agreeing,
      avg(len(list_intersect(a.genres, b.genres)) / list_unique(a.genres || b.genres))
        AS mean_jaccard
    FROM candidates JOIN corpus a ON a.row_order = seed JOIN corpus b ON b.row_order = neighbor
    WHERE seed <> neighbor AND a.genres <> [] AND b.genres <> [] GROUP BY sim_rank""",
)

SERIES_RECALL = build_query(
    *_RECOMMENDATION_CTES,
    f"""
    members AS (
      SELECT row_order, {integer_field("series[1]", "id")} AS series_id
      FROM (SELECT *, {records("'[' || belongs_to_collection || ']'")} AS series FROM corpus))""",
    """
    hits AS (
      SELECT seed AS row_order, min(sim_rank) AS best_rank
      FROM candidates JOIN members a ON a.row_order = seed JOIN members b ON b.row_order = neighbor
      WHERE seed <> neighbor AND cosine > 0 AND a.series_id = b.series_id GROUP BY seed)""",
    """
    SELECT series_id, count(*) AS n_films, count(best_rank) AS n_found,
      avg(best_rank) AS mean_best_rank
    FROM members LEFT JOIN hits USING (row_order)
    WHERE series_id IS NOT NULL GROUP BY series_id HAVING n_films > 1""",
)

GENRE_TOP_TERMS = build_query(
    *_RECOMMENDATION_CTES,
    """
    members AS (
      SELECT *, count(*) OVER (PARTITION BY genre) AS size
      FROM (SELECT row_order, unnest(list_distinct(genres)) AS genre FROM corpus))""",
    f"""
    SELECT genre, {place("sum(weight) / size", "term", "genre")} AS rank, term, count(*) AS n_rows,
      sum(weight) / size AS mean_weight
    FROM members JOIN weights USING (row_order) GROUP BY genre, size, term QUALIFY rank <= 20""",
)

STORY_GROUPS = build_query(
    *_RECOMMENDATION_CTES,
    "joined AS MATERIALIZED (SELECT * FROM cosines WHERE round(cosine, 9) >= 0.2)",
    """
    reach AS (
      SELECT row_order, row_order AS reached FROM corpus
      UNION SELECT row_order, neighbor FROM reach JOIN joined ON seed = reached)""",
    """
    SELECT row_order, min(reached) AS group_id, count(*) AS group_size FROM reach
    GROUP BY row_order""",
)

NEIGHBOR_PAGERANK = build_query(
    *_RECOMMENDATION_CTES,
    _EDGES_CTE,
    """
    nodes AS MATERIALIZED (
      SELECT row_order, count(seed) AS in_degree, count(*) OVER () AS n,
        row_order NOT IN (SELECT seed FROM steps) AS is_dead_end
      FROM corpus LEFT JOIN steps USING (row_order) GROUP BY row_order)""",
    """
    walk AS (
      SELECT 0 AS step, row_order AS node, is_dead_end AS is_stuck, 1 / n AS score FROM nodes
      UNION ALL
      SELECT step + 1, row_order, is_dead_end, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stuck / n)
      FROM (SELECT step, sum(score * is_stuck::INTEGER) AS stuck FROM walk GROUP BY step), nodes
      LEFT JOIN (
        SELECT row_order, sum(score / degree) AS inflow FROM walk JOIN steps ON seed = node
        GROUP BY row_order
      ) USING (row_order) WHERE step < 20)""",
    "SELECT row_order, in_degree, score FROM nodes JOIN walk ON node = row_order AND step = 20",
)

HOPS_FROM_CHART = build_query(
    *_RECOMMENDATION_CTES,
    _EDGES_CTE,
    """
    reached (row_order, hops, origin) USING KEY (row_order) AS (
      SELECT row_order, 0, row_order FROM ranking SEMI JOIN corpus USING (row_order)
      WHERE rank <= 250
      UNION ALL
      SELECT steps.row_order, min(hops) + 1, min(origin)
      FROM reached JOIN steps ON seed = reached.row_order
      WHERE steps.row_order NOT IN (SELECT row_order FROM recurring.reached)
      GROUP BY steps.row_order)""",
    "SELECT row_order, hops, origin FROM corpus LEFT JOIN reached USING (row_order)",
)
