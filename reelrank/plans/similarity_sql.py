"""DuckDB SQL reference queries for the jobs in ``similarity``."""

from reelrank.plans.inputs_sql import (
    CATALOG,
    CORPUS,
    IS_LINKED,
    TEXT_INDEX,
    FULL_CORPUS,
    integer,
    integer_field,
    place,
    records,
    build_query,
    text_field,
)

_INDEX_CTES = (CATALOG, CORPUS, TEXT_INDEX)
_IS_LEAD = f"{integer_field('entry', 'order')} < 3"
_IS_DIRECTOR = f"{text_field('entry', 'job')} = 'Director'"


def _select_features(table: str, column: str, condition: str = "true") -> str:
    return f"""
    SELECT {integer("id")}, '{column}', ({integer_field("entry", "id")})::VARCHAR
    FROM (SELECT id, unnest({records(column)}) AS entry FROM {table}) WHERE {condition}"""


LINKED_CORPUS = build_query(
    CATALOG,
    CORPUS,
    """
    SELECT row_order, row_number() OVER (ORDER BY row_order) - 1 AS position, id, title, description
    FROM corpus""",
)

FIT_VOCABULARY = build_query(*_INDEX_CTES, "SELECT * FROM vocabulary")

BUILD_TEXT_INDEX = build_query(*_INDEX_CTES, "SELECT * FROM weights")

TFIDF_SHAPE = build_query(
    *_INDEX_CTES,
    "SELECT (SELECT count(*) FROM corpus) AS n_docs, count(*) AS n_terms FROM vocabulary",
)

SEED_COSINE = build_query(
    *_INDEX_CTES,
    "SELECT * FROM matrix WHERE seed IN (SELECT row_order FROM corpus ORDER BY row_order LIMIT 2)",
)

PAIRWISE_COSINE = build_query(
    *_INDEX_CTES, "SELECT * FROM cosines WHERE round(cosine, 9) >= 0.1"
)

NEAREST_NEIGHBORS = build_query(*_INDEX_CTES, "SELECT * FROM candidates")

CATALOG_NEIGHBORS = build_query(
    CATALOG, FULL_CORPUS, TEXT_INDEX, "SELECT * FROM related"
)

CREDITS_SIMILAR_ITEMS = build_query(
    CATALOG,
    f"""
    features AS (
      SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT id, 'genre' AS kind, unnest(genres) AS feature FROM films
        UNION {_select_features("movie_keywords", "keywords")}
        UNION {_select_features("movie_credits", "cast_list", _IS_LEAD)}
        UNION {_select_features("movie_credits", "crew_list", _IS_DIRECTOR)}
      ) WHERE feature IS NOT NULL AND {IS_LINKED} AND id IN (SELECT id FROM films))""",
    """
    pairs AS (
      SELECT a.id AS film_id, b.id AS neighbor_id, count(*)::INTEGER AS n_shared,
        count(*) / sqrt(any_value(a.size * b.size)) AS similarity
      FROM features a JOIN features b USING (kind, feature)
      WHERE a.id <> b.id GROUP BY a.id, b.id HAVING bool_or(kind <> 'genre'))""",
    f"""
    SELECT film_id, {place("similarity", "neighbor_id", "film_id")} AS rank, neighbor_id, n_shared,
      similarity
    FROM pairs QUALIFY rank <= 10""",
)
