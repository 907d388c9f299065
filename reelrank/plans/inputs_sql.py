"""DuckDB SQL helpers and CTEs for the derived tables shared across jobs.

Each ``*_sql`` module defines reference queries for the corresponding jobs, using brute force where
that is simplest. Tests compare job output against these queries; no job runs this SQL.
"""


def build_query(*parts: str) -> str:
    """Build a query from common table expressions followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def integer(text: str) -> str:
    """Parse a string as an integer, or null if it is invalid."""
    regex = " *[+-]?[0-9]+ *"
    return f"CASE WHEN regexp_full_match({text}, '{regex}') THEN try_cast({text} AS BIGINT) END"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Parse a string as a finite double, or null if it is invalid."""
    regex = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{regex}') THEN {value} END"


def truncate(value: str) -> str:
    """Truncate a double toward zero and cast it to ``BIGINT``."""
    return f"try_cast(trunc({value}) AS BIGINT)"


def records(text: str) -> str:
    """Parse a Python-literal record list token by token into JSON objects, or null if invalid."""
    segments = r"""regexp_extract_all(token[2:-2], '\\x..|\\.|"|[^\\"]+')"""
    quoted = rf"""'"' || array_to_string(list_transform({segments}, lambda piece: CASE
        WHEN piece = '\''' THEN '''' WHEN piece = '"' THEN '\"'
        WHEN starts_with(piece, '\x') THEN '\u00' || piece[3:] ELSE piece END), '') || '"'"""
    unquoted = r"""regexp_replace(
        replace(replace(replace(token, 'None', 'null'), 'True', 'true'), 'False', 'false'),
        ',\s*([\]}])', '\1', 'g')"""
    tokens = rf"""regexp_extract_all({text}, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+|.$$)"""
    json = f"""array_to_string(list_transform({tokens}, lambda token:
        CASE WHEN length(token) > 1 AND token[1] IN ('''', '"')
        THEN {quoted} ELSE {unquoted} END), '')"""
    return f"""list_transform([try_cast({json} AS JSON)], lambda parsed: CASE
        WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]'))
        THEN json_extract(parsed, '$[*]') END)[1]"""


def text_field(record: str, key: str) -> str:
    """Extract a field from a JSON record, or null if it is not a string."""
    return f"CASE WHEN json_type({record}, '$.{key}') = 'VARCHAR' THEN {record} ->> '{key}' END"


def integer_field(record: str, key: str) -> str:
    """Extract a field from a JSON record, or null if it is not an integer."""
    return integer(f"json_extract({record}, '$.{key}')::VARCHAR")


def names(text: str) -> str:
    """Extract the non-null ``name`` strings from a record list."""
    name_list = f"list_transform({records(text)}, lambda record: {text_field('record', 'name')})"
    return f"coalesce(list_filter({name_list}, lambda name: name IS NOT NULL), [])"


def typed(table: str) -> str:
    """Cast a catalog or update table's id and film columns, and derive year and description."""
    date = "trim(release_date) || repeat('-01', (10 - length(trim(release_date))) // 3)"
    return f"""
    SELECT * REPLACE (
        {integer("id")} AS id, {names("genres")} AS genres, coalesce(tagline, '') AS tagline,
        {number("popularity")} AS popularity, {finite("vote_average")} AS vote_average,
        coalesce(vote_count, 0) AS vote_count),
      CASE WHEN regexp_full_match(release_date, ' *[0-9]{{4}}(-[0-9]{{2}}){{0,2}} *')
           THEN nullif(year(try_cast({date} AS DATE)), 0)::INTEGER END AS year,
      coalesce(overview || coalesce(tagline, ''), '') AS description
    FROM {table}"""


def score(m: str = "m", c: str = "c") -> str:
    """Compute a row's weighted rating from vote threshold ``m`` and mean rating ``c``."""
    return (
        f"(vote_count * vote_average::DOUBLE + {m} * {c}) / nullif(vote_count + {m}, 0)"
    )


def place(value: str, tiebreakers: str, partition_by: str = "") -> str:
    """Rank rows from 1 by descending ``value`` (rounded to 9 decimals), then ``tiebreakers``."""
    partition = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(row_number() OVER ({partition} ORDER BY round({value}, 9) DESC, {tiebreakers}))::INTEGER"


def priors(table: str) -> str:
    """Compute a table's vote threshold and mean rating."""
    m = truncate("round(quantile_cont(vote_count, 0.95), 9)")
    return f"SELECT {m} AS m, avg(vote_average) AS c FROM {table}"


def ranking(table: str, key: str) -> str:
    """Score and rank a table's qualifying rows using priors computed from that table."""
    return f"""
    SELECT *, {score()} AS weighted_rating, {place("weighted_rating", key)} AS rank
    FROM {table}, ({priors(table)}) WHERE vote_count >= m AND vote_average IS NOT NULL"""


def term_counts(table: str, key: str, text: str) -> str:
    """Count the unigrams and bigrams in each row's text after removing stop words."""
    return rf"""
    SELECT {key}, term, count(*) AS term_count FROM (
      SELECT {key}, unnest([word, word || ' ' || next_word]) AS term FROM (
        SELECT {key}, word, lead(word) OVER (PARTITION BY {key} ORDER BY word_no) AS next_word
        FROM (
          SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM (
            SELECT {key}, regexp_extract_all(lower({text}), '[\pL\pN_]{{2,}}') AS words
            FROM {table}))
        ANTI JOIN stop_words USING (word)))
    WHERE term IS NOT NULL GROUP BY ALL"""


def unit_weights(counts: str, key: str) -> str:
    """Convert term counts to L2-normalized TF-IDF vectors using ``vocabulary``."""
    return f"""
    SELECT {key}, term, term_count,
      term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY {key})) AS weight
    FROM {counts} JOIN vocabulary USING (term)"""


def best_matches(table: str, key: str, text: str) -> str:
    """For each row's text, rank the corpus rows that share a term by cosine similarity."""
    return f"""
    SELECT {key}, row_order, sum(asked.weight * weights.weight) AS cosine,
      {place("cosine", "row_order", key)} AS rank
    FROM ({unit_weights(f"({term_counts(table, key, text)})", key)}) asked JOIN weights USING (term)
    GROUP BY {key}, row_order"""


CATALOG = f"""
catalog AS ({typed("movies_metadata")}),
priors AS ({priors("catalog")}),
ranking AS ({ranking("catalog", "row_order")}),
films AS (
  SELECT * FROM catalog WHERE id IS NOT NULL
  QUALIFY row_order = min(row_order) OVER (PARTITION BY id))"""

GENRE_RANKING = """
genre_ranking AS (
  SELECT * REPLACE ((row_number() OVER (PARTITION BY genre ORDER BY rank))::INTEGER AS rank)
  FROM (SELECT *, unnest(list_distinct(genres)) AS genre FROM ranking))"""

UPDATED_FILMS = f"""
updates AS ({typed("(SELECT DISTINCT * FROM metadata_updates)")}),
updated_films AS (
  SELECT * FROM (SELECT * FROM films UNION ALL BY NAME SELECT * FROM updates WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
    AND removed IS NOT TRUE)"""

IS_LINKED = f"id IN (SELECT {truncate('tmdb_id')} FROM links_small)"

CORPUS = f"corpus AS (SELECT * FROM catalog WHERE {IS_LINKED})"

FULL_CORPUS = "corpus AS (SELECT * FROM catalog WHERE id IS NOT NULL)"

TEXT_INDEX = f"""
counts AS ({term_counts("corpus", "row_order", "description")}),
vocabulary AS (
  SELECT term, count(*) AS df, ln((SELECT 1 + count(*) FROM corpus) / (1 + count(*))) + 1 AS idf
  FROM counts GROUP BY term),
weights AS ({unit_weights("counts", "row_order")}),
cosines AS (
  SELECT a.row_order AS seed, b.row_order AS neighbor, sum(a.weight * b.weight) AS cosine
  FROM weights a JOIN weights b USING (term) GROUP BY ALL),
matrix AS (
  SELECT seed, neighbor, coalesce(cosine, 0) AS cosine
  FROM (SELECT a.row_order AS seed, b.row_order AS neighbor FROM corpus a, corpus b)
  LEFT JOIN cosines USING (seed, neighbor)),
candidates AS (
  SELECT seed, {place("cosine", "neighbor", "seed")} AS sim_rank, neighbor, cosine FROM matrix
  QUALIFY sim_rank BETWEEN 2 AND 31),
related AS (
  SELECT seed, {place("cosine", "neighbor", "seed")} AS rank, neighbor, cosine FROM cosines
  WHERE seed <> neighbor QUALIFY rank <= 30)"""

RECOMMENDATIONS = f"""
gated AS (
  SELECT seed, row_order, title, vote_count, {truncate("vote_average")} AS vote_average, year,
    round(quantile_cont(vote_count, 0.6) OVER (PARTITION BY seed), 9) AS local_m
  FROM candidates JOIN corpus ON neighbor = row_order),
recommendations AS (
  SELECT *, {score()} AS weighted_rating, {place("weighted_rating", "row_order", "seed")} AS rank
  FROM gated, priors WHERE vote_count >= local_m AND vote_average IS NOT NULL QUALIFY rank <= 10)"""

RESOLVED_REQUESTS = """
patterns AS MATERIALIZED (
  SELECT DISTINCT pattern FROM title_requests WHERE try(regexp_matches('', pattern)) IS NOT NULL),
resolved AS (
  SELECT request_id, user_id, requested_at, seed, CASE
    WHEN seed IS NOT NULL THEN 'ok'
    WHEN pattern IN (SELECT pattern FROM patterns) THEN 'not_found'
    ELSE 'invalid_pattern' END AS status
  FROM (SELECT DISTINCT * FROM title_requests) LEFT JOIN (
    SELECT pattern, min(row_order) AS seed
    FROM patterns JOIN corpus ON regexp_matches(title, pattern, 'i') GROUP BY pattern
  ) USING (pattern))"""

MOVIE_FILMS = f"""
movie_films AS (
  SELECT movie_id, films.* FROM links_full JOIN films ON id = {truncate("tmdb_id")})"""

LATEST_RATINGS = """
votes AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5),
standing AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_votes
  FROM (SELECT DISTINCT * FROM votes)
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)"""
