"""Brute-force DuckDB reference queries for the exact corpus jobs, over the same input tables."""

# Connected components from the transitive closure of ``links``.
_REACH = """
reach(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.9
),
{_REACH}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE
items AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM items
),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER following AS shingle FROM placed
    WINDOW following AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM (FROM shingles JOIN sizes USING (id)) a JOIN (FROM shingles JOIN sizes USING (id)) b
    USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_REACH}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM components LEFT JOIN sizes USING (id)
"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1 : 5 * i + 5])::INT + 1]
       ), '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""

BOILERPLATE_FREE_TEXTS = """
WITH split AS (SELECT doc_id, source, text, string_split(text, chr(10)) AS parts FROM documents),
placed AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM placed),
boilerplate AS (
    SELECT bare, true AS goes FROM lines WHERE bare <> ''
    GROUP BY bare HAVING count(DISTINCT [source]) >= 10
),
cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL) AS rest,
           count(goes) AS n_removed
    FROM lines LEFT JOIN boilerplate USING (bare) GROUP BY doc_id
)
SELECT doc_id, if(n_removed > 0, coalesce(rest, ''), text) AS text,
       if(text <> '', len(parts), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed_lines
FROM split LEFT JOIN cleaned USING (doc_id)
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)) AS term"""

BENCHMARK_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS length FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(length) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 100 - 75 + 75 * length * n_docs // n_terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
