"""Reference SQL for validating selected corpus queries in DuckDB. Not executed by any job."""

REPEATED_WORD_REMOVAL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage NOTNULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

REPEATED_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
runs AS (
    SELECT doc_id, line, place AS first_place, lead(place, 2) OVER below AS last_place,
        [line, lead(line) OVER below, lead(line, 2) OVER below] AS run
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW below AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    FROM runs WHERE last_place NOTNULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_place) > 1
),
removed AS (
    SELECT doc_id, unnest(generate_series(first_place, last_place)) AS place, 1 AS gone FROM later
    UNION
    SELECT doc_id, first_place, 1 FROM runs
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, first_place) > 1
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
    if(n_lines = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone ISNULL), '')) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS scaled FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.scaled, found.scaled)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id % 20 = 0 AND asked.vec_id != found.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to ISNULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
