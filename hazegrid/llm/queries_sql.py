"""Reference DuckDB SQL for the corpus queries that use neither a model nor a seeded hash."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""
    regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places),
runs AS (
    SELECT doc_id, place, width, array_to_string(words[1 : width], ' ') AS run
    FROM ahead, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (run, width))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""

WARC_ROUND_TRIP = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([('{ascii_uppercase}234567')[('0b' || bits[i : i + 4])::INT + 1] FOR i IN range(1, 160, 5)], '')
       AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""
