"""DuckDB reference queries for the corpus jobs that use no model, run against the tables in a corpus directory."""

REPEAT_REMOVAL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
), places AS (
    SELECT *, unnest(range(octet_length(data) - 49)) AS start FROM texts
), repeated AS (
    SELECT row_no, start FROM (SELECT row_no, doc_id, start, data[start + 1 : start + 50] AS passage FROM places)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), edges AS (
    SELECT row_no, start, true AS is_repeat FROM repeated
    UNION ALL SELECT row_no, octet_length(data), false FROM texts
), gaps AS (
    SELECT row_no, is_repeat, lag(start + 50, 1, 0) OVER (PARTITION BY row_no ORDER BY start) AS gap_start,
           start AS gap_stop
    FROM edges QUALIFY gap_start < gap_stop OR gap_start = 0
), kept AS (
    SELECT *, octet_length(data) AS n_bytes, hex(data[gap_start + 1 : gap_stop]) AS part
    FROM texts JOIN gaps USING (row_no)
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_stop - gap_start))::BIGINT AS n_removed,
       count(*) FILTER (is_repeat) AS n_spans, sha256(unhex(string_agg(part, '' ORDER BY gap_start))) AS kept_sha256
FROM kept GROUP BY row_no, doc_id, n_bytes
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), item_windows AS (
    SELECT item_id, array_to_string(words[first : first + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM items WHERE size > 0)
), sized AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM items WHERE size > 0)) AS size FROM texts
), text_windows AS (
    SELECT row_no, first, size, array_to_string(words[first : first + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM sized)
), hits AS (
    SELECT row_no, item_id, unnest(range(first, first + size)) AS place
    FROM text_windows JOIN item_windows USING (passage)
), found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, found.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no)
"""

# Every five hex digits of the SHA-1 are encoded as four base32 digits.
ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           substr(
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + (('0x' || substr(digest, 1 + 5 * (place // 4), 5))::BIGINT >> (15 - 5 * (place % 4))) % 32,
               1
           )
           FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM holder, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM holder, holder, NULL) AS refers_to, true AS intact
FROM payloads
"""
