"""Brute-force DuckDB SQL reference implementations of three corpus queries, used by the tests."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [hash(words[n : n + 4]::TEXT) FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

BEST_MATCHES = r"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term
        FROM documents
    )
    GROUP BY doc_id, term
), counted AS (
    SELECT *, (SELECT count(*) FROM documents) AS n, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY doc_id) / sum(tf) OVER () AS share_of_words
    FROM uses
), postings AS (
    SELECT doc_id, term,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * share_of_words * n)) AS score
    FROM counted
), scores AS (
    SELECT asked.doc_id AS query_id, postings.doc_id, sum(ceil(score * 2 ** 32)) / 2 ** 32 AS score
    FROM uses asked JOIN postings USING (term)
    WHERE asked.doc_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 10
"""

BENCHMARK_OVERLAPS = r"""
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([words[n : n + 9] FOR n IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded WHERE is_item AND words != []
), passages AS (
    SELECT id, size, unnest(range(len(words))) AS start,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words))]) AS passage
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_distinct(list(item_id::TEXT)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS place
        FROM passages JOIN windows USING (size, passage)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
