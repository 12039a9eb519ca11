"""DuckDB reference queries for the corpus jobs whose output can be expressed exactly in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT *, false AS is_item FROM documents
        UNION ALL BY NAME SELECT *, true AS is_item FROM benchmark)),
items AS (SELECT *, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, is_item, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + width], ' ')
            FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM (FROM items UNION ALL
        SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM split WHERE NOT is_item)),
hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE NOT is_item GROUP BY doc_id, n_words"""

KEPT_AFTER_SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start,
        unnest([md5(array_to_string(words[n + 1:n + 50], ' ')) FOR n IN range(len(words) - 49)])
            AS passage
    FROM split),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start + 1, start + 51)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""
