WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, width, words[place : place + width - 1] AS phrase
    FROM (SELECT *, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS place
          FROM texts WHERE is_item AND len(words) > 0)
),
runs AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts WHERE NOT is_item)
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
          FROM (SELECT doc_id, place, width, run[:width] AS phrase FROM runs, (SELECT DISTINCT width FROM windows))
          JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
