WITH texts AS (
    SELECT side, id, row_number() OVER () AS text_no,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), grams AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item_id, width, gram
    FROM (SELECT id, least(len(words), 13) AS width,
              unnest([array_to_string(words[i:i + 12], ' ')
                  FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS gram
          FROM texts WHERE side = 'item' AND len(words) > 0)
), windows AS (
    SELECT text_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM (SELECT text_no, words, unnest((SELECT list(DISTINCT width) FROM grams)) AS width
          FROM texts WHERE side = 'document')
), hits AS (
    SELECT text_no, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT text_no, item_id, unnest(range(start, start + width)) AS position
          FROM windows JOIN grams USING (width, gram))
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (text_no)
WHERE side = 'document'
