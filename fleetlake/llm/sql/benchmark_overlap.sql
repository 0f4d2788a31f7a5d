-- Every window of every benchmark item, joined to every window of that length in the documents.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
patterns AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
        unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)])
            AS content
    FROM texts
    WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)])
            AS content
    FROM texts, (SELECT DISTINCT width FROM patterns)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS hit
    FROM windows JOIN patterns USING (width, content)
),
sizes AS (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
