-- uses: readable_files
SELECT DISTINCT ON (object_key, entry.name) object_key, dataset, size_bytes, date_text, file_no,
    entry.name AS column_name, entry.type AS column_type
FROM (SELECT *, unnest(footer) AS entry, generate_subscripts(footer, 1) AS place
    FROM readable_files)
WHERE entry.name IS NOT NULL AND entry.type IS NOT NULL
ORDER BY place DESC
