-- uses: object_facts
SELECT DISTINCT ON (top_folder) top_folder AS dataset, object_key, last_modified, size_bytes,
    len(footer)::INTEGER AS column_count,
    CASE WHEN footer IS NOT NULL THEN coalesce(
        list_aggregate([entry.name || ':' || entry.type FOR entry IN footer],
            'string_agg', '; '), ''
    ) END AS schema_text
FROM object_facts
WHERE bucket_name = 'lake'
ORDER BY last_modified DESC, object_key
