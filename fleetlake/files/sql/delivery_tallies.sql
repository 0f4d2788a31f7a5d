-- uses: object_facts
SELECT feed, stem,
    count(*) FILTER (kind = 'input') AS input_files,
    count(*) FILTER (kind = 'output') AS output_files,
    count(*) FILTER (kind = 'error') AS error_files,
    min(last_modified) FILTER (kind = 'input') AS first_input,
    min(last_modified) FILTER (kind = 'output') AS first_output,
    sum(size_bytes) FILTER (kind = 'input') AS input_bytes
FROM object_facts
GROUP BY feed, stem
HAVING input_files > 0
