-- uses: catalog_records
SELECT record_no, generate_subscripts(entries, 1) AS place,
    unnest(entries) ->> 'Name' AS column_name, unnest(entries) ->> 'Type' AS column_type
FROM catalog_records
