-- uses: delivered_records
SELECT record_no, record ->> 'DatabaseName' AS database_name, record ->> 'Name' AS table_name,
    json_extract(record, '$.Columns[*]') AS entries
FROM delivered_records
WHERE endpoint = 'catalog'
