SELECT *,
    string_split(object_key, '/')[1] AS top_folder,
    string_split(object_key, '/')[-1] AS file_name,
    string_split(file_name, '_timestamp')[1] AS stem,
    CASE
        WHEN bucket_name = 'processed' THEN 'output'
        WHEN bucket_name = 'inbound' AND starts_with(object_key, 'ERROR/') THEN 'error'
        WHEN bucket_name = 'inbound' AND size_bytes > 0 THEN 'input'
    END AS kind,
    if(kind = 'error', string_split(object_key, '/')[2], top_folder) AS feed,
    regexp_extract(object_key, 'year=(\d+)/month=(\d+)/day=(\d+)', ['y', 'm', 'd']) AS day_folder
FROM lake_files
