-- uses: file_columns
SELECT later.object_key, later.column_name, later.dataset, later.date_text,
    earlier.column_type AS old_type, later.column_type AS new_type
FROM file_columns AS later
JOIN file_columns AS earlier
    ON earlier.dataset = later.dataset AND earlier.column_name = later.column_name
    AND earlier.file_no = later.file_no - 1
WHERE old_type != new_type
