WITH placed AS (
    SELECT *, unnest(list_prepend('', [
        object_key[:place] FOR place IN generate_series(1, length(object_key))
        IF object_key[place] = '/'
    ])) AS folder
    FROM lake_files
)
SELECT bucket_name, folder, (len(string_split(folder, '/')) - 1)::INTEGER AS depth,
    count(*) AS object_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes = 0) AS empty_objects,
    count(*) FILTER (size_bytes BETWEEN 1 AND 1048575) AS small_objects,
    max(last_modified) AS newest
FROM placed
GROUP BY bucket_name, folder
