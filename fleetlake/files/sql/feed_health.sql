-- uses: delivery_tallies
WITH delayed AS (
    SELECT *, date_sub('second', first_input, first_output) AS delay FROM delivery_tallies
)
SELECT feed,
    sum(input_files)::BIGINT AS input_files,
    count(*) AS deliveries,
    count(*) FILTER (delayed.input_files > 1) AS resent,
    count(*) FILTER (output_files = 0) AS waiting,
    coalesce(sum(input_bytes) FILTER (output_files = 0), 0)::BIGINT AS waiting_bytes,
    min(first_input) FILTER (output_files = 0) AS oldest_waiting,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay
FROM delayed
GROUP BY feed
