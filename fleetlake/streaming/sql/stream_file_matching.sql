-- uses: delivery_tallies
SELECT * EXCLUDE (input_bytes),
    CASE WHEN output_files > 0 THEN 'processed' WHEN error_files > 0 THEN 'failed'
        ELSE 'waiting' END AS file_state
FROM delivery_tallies
