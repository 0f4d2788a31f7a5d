-- uses: offering_records
SELECT DISTINCT ON (name) * FROM offering_records WHERE name != '' ORDER BY record_no DESC
