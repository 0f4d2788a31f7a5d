-- uses: offering_records
SELECT * EXCLUDE (record_no) FROM offering_records
