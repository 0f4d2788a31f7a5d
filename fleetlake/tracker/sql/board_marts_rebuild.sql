-- uses: board_marts_run
SELECT * EXCLUDE (rejected_issues) FROM board_marts_run
