-- uses: usable_sprints
SELECT sprint_id AS edsr_id, sprint_name AS edsr_name, times[1] AS edsr_start_datm,
    times[2] AS edsr_end_datm, times[3] AS edsr_activated_datm, times[4] AS edsr_complete_datm,
    count(DISTINCT board_id) OVER (PARTITION BY sprint_id) AS board_count
FROM usable_sprints
QUALIFY record_no = max(record_no) OVER (PARTITION BY sprint_id)
