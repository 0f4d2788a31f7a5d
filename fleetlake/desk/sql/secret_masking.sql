SELECT outage_number, sys_mod_count,
    regexp_replace(short_description, '=[^\t-\r\x85\pZ]+', '=****', 'g') AS masked_description,
    lpad(right(task_number, 4), length(task_number)::INTEGER, '*') AS masked_task
FROM outages
