WITH split AS (
    SELECT line_no, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written
    FROM role_lines
    WHERE line_no > (SELECT min(line_no) FROM role_lines)
),
parsed AS (
    SELECT line_no, [
        nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN written
    ] AS cells
    FROM split
    WHERE len(written) <= 3 AND array_to_string(written, ',') = line_text
),
filled AS (
    SELECT line_no, [
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN [
            last_value(cells[1] IGNORE NULLS) OVER above,
            last_value(cells[2] IGNORE NULLS) OVER above,
            last_value(cells[3] IGNORE NULLS) OVER above
        ]
    ] AS cells
    FROM parsed
    WHERE list_count(cells) > 0
    WINDOW above AS (ORDER BY line_no)
)
SELECT line_no, cells[1] AS business_area, lower(cells[2]) AS database_name, cells[3] AS role_name
FROM filled
