SELECT board_id, generate_subscripts(board_columns, 1) AS column_no,
    unnest(board_columns) AS board_column
FROM boards
