WITH {{table_sizes}}
SELECT 1 AS run_no, step, table_name, 'emptied' AS status, n_rows AS rows_deleted FROM sizes WHERE step <= 4
UNION ALL SELECT 2, step, table_name, 'dropped', if(step <= 4, 0, n_rows) FROM sizes
UNION ALL SELECT 3, step, table_name, 'absent', 0 FROM sizes
