WITH {{checked_feeds}}
SELECT received_at::DATE AS received_on, coalesce(r.table_name, 'none') AS table_name, count(DISTINCT (feed, seq)) AS n_rows,
       count(DISTINCT seq) FILTER (null_key) AS n_null_key, count(DISTINCT seq) FILTER (malformed) AS n_malformed,
       count(DISTINCT seq) FILTER (missing) AS n_required, count(DISTINCT seq) FILTER (too_wide) AS n_width,
       count(DISTINCT seq) FILTER (out_of_range) AS n_range, count(DISTINCT seq) FILTER (unlisted) AS n_list,
       count(DISTINCT seq) FILTER (valid) AS n_valid
FROM feed_rows r LEFT JOIN cells USING (feed, seq) LEFT JOIN verdicts USING (feed, seq) GROUP BY ALL
