WITH {{checked_feeds}}
SELECT table_name, seq, column_name, length(raw)::INTEGER AS n_chars FROM cells WHERE too_wide
