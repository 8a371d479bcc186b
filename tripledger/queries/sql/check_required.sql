WITH {{checked_feeds}}
SELECT table_name, seq, column_name, raw IS NOT NULL AS was_empty FROM cells WHERE missing
