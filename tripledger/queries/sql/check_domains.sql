WITH {{checked_feeds}}
SELECT seq, table_name, column_name, raw AS raw_value FROM cells WHERE unlisted
