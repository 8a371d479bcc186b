WITH {{checked_feeds}}
SELECT table_name, seq, column_name, number::DECIMAL(8, 2) AS rounded_value FROM cells WHERE out_of_range
