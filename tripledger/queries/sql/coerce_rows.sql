WITH {{checked_feeds}},
converted AS (
    SELECT seq,
           max(TRY_CAST(text AS TIMESTAMP)) FILTER (column_name = 'booked_at' AND NOT malformed) AS booked_at,
           max(number) FILTER (column_name = 'price' AND NOT too_wide)::DECIMAL(8, 2) AS price,
           max(number) FILTER (column_name = 'adults' AND NOT too_wide)::INTEGER AS adults,
           max(number) FILTER (column_name = 'children' AND NOT too_wide)::INTEGER AS children,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (malformed OR too_wide) AS failed
    FROM cells WHERE table_name = 'bookings' GROUP BY seq
)
SELECT seq, booking_id, c.booked_at, c.price, c.adults, c.children, trip_id, provider_id, failed
FROM booking_feed JOIN converted c USING (seq)
