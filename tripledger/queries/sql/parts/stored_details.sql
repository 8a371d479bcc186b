-- The three detail tables as one.
details AS (
    SELECT 'A' AS kind, booking_id, activity_date AS one_date, activity_date AS other_date, address FROM activity_bookings
    UNION ALL SELECT 'H', booking_id, departure_date, arrival_date, address FROM hotel_bookings
    UNION ALL SELECT 'T', booking_id, departure_date, return_date, departure_address FROM transport_bookings
)
