-- The row count of each stored table, children before parents.
sizes(step, table_name, n_rows) AS (
    SELECT 1, 'activity_bookings', count(*) FROM activity_bookings
    UNION ALL SELECT 2, 'transport_bookings', count(*) FROM transport_bookings
    UNION ALL SELECT 3, 'hotel_bookings', count(*) FROM hotel_bookings
    UNION ALL SELECT 4, 'bookings', count(*) FROM bookings
    UNION ALL SELECT 5, 'trips', count(*) FROM trips
    UNION ALL SELECT 6, 'providers', count(*) FROM providers
    UNION ALL SELECT 7, 'travellers', count(*) FROM travellers
    UNION ALL SELECT 8, 'subscription_plans', count(*) FROM subscription_plans
)
