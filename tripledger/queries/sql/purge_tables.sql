WITH RECURSIVE {{table_sizes}},
links(child, parent, n_links) AS (
    SELECT 'travellers', 'subscription_plans', count(*) FROM travellers JOIN subscription_plans USING (tier)
    UNION ALL SELECT 'trips', 'travellers', count(*) FROM trips JOIN travellers USING (client_id)
    UNION ALL SELECT 'bookings', 'trips', count(*) FROM bookings JOIN trips USING (trip_id)
    UNION ALL SELECT 'bookings', 'providers', count(*) FROM bookings JOIN providers USING (provider_id)
    UNION ALL SELECT 'activity_bookings', 'bookings', count(*) FROM activity_bookings JOIN bookings USING (booking_id)
    UNION ALL SELECT 'hotel_bookings', 'bookings', count(*) FROM hotel_bookings JOIN bookings USING (booking_id)
    UNION ALL SELECT 'transport_bookings', 'bookings', count(*) FROM transport_bookings JOIN bookings USING (booking_id)
),
attempts(step, table_name) AS (VALUES
    (1, 'trips'), (2, 'hotel_bookings'), (3, 'bookings'), (4, 'activity_bookings'), (5, 'transport_bookings'),
    (6, 'bookings'), (7, 'travellers'), (8, 'providers'), (9, 'subscription_plans')
),
purge(step, table_name, blocking_rows, rows_before, emptied) AS (
    SELECT 0, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT step, table_name, blocking, if(list_contains(emptied, table_name), 0, n_rows),
           if(blocking = 0, list_append(emptied, table_name), emptied)
    FROM (
        SELECT a.step, a.table_name, n_rows, emptied,
               coalesce(sum(n_links) FILTER (NOT list_contains(emptied, child)), 0)::BIGINT AS blocking
        FROM purge p JOIN attempts a ON a.step = p.step + 1 JOIN sizes s ON s.table_name = a.table_name
        LEFT JOIN links ON parent = a.table_name GROUP BY ALL
    )
)
SELECT step, table_name, if(blocking_rows > 0, 'blocked', 'emptied') AS status, blocking_rows, rows_before,
       if(blocking_rows > 0, rows_before, 0) AS rows_after
FROM purge WHERE step > 0
