-- The known clients with the tier that the known bookings since 1 January 2023 earn.
SELECT c.* REPLACE (CASE WHEN total > 10000 THEN 'ELITE' WHEN total > 5000 THEN 'PLUS' ELSE 'BASIC' END AS tier),
       c.tier AS old_tier, coalesce(total, 0)::DECIMAL(18, 2) AS spend
FROM known_clients c LEFT JOIN (
    SELECT client_id, sum(price) AS total FROM known_bookings JOIN trips USING (trip_id)
    WHERE booked_at >= '2023-01-01' GROUP BY client_id
) USING (client_id)
