WITH {{loaded_bookings}},
opening AS (SELECT client_id, sum(price) AS total FROM bookings JOIN trips USING (trip_id) WHERE booked_at >= '2023-01-01' GROUP BY ALL),
running AS (
    SELECT *, (coalesce(total, 0) + sum(price) OVER (PARTITION BY client_id ORDER BY seq))::DECIMAL(18, 2) AS spend
    FROM accepted LEFT JOIN opening USING (client_id) WHERE booked_at >= '2023-01-01'
)
SELECT client_id, 'PLUS' AS tier, seq, booking_id, spend FROM running WHERE spend > 5000 AND spend - price <= 5000
UNION ALL
SELECT client_id, 'ELITE', seq, booking_id, spend FROM running WHERE spend > 10000 AND spend - price <= 10000
