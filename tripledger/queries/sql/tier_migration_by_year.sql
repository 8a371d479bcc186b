WITH spends AS (
    SELECT client_id, year(booked_at) AS year, sum(price) AS total,
           CASE WHEN total > 10000 THEN 'ELITE' WHEN total > 5000 THEN 'PLUS' END AS earned
    FROM bookings JOIN trips USING (trip_id) GROUP BY client_id, year
),
client_years AS (SELECT client_id, unnest((SELECT list(DISTINCT year(booked_at)) FROM bookings)) AS year FROM travellers)
SELECT y.year::INTEGER AS year, coalesce(a.earned, 'BASIC') AS from_tier, coalesce(b.earned, 'BASIC') AS to_tier,
       count(*) AS n_clients, coalesce(sum(b.total), 0)::DECIMAL(18, 2) AS spend
FROM client_years y
LEFT JOIN spends a ON a.client_id = y.client_id AND a.year = y.year - 1
LEFT JOIN spends b ON b.client_id = y.client_id AND b.year = y.year
GROUP BY ALL
