WITH {{checked_feeds}}
SELECT booked_at::DATE AS booked_on, provider_id, count(price) AS n_bookings, sum(price)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT ON (booking_id) * FROM checked_bookings WHERE valid ORDER BY seq) GROUP BY ALL
