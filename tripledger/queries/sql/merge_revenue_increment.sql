WITH {{loaded_bookings}}
SELECT provider_id, year(booked_at)::INTEGER AS year, count(price) AS n_bookings, sum(price)::DECIMAL(18, 2) AS revenue,
       CASE count(seq) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM (FROM bookings UNION ALL BY NAME FROM accepted) GROUP BY provider_id, year
