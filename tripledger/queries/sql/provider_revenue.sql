SELECT provider_id, count(price) AS n_bookings, sum(price)::DECIMAL(18, 2) AS revenue FROM bookings GROUP BY ALL
