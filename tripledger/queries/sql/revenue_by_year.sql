SELECT year(booked_at)::INTEGER AS year, sum(price)::DECIMAL(18, 2) AS revenue FROM bookings GROUP BY ALL
