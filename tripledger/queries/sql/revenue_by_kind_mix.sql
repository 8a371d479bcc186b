WITH {{stored_details}},
mixes AS (SELECT booking_id, string_agg(DISTINCT kind, '' ORDER BY kind) AS mix, count(*) AS n FROM details GROUP BY ALL)
SELECT year(booked_at)::INTEGER AS year, coalesce(mix, 'none') AS kinds, count(*) AS n_bookings,
       coalesce(sum(n), 0)::BIGINT AS n_detail_rows, sum(price)::DECIMAL(18, 2) AS revenue
FROM bookings LEFT JOIN mixes USING (booking_id) GROUP BY ALL
