WITH {{stored_details}},
owned AS (FROM bookings JOIN trips USING (trip_id) JOIN travellers USING (client_id)),
activities AS (SELECT DISTINCT booking_id FROM activity_bookings),
manifest(report, n_rows, total) AS (
    SELECT 'clients_per_tier', count(*), sum(n) FROM (SELECT count(tier) AS n FROM travellers GROUP BY tier)
    UNION ALL
    SELECT 'clients_with_all_kinds', count(*), NULL
    FROM (SELECT client_id FROM details JOIN owned USING (booking_id) GROUP BY ALL HAVING count(DISTINCT kind) = 3)
    UNION ALL
    SELECT 'clients_with_every_activity', count(*), NULL
    FROM travellers LEFT JOIN (SELECT client_id, count(*) AS n FROM activities JOIN owned USING (booking_id) GROUP BY ALL)
        USING (client_id)
    WHERE coalesce(n, 0) = (SELECT count(*) FROM activities)
    UNION ALL
    SELECT 'revenue_by_year', count(DISTINCT year(booked_at)), sum(price) FROM bookings
    UNION ALL
    SELECT 'provider_revenue', count(*), sum(revenue) FROM (SELECT sum(price) AS revenue FROM bookings GROUP BY provider_id)
    UNION ALL
    SELECT 'top_wallet_clients', count(*), sum(wallet)
    FROM (FROM travellers WHERE tier = 'ELITE' QUALIFY wallet = max(wallet) OVER ())
    UNION ALL
    SELECT 'activity_listing', count(*), NULL FROM activity_bookings JOIN bookings USING (booking_id) JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'client_spend_ranking', count(DISTINCT client_id), sum(price) FROM owned
)
SELECT report, n_rows, total::DECIMAL(18, 2) AS total FROM manifest
