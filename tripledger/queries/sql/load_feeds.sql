WITH load_mode AS (SELECT false AS in_order),
{{loaded_feeds}},
got_in AS (
    SELECT 'master_feed' AS feed, seq FROM new_masters
    UNION ALL SELECT 'booking_feed', seq FROM credits
    UNION ALL SELECT 'detail_feed', seq FROM detail_outcomes WHERE outcome = 'accepted'
),
stored(table_name, n_before, n_changed, amount) AS (
    SELECT 'subscription_plans', count(*), 0, NULL FROM subscription_plans
    UNION ALL
    SELECT 'travellers', count(*), count(*) FILTER (c.wallet IS DISTINCT FROM t.wallet), (SELECT sum(wallet) FROM closing_clients)
    FROM travellers t JOIN closing_clients c USING (client_id)
    UNION ALL SELECT 'providers', count(*), 0, NULL FROM providers
    UNION ALL SELECT 'trips', count(*), 0, NULL FROM trips
    UNION ALL
    SELECT 'bookings', count(*), count(*) FILTER (last_provider_id <> provider_id), (SELECT sum(price) FROM all_bookings)
    FROM bookings LEFT JOIN last_providers USING (booking_id)
    UNION ALL SELECT 'activity_bookings', count(*), 0, NULL FROM activity_bookings
    UNION ALL SELECT 'hotel_bookings', count(*), 0, NULL FROM hotel_bookings
    UNION ALL SELECT 'transport_bookings', count(*), 0, NULL FROM transport_bookings
)
SELECT table_name, n_before, count(g.seq) AS n_accepted, count(r.seq) - count(g.seq) AS n_rejected,
       n_before + count(g.seq) AS n_after, n_changed, amount::DECIMAL(18, 2) AS amount
FROM stored LEFT JOIN feed_rows r USING (table_name) LEFT JOIN got_in g ON g.feed = r.feed AND g.seq = r.seq
GROUP BY table_name, n_before, n_changed, amount
