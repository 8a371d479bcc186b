WITH load_mode AS (SELECT true AS in_order),
{{checked_feeds}},
{{loaded_parents}},
updates AS (SELECT DISTINCT * FROM update_feed),
client_changes AS (
    SELECT u.seq, u.client_id, column_name, TRY_CAST(u.wallet AS DECIMAL(5, 2)) AS new_wallet, nullif(u.tier, '') AS new_tier
    FROM updates u
    JOIN known_clients c ON c.client_id = u.client_id AND coalesce(c.since, u.seq) <= u.seq
    LEFT JOIN known_plans p ON p.tier = u.tier AND coalesce(p.since, u.seq) <= u.seq
    WHERE CASE column_name
              WHEN 'wallet' THEN coalesce(u.wallet, '') = ''
                  OR regexp_full_match(u.wallet, '[+-]?[0-9]+(\.[0-9]+)?') AND new_wallet BETWEEN 0 AND 999.99
              WHEN 'tier' THEN new_tier IS NULL OR p.tier IS NOT NULL
          END
),
owned AS (
    SELECT o.*, c.client_id, c.tier
    FROM checked_bookings o
    JOIN known_trips t ON t.trip_id = o.trip_id AND coalesce(t.since, o.seq) <= o.seq
    JOIN known_clients c ON c.client_id = t.client_id AND coalesce(c.since, o.seq) <= o.seq
    LEFT JOIN known_providers v ON v.provider_id = o.provider_id AND coalesce(v.since, o.seq) <= o.seq
    WHERE valid AND (o.provider_id IS NULL OR v.provider_id IS NOT NULL)
),
credits AS (
    SELECT DISTINCT ON (booking_id) o.*, round(price * cashback_pct * 0.01, 2) AS cashback
    FROM owned o
    ASOF LEFT JOIN (FROM client_changes WHERE column_name = 'tier') u ON u.client_id = o.client_id AND u.seq < o.seq
    JOIN known_plans p ON p.tier = if(u.seq IS NULL, o.tier, new_tier) AND coalesce(p.since, o.seq) <= o.seq
    WHERE booking_id NOT IN (SELECT booking_id FROM bookings)
    ORDER BY o.seq
),
-- A client's own row sets both cells first. Each setting opens a period of its cell.
entries AS (
    SELECT *, count(*) FILTER (column_name IN ('wallet', 'both')) OVER w AS wallet_period,
           count(*) FILTER (column_name IN ('tier', 'both')) OVER w AS tier_period
    FROM (
        SELECT client_id, 'both' AS column_name, wallet AS new_wallet, tier AS new_tier FROM known_clients
        UNION ALL BY NAME SELECT 'booking_feed' AS feed, seq, client_id, cashback FROM credits
        UNION ALL BY NAME SELECT 'update_feed' AS feed, * FROM client_changes
    )
    WINDOW w AS (PARTITION BY client_id ORDER BY seq NULLS FIRST, feed)
),
balances AS (
    SELECT feed, seq, first_value(new_tier) OVER t AS tier,
           if(count(*) FILTER (feed = 'booking_feed') OVER w = count(cashback) OVER w,
              first_value(new_wallet) OVER w + coalesce(sum(cashback) OVER w, 0), NULL) AS total
    FROM entries
    WINDOW w AS (PARTITION BY client_id, wallet_period ORDER BY seq NULLS FIRST, feed),
           t AS (PARTITION BY client_id, tier_period ORDER BY seq NULLS FIRST, feed)
),
sellers AS (SELECT provider_id, {'id': provider_id, 'services': services, 'since': since} AS seller FROM known_providers),
placed AS (
    SELECT coalesce('trip ' || trip_id, 'booking ' || booking_id) AS unit, booking_id, since, seller
    FROM (FROM known_bookings UNION ALL BY NAME SELECT booking_id, trip_id, provider_id, seq AS since FROM credits)
    LEFT JOIN sellers USING (provider_id)
),
queue AS (
    SELECT unit, e.*, row_number() OVER (PARTITION BY unit ORDER BY seq, feed) AS step
    FROM (
        SELECT 'detail_feed' AS feed, seq, booking_id, kind FROM checked_details WHERE valid
        UNION ALL BY NAME
        SELECT 'update_feed' AS feed, seq, booking_id, seller AS given FROM updates LEFT JOIN sellers USING (provider_id)
        WHERE column_name = 'provider_id'
          AND (provider_id IS NULL OR seller.id IS NOT NULL AND coalesce(seller.since, seq) <= seq)
    ) e JOIN placed b ON b.booking_id = e.booking_id AND coalesce(b.since, seq) <= seq
),
-- Each trip is carried along its events as a list of bookings.
assignments AS (
    WITH RECURSIVE walk(unit, step, state, feed, seq, got_in, provider_id) AS (
        SELECT unit, 0::BIGINT, list({'id': booking_id, 'since': since, 'seller': seller} ORDER BY booking_id),
               NULL::VARCHAR, NULL::BIGINT, false, NULL::BIGINT
        FROM placed SEMI JOIN queue USING (unit) GROUP BY unit
        UNION ALL
        SELECT unit, step, [if(b.id = booking_id, {'id': b.id, 'since': b.since, 'seller': pick}, b) FOR b IN state],
               feed, seq, kind IS NULL OR capable, pick.id
        FROM (
            SELECT *, own.id IS NOT NULL AND coalesce(own.since, seq) <= seq
                          AND coalesce(contains(own.services, kind), true) AS capable,
                   [b.seller FOR b IN state IF b.seller.id <> own.id AND contains(b.seller.services, kind)
                                               AND greatest(b.since, b.seller.since, seq) = seq][1] AS offer,
                   CASE WHEN kind IS NULL THEN given WHEN capable THEN coalesce(offer, own) ELSE own END AS pick
            FROM (
                SELECT q.*, w.state, [b.seller FOR b IN w.state IF b.id = q.booking_id][1] AS own
                FROM walk w JOIN queue q ON q.unit = w.unit AND q.step = w.step + 1
            )
        )
    )
    SELECT feed, seq, provider_id FROM walk WHERE got_in
)
SELECT feed, seq, got_in IS NOT NULL AS accepted, if(total > 999.99, 999.99, total)::DECIMAL(5, 2) AS wallet, tier,
       provider_id
FROM (SELECT feed, seq FROM feed_rows UNION ALL SELECT 'update_feed', seq FROM updates)
LEFT JOIN (
    SELECT *, true AS got_in
    FROM (SELECT 'master_feed' AS feed, seq FROM new_masters UNION ALL BY NAME FROM balances UNION ALL BY NAME FROM assignments)
) USING (feed, seq)
