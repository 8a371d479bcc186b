-- The outcome of each row of "offered" against the known parents.
SELECT seq, booking_id, booked_at, price, trip_id, provider_id, outcome,
       if(outcome = 'accepted', owner, NULL) AS client_id,
       if(outcome = 'accepted', wallet, NULL) AS opening_wallet,
       if(outcome = 'accepted', round(price * cashback_pct * 0.01, 2), NULL)::DECIMAL(8, 2) AS cashback
FROM (
    SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
                   WHEN booking_id IN (SELECT booking_id FROM known_bookings)
                        OR seq > min(seq) OVER (PARTITION BY booking_id, refusal) THEN 'duplicate'
                   ELSE 'accepted' END AS outcome
    FROM (
        SELECT o.*, c.client_id AS owner, c.wallet, p.cashback_pct,
               CASE WHEN NOT valid THEN 'invalid'
                    WHEN o.provider_id IS NOT NULL AND v.provider_id IS NULL THEN 'unknown_provider'
                    WHEN p.tier IS NULL THEN 'no_owner' END AS refusal
        FROM offered o
        LEFT JOIN known_providers v ON v.provider_id = o.provider_id AND coalesce(v.since, o.seq) <= o.seq
        LEFT JOIN known_trips t ON t.trip_id = o.trip_id AND coalesce(t.since, o.seq) <= o.seq
        LEFT JOIN known_clients c ON c.client_id = t.client_id AND coalesce(c.since, o.seq) <= o.seq
        LEFT JOIN known_plans p ON p.tier = c.tier AND coalesce(p.since, o.seq) <= o.seq
    )
)
