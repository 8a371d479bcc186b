WITH {{loaded_bookings}},
retried AS (
    WITH load_mode AS (SELECT false AS in_order),
    {{loaded_parents}}
    FROM (
        WITH known_bookings AS (SELECT booking_id FROM bookings UNION ALL SELECT booking_id FROM accepted),
        offered AS (
            FROM checked_bookings
            WHERE seq IN (SELECT seq FROM booking_outcomes WHERE outcome IN ('unknown_provider', 'no_owner'))
        )
        {{booking_outcomes}}
    )
)
SELECT seq, r.booking_id, f.outcome AS first_outcome, r.outcome AS second_outcome, r.client_id, r.cashback
FROM retried r JOIN booking_outcomes f USING (seq)
