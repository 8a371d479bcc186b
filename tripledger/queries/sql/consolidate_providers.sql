WITH {{stored_parents}},
requests AS (SELECT seq AS turn, booking_id, kind, false AS tested FROM detail_feed WHERE kind IN ('A', 'H', 'T')),
moves AS (
    {{moves}}
)
SELECT booking_id, provider_id AS old_provider_id, coalesce(arg_max(provider_after, turn), provider_id) AS new_provider_id,
       count(*) FILTER (provider_after <> provider_before) AS n_moves
FROM bookings LEFT JOIN moves USING (booking_id) GROUP BY booking_id, provider_id
