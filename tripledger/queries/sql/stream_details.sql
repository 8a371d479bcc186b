WITH {{loaded_details}}
SELECT booking_id, coalesce(last_provider_id, provider_id) AS provider_id,
       count(*) FILTER (outcome = 'accepted') AS n_accepted, count(*) FILTER (outcome <> 'accepted') AS n_rejected
FROM bookings LEFT JOIN last_providers USING (booking_id) LEFT JOIN detail_outcomes USING (booking_id) GROUP BY ALL
