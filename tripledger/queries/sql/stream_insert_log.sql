WITH load_mode AS (SELECT true AS in_order),
{{loaded_feeds}},
{{stored_details}},
all_details AS (SELECT booking_id, kind FROM details UNION ALL SELECT booking_id, kind FROM detail_outcomes WHERE outcome = 'accepted')
SELECT client_id, wallet, count(DISTINCT t.trip_id) AS n_trips, count(DISTINCT b.booking_id) AS n_bookings,
       count(kind) AS n_details, count(DISTINCT coalesce(last_provider_id, provider_id)) AS n_providers
FROM closing_clients LEFT JOIN known_trips t USING (client_id) LEFT JOIN all_bookings b USING (trip_id)
LEFT JOIN last_providers USING (booking_id) LEFT JOIN all_details USING (booking_id)
GROUP BY client_id, wallet
