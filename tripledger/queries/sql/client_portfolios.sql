WITH {{stored_details}}
SELECT client_id, wallet, count(DISTINCT t.trip_id) AS n_trips, count(DISTINCT b.booking_id) AS n_bookings,
       count(kind) AS n_details, count(DISTINCT provider_id) AS n_providers
FROM travellers LEFT JOIN trips t USING (client_id) LEFT JOIN bookings b USING (trip_id) LEFT JOIN details USING (booking_id)
GROUP BY client_id, wallet
