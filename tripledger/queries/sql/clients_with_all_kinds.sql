WITH {{stored_details}}
FROM travellers WHERE client_id IN (
    SELECT client_id FROM details JOIN bookings USING (booking_id) JOIN trips USING (trip_id)
    GROUP BY client_id HAVING count(DISTINCT kind) = 3
)
