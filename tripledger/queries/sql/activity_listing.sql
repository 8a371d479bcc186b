SELECT booking_id, activity_date, address, last_name || ' ' || first_name AS client_name
FROM activity_bookings JOIN bookings USING (booking_id) JOIN trips USING (trip_id) LEFT JOIN travellers USING (client_id)
