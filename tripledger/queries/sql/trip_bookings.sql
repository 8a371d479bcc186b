FROM bookings WHERE trip_id IN (SELECT trip_id FROM booking_feed)
