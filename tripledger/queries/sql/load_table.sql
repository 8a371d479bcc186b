SELECT booking_id, booked_at, price, adults, children, trip_id, provider_id FROM bookings
