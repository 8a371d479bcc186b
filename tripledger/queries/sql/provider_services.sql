SELECT booking_id, b.provider_id, services, p.provider_id IS NOT NULL AS provider_found
FROM bookings b LEFT JOIN providers p ON p.provider_id = b.provider_id
