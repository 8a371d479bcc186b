-- The keys of the five keyed tables, as text.
stored_keys(table_name, text) AS (
    SELECT 'subscription_plans', tier FROM subscription_plans
    UNION ALL SELECT 'travellers', client_id::VARCHAR FROM travellers
    UNION ALL SELECT 'providers', provider_id::VARCHAR FROM providers
    UNION ALL SELECT 'trips', trip_id::VARCHAR FROM trips
    UNION ALL SELECT 'bookings', booking_id::VARCHAR FROM bookings
)
