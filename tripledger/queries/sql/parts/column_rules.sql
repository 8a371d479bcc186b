-- The rules on every column of the eight tables. For a number, width is its largest magnitude.
column_rules(table_name, column_name, source, form, need, width, scale, low, high, allowed) AS (VALUES
    ('subscription_plans', 'tier', 'tier', 'text', 'key', 15, NULL, NULL, NULL, ['BASIC', 'PLUS', 'ELITE']),
    ('subscription_plans', 'fee', 'fee', 'number', NULL, 999.99, 2, 0.01, NULL, NULL),
    ('subscription_plans', 'cashback_pct', 'cashback_pct', 'number', NULL, 999, 0, 0, 100, NULL),
    ('travellers', 'client_id', 'client_id', 'id', 'key', NULL, NULL, NULL, NULL, NULL),
    ('travellers', 'last_name', 'last_name', 'text', 'required', 15, NULL, NULL, NULL, NULL),
    ('travellers', 'first_name', 'first_name', 'text', 'required', 15, NULL, NULL, NULL, NULL),
    ('travellers', 'email', 'email', 'text', 'required', 50, NULL, NULL, NULL, NULL),
    ('travellers', 'birth_date', 'birth_date', 'date', NULL, NULL, NULL, NULL, NULL, NULL),
    ('travellers', 'city', 'city', 'text', NULL, 15, NULL, NULL, NULL, NULL),
    ('travellers', 'wallet', 'wallet', 'number', NULL, 999.99, 2, 0, NULL, NULL),
    ('travellers', 'tier', 'tier', 'text', NULL, 15, NULL, NULL, NULL, NULL),
    ('travellers', 'subscribed_on', 'subscribed_on', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('providers', 'provider_id', 'provider_id', 'id', 'key', NULL, NULL, NULL, NULL, NULL),
    ('providers', 'name', 'name', 'text', 'required', 15, NULL, NULL, NULL, NULL),
    ('providers', 'services', 'services', 'text', NULL, 15, NULL, NULL, NULL,
        ['A', 'H', 'T', 'AH', 'AT', 'HT', 'AHT']),
    ('trips', 'trip_id', 'trip_id', 'id', 'key', NULL, NULL, NULL, NULL, NULL),
    ('trips', 'client_id', 'client_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('bookings', 'booking_id', 'booking_id', 'id', 'key', NULL, NULL, NULL, NULL, NULL),
    ('bookings', 'booked_at', 'booked_at', 'timestamp', 'required', NULL, NULL, NULL, NULL, NULL),
    ('bookings', 'price', 'price', 'number', NULL, 999999.99, 2, 0, NULL, NULL),
    ('bookings', 'adults', 'adults', 'number', NULL, 999, 0, 1, NULL, NULL),
    ('bookings', 'children', 'children', 'number', NULL, 999, 0, 0, NULL, NULL),
    ('bookings', 'trip_id', 'trip_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('bookings', 'provider_id', 'provider_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('activity_bookings', 'booking_id', 'booking_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('activity_bookings', 'activity_date', 'first_date', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('activity_bookings', 'address', 'first_address', 'text', 'required', 200, NULL, NULL, NULL, NULL),
    ('hotel_bookings', 'booking_id', 'booking_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('hotel_bookings', 'departure_date', 'first_date', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('hotel_bookings', 'arrival_date', 'second_date', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('hotel_bookings', 'address', 'first_address', 'text', 'required', 200, NULL, NULL, NULL, NULL),
    ('transport_bookings', 'booking_id', 'booking_id', 'id', NULL, NULL, NULL, NULL, NULL, NULL),
    ('transport_bookings', 'departure_date', 'first_date', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('transport_bookings', 'return_date', 'second_date', 'date', 'required', NULL, NULL, NULL, NULL, NULL),
    ('transport_bookings', 'departure_address', 'first_address', 'text', 'required', 200, NULL, NULL, NULL, NULL),
    ('transport_bookings', 'return_address', 'second_address', 'text', 'required', 200, NULL, NULL, NULL, NULL)
)
