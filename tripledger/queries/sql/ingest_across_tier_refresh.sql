WITH {{checked_feeds}},
{{stored_parents}},
first_load AS (
    WITH offered AS (FROM checked_bookings WHERE received_at < '2023-12-01')
    {{booking_outcomes}}
    WHERE outcome = 'accepted'
),
mid_bookings AS (FROM known_bookings UNION ALL BY NAME SELECT booking_id, booked_at, price, trip_id FROM first_load),
first_credit AS (
    WITH credits AS (FROM first_load)
    {{credited_clients}}
),
mid_clients AS (
    WITH known_clients AS (FROM first_credit), known_bookings AS (FROM mid_bookings)
    {{refreshed_clients}}
),
second_load AS (
    WITH offered AS (FROM checked_bookings WHERE received_at >= '2023-12-01'),
    known_clients AS (FROM mid_clients), known_bookings AS (FROM mid_bookings)
    {{booking_outcomes}}
    WHERE outcome = 'accepted'
),
second_credit AS (
    WITH credits AS (FROM second_load),
    known_clients AS (SELECT client_id, wallet, tier, n_credited AS n_first FROM mid_clients)
    {{credited_clients}}
)
SELECT client_id, n_first, n_credited AS n_second, old_tier AS mid_tier, tier AS final_tier, wallet FROM (
    WITH known_clients AS (FROM second_credit),
    known_bookings AS (FROM mid_bookings UNION ALL BY NAME SELECT booking_id, booked_at, price, trip_id FROM second_load)
    {{refreshed_clients}}
)
