-- All three insert feeds loaded, in arrival order or table by table as load_mode.in_order says.
{{checked_feeds}},
{{loaded_parents}},
booking_outcomes AS (
    WITH offered AS (FROM checked_bookings)
    {{booking_outcomes}}
),
credits AS (FROM booking_outcomes WHERE outcome = 'accepted'),
closing_clients AS (
    {{credited_clients}}
),
all_bookings AS (
    FROM known_bookings UNION ALL BY NAME
    SELECT booking_id, price, trip_id, provider_id, if((SELECT in_order FROM load_mode), seq, NULL) AS since FROM credits
),
detail_outcomes AS (
    WITH known_bookings AS (FROM all_bookings),
    offered AS (
        SELECT *, if((SELECT in_order FROM load_mode), seq, row_number() OVER (ORDER BY kind DESC, seq)) AS turn
        FROM checked_details
    )
    {{detail_outcomes}}
),
{{last_providers}}
