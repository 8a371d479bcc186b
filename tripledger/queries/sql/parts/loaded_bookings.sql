-- The whole booking feed offered to the stored tables.
{{checked_feeds}},
{{stored_parents}},
booking_outcomes AS (
    WITH offered AS (FROM checked_bookings)
    {{booking_outcomes}}
),
accepted AS (FROM booking_outcomes WHERE outcome = 'accepted')
