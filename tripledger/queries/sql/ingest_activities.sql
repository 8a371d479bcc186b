WITH {{checked_feeds}},
{{stored_parents}},
offered AS (SELECT *, seq AS turn FROM checked_details WHERE kind = 'A')
SELECT seq, booking_id, first_date AS activity_date, first_address AS address, provider_after AS provider_id
{{detail_outcomes}}
WHERE outcome = 'accepted'
