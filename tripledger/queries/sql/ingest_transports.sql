WITH {{checked_feeds}},
{{stored_parents}},
offered AS (SELECT *, seq AS turn FROM checked_details WHERE kind = 'T')
SELECT seq, booking_id, first_date AS departure_date, second_date AS return_date, first_address AS departure_address,
       second_address AS return_address, provider_after AS provider_id
{{detail_outcomes}}
WHERE outcome = 'accepted'
