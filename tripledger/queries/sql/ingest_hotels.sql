WITH {{checked_feeds}},
{{stored_parents}},
offered AS (SELECT *, seq AS turn FROM checked_details WHERE kind = 'H')
SELECT seq, booking_id, first_date AS departure_date, second_date AS arrival_date, first_address AS address,
       provider_after AS provider_id
{{detail_outcomes}}
WHERE outcome = 'accepted'
