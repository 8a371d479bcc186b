WITH {{loaded_bookings}},
credits AS (FROM accepted),
clients AS (
    {{credited_clients}}
)
SELECT seq, booking_id, outcome, client_id, cashback, wallet FROM booking_outcomes LEFT JOIN clients USING (client_id)
