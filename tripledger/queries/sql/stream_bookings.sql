WITH {{loaded_bookings}},
credits AS (FROM accepted),
clients AS (
    {{credited_clients}}
)
SELECT client_id, count(seq) AS n_accepted, coalesce(sum(price), 0)::DECIMAL(18, 2) AS spent, wallet
FROM clients LEFT JOIN accepted USING (client_id) GROUP BY client_id, wallet
