WITH {{client_updates}}
SELECT client_id, wallet, tier, count(*) FILTER (counts) AS n_accepted, count(*) FILTER (NOT counts) AS n_refused
FROM updated_clients LEFT JOIN updates USING (client_id) GROUP BY ALL
