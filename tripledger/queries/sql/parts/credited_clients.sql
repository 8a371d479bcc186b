-- The known clients after the cashback in "credits".
SELECT c.* REPLACE (if(total > 999.99, 999.99, total)::DECIMAL(5, 2) AS wallet), c.wallet AS opening_wallet, n_credited
FROM known_clients c JOIN (
    SELECT client_id, count(k.booking_id) AS n_credited,
           if(count(cashback) = count(k.booking_id), max(c.wallet) + coalesce(sum(cashback), 0), NULL) AS total
    FROM known_clients c LEFT JOIN credits k USING (client_id) GROUP BY client_id
) USING (client_id)
