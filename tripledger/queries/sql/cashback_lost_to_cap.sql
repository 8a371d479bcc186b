WITH {{stored_credits}},
clients AS (
    SELECT client_id, tier, wallet, coalesce(sum(cashback), 0) AS total,
           wallet IS NOT NULL AND count(cashback) = count(booking_id) AS known
    FROM travellers LEFT JOIN credits USING (client_id) GROUP BY client_id, tier, wallet
)
SELECT tier, count(client_id) AS n_clients, count(*) FILTER (NOT known) AS n_unknown,
       count(*) FILTER (known AND wallet + total > 999.99) AS n_capped,
       coalesce(sum(total) FILTER (known), 0)::DECIMAL(18, 2) AS earned,
       coalesce(sum(least(total, 999.99 - wallet)) FILTER (known), 0)::DECIMAL(18, 2) AS credited,
       coalesce(sum(greatest(wallet + total - 999.99, 0)) FILTER (known), 0)::DECIMAL(18, 2) AS forfeited
FROM subscription_plans LEFT JOIN clients USING (tier) GROUP BY tier
