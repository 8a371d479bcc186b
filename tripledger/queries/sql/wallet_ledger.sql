WITH {{stored_credits}},
running AS (
    SELECT *, if(count(cashback) OVER w = count(*) OVER w, opening_wallet + sum(cashback) OVER w, NULL) AS total
    FROM credits WINDOW w AS (PARTITION BY client_id ORDER BY booking_id)
),
balances AS (SELECT *, if(total > 999.99, 999.99, total)::DECIMAL(5, 2) AS balance FROM running)
SELECT client_id, booking_id, cashback, balance,
       (lag(balance, 1, opening_wallet) OVER (PARTITION BY client_id ORDER BY booking_id) + cashback > 999.99) IS TRUE AS capped
FROM balances
